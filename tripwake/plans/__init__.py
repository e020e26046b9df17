"""Predefined pipelines over a directory of input tables.

Every public function here takes `(spark, data_dir)` and returns a DataFrame. Those that write
also take `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`. Jobs are
idempotent: given the same `out_dir`, they resume or repeat their work without creating duplicates.
"""
