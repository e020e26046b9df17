"""Schemas and read helpers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwake.sources.tables import has_too_few_partitions, table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
# Spark's default batch sizes suit short rows and use far more memory with whole documents.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without enforcing a schema; queries require the columns in `SCHEMAS`.

    Also sets small batch sizes on the session unless they are already configured.
    """
    for key, value in _SMALL_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark.read.parquet(table_path(data_dir, name))


def ensure_parallelism(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition a scan by `id_col` if it has too few partitions to use the available cores."""
    if not has_too_few_partitions(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, id_col)
