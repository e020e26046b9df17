"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes (spark, docs, sf_dir) and returns the retained documents with all their columns.
Stage output is written to Parquet and read back, so no stage recomputes an upstream one.

All stages process the full text, pass extra columns through, and return no rows for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tripwake.llm.decontamination import Decontaminator
from tripwake.llm.jaccard_join import JaccardJoin
from tripwake.llm.mixing import SourceMixer, cyclic_weights, word_count
from tripwake.llm.quality import filter_by_quality
from tripwake.llm.queries import QUALITY_THRESHOLD, SOURCE_WEIGHTS, quality_model
from tripwake.llm.suffix_dedup import SuffixDedup
from tripwake.llm.tables import ensure_parallelism, read_corpus_table
from tripwake.session import build_session
from tripwake.storage.scratch import new_scratch_path, scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in `sf_dir`.

    Null and blank texts are dropped. Each row, including duplicates, is scored on its text alone.
    """
    return filter_by_quality(
        ensure_parallelism(docs, "doc_id"),
        quality_model(spark, sf_dir),
        QUALITY_THRESHOLD,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near-duplicates.

    Null and blank texts never count as duplicates and are kept. Rows with a null id are dropped,
    and only one row is kept per id.
    """
    return JaccardJoin().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each repeated passage from all but its first document and recompute `n_chars`.

    Documents that become empty are dropped; those already null or empty are kept. Null and
    duplicate ids are handled as in `drop_near_duplicates`.
    """
    return (
        SuffixDedup()
        .deduplicate(docs)
        .withColumn("n_chars", length("text").cast("long"))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in `sf_dir`.

    Null and empty texts are kept. Each row, including duplicates, is checked on its text alone.
    """
    return Decontaminator().drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target source weights.

    A null source is treated as its own source, null text counts as zero words, and rows with the
    same id are sampled the same number of times.
    """
    mixer = SourceMixer()
    sizes = mixer.sizes(docs, word_count("text"))
    return mixer.take(docs, mixer.plan(sizes, cyclic_weights(sizes, SOURCE_WEIGHTS)))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each writes a new directory under `out_dir`."""
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.parquet(f"{out_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{out_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="From raw documents to a training mix.")
    parser.add_argument(
        "sf_dir", metavar="DATA", help="folder with documents, labels, benchmark"
    )
    parser.add_argument(
        "out_dir", metavar="OUT", help="new folder for the result of each stage"
    )
    run(build_session(), **vars(parser.parse_args()))
