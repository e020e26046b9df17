"""Run each corpus operator with its production settings on the full tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from tripwake.llm.decontamination import Decontaminator
from tripwake.llm.embedding_dedup import EmbeddingDedup
from tripwake.llm.jaccard_join import JaccardJoin
from tripwake.llm.line_crf import LineCrf
from tripwake.llm.lm_scoring import score_documents, train_masked_model
from tripwake.llm.mixing import SourceMixer, cyclic_weights, word_count
from tripwake.llm.page_text import extract_main_text
from tripwake.llm.quality import score_quality, train_quality_model
from tripwake.llm.suffix_dedup import SuffixDedup
from tripwake.llm.tables import ensure_parallelism, read_corpus_table
from tripwake.llm.token_counts import count_tokens
from tripwake.storage.scratch import new_scratch_path

QUALITY_THRESHOLD = 0.7
TOKEN_LIMIT = 512
SOURCE_WEIGHTS = (5, 2, 1)

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
  SELECT kind, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT 'doc' AS kind, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark)),
starts AS (
  SELECT kind, id, len(words) AS n_words, unnest(range(1, len(words) + 1)) AS place,
         unnest([words[n:n + 9] FOR n IN range(1, len(words) + 1)]) AS ahead
  FROM texts),
windows AS (
  SELECT id AS item_id, ahead FROM starts WHERE kind = 'item' AND len(ahead) = least(n_words, 10)),
sizes AS (SELECT DISTINCT len(ahead) AS size FROM windows),
hits AS (
  SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
  FROM (SELECT id, place, size, ahead[1:size] AS ahead FROM starts, sizes
        WHERE kind = 'doc' AND len(ahead) >= size) JOIN windows USING (ahead))
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE kind = 'doc') LEFT JOIN hits USING (id)
GROUP BY id, n_words
"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return ensure_parallelism(docs, "doc_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing site boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("long"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its number of matches."""
    return JaccardJoin().classes(_read_documents(spark, data_dir))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Count tokens per document. Reuse `cache_dir` across runs to tokenize only new texts."""
    tokenizer_path = (
        tokenizer_path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    cache_dir = cache_dir or new_scratch_path(spark, "token-counts")
    counts = count_tokens(_read_documents(spark, data_dir), tokenizer_path, cache_dir)
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "cached")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    annotated = Decontaminator().mark(_read_documents(spark, data_dir), benchmark)
    return annotated.selectExpr(
        *("doc_id", "n_words", "n_hit", "bigint(size(item_ids)) AS n_items"),
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = _read_documents(spark, data_dir)
    return score_documents(docs, train_masked_model(docs)).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document duplicates earlier ones, and hash the remaining text."""
    annotated = SuffixDedup().mark(_read_documents(spark, data_dir))
    return annotated.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the source mix."""
    mixer = SourceMixer()
    sizes = mixer.sizes(
        read_corpus_table(spark, data_dir, "documents"), word_count("text")
    )
    annotated = mixer.mark(
        sizes, mixer.plan(sizes, cyclic_weights(sizes, SOURCE_WEIGHTS))
    )
    return annotated.selectExpr(
        *(
            "doc_id",
            "size",
            "source_size",
            "targets[0] AS target",
            "copies[0] * size AS taken",
        ),
        *("source", "copies[0] AS copies"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to a near-duplicate cluster and flag the representative to keep."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    return EmbeddingDedup().components(vectors)


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2


def quality_model(spark: SparkSession, data_dir: str) -> LineCrf:
    """Train the quality classifier, holding out a quarter of the documents for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())
    return train_quality_model(_read_documents(spark, data_dir), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets `QUALITY_THRESHOLD`."""
    scored = score_quality(
        _read_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    meets_threshold = (col("score") >= QUALITY_THRESHOLD).cast("int")
    held_out = _is_held_out().alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", meets_threshold.alias("predicted")
    )
