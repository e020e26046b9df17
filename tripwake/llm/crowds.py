"""Split oversized MinHash buckets with prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).

Texts that share a long passage, such as pages built from one template, hash to the same buckets
without being near-duplicates. Comparing all pairs would be quadratic in the bucket size.

Under any global n-gram ordering, two sets with similarity t share an n-gram within the first 1 - t
fraction of each set, its *prefix*. Here, *common* n-grams (those repeated in a sample of the
oversized buckets) sort last, and the rest sort by exact frequency, rarest first. Each oversized
bucket is split into one bucket per prefix n-gram, and a text also stays in the original bucket only
if its prefix includes common n-grams. Every similar pair in an oversized bucket therefore still
shares a bucket, regardless of the sample.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    desc,
    explode,
    expr,
    pmod,
    xxhash64,
)

from tripwake.llm import frames
from tripwake.llm.minhash import distinct_ngrams, ngram_hashes
from tripwake.llm.texts import lengths_to_bounds, iter_text_batches, list_array
from tripwake.operators.joins import lookup_join
from tripwake.storage.scratch import cached


@dataclass(frozen=True)
class PrefixFilter:
    """Splits oversized buckets by prefix n-gram.

    Samples about `sample_texts` texts per bucket to identify up to `most_common` common n-grams.
    """

    ngram: int
    threshold: float
    sample_texts: int = 32
    most_common: int = 2**22

    def split(self, texts_df: DataFrame) -> DataFrame | None:
        """Materialize one row per text with its `id` and the buckets that replace its `crowds`.

        The input has `id`, `text`, `crowds` (the text's oversized buckets) and `crowd_size` (the
        size of the smallest one). Return None if every text would stay in its original buckets,
        as happens with near-duplicates.
        """
        with cached(self._sets(texts_df, self._common(texts_df))) as ngram_sets_df:
            if ngram_sets_df.where("size(rare) >= n_prefix").isEmpty():
                return None
            postings_df = ngram_sets_df.select("id", explode("rare").alias("ngram"))
            # N-grams found in the same set of texts produce identical buckets, so they share a key.
            id_set_hash = bit_xor(xxhash64("id")).alias("holders")
            counts_df = postings_df.groupBy("ngram").agg(
                count("*").alias("n"), id_set_hash
            )
            with cached(counts_df.where("n > 1")) as repeated_df:
                shared = lookup_join(
                    postings_df, repeated_df, ["ngram"], salt_by="id", how="inner"
                ).groupBy("id")
                shared = shared.agg(
                    expr("sort_array(collect_list(struct(n, holders))) shared")
                )
                return frames.store(
                    _build_prefix_buckets(ngram_sets_df, shared), "prefixes"
                )

    def _common(self, texts_df: DataFrame) -> np.ndarray:
        """Return the sorted n-grams that occur in more than one sampled text.

        If there are more than `most_common`, prefer those from the largest buckets.
        """
        sample_df = texts_df.where(
            pmod(xxhash64("id"), col("crowd_size")) < self.sample_texts
        )
        common_df = (
            self._sets(sample_df, np.empty(0, np.int64))
            .select("crowd_size", explode("rare").alias("ngram"))
            .groupBy("ngram")
            .agg(count("*").alias("n"), F.sum("crowd_size").alias("weight"))
            .where("n > 1")
            .orderBy(desc("weight"), "ngram")
            .limit(self.most_common)
        )
        return np.sort(common_df.select("ngram").toArrow()["ngram"].to_numpy())

    def _sets(self, texts_df: DataFrame, common: np.ndarray) -> DataFrame:
        """Replace each text with its prefix length and its n-grams that are not in `common`."""
        n, threshold = self.ngram, self.threshold

        def extract_rare_ngrams(columns):
            for batch in iter_text_batches(columns):
                ngrams, bounds = distinct_ngrams(*ngram_hashes(batch, n))
                ngrams = ngrams.view(np.int64)
                sizes = np.diff(bounds)
                is_rare = common.searchsorted(ngrams) == common.searchsorted(
                    ngrams, "right"
                )
                min_overlap = np.ceil(threshold * sizes - 1e-6).astype(np.int64)
                rare_ngrams = list_array(
                    lengths_to_bounds(is_rare)[bounds], ngrams[is_rare]
                )
                yield {"n_prefix": sizes - min_overlap + 1, "rare": rare_ngrams}

        ngram_cols = frames.apply_arrow_udf(
            extract_rare_ngrams, "n_prefix long, rare array<long>", "text"
        )
        return texts_df.select("id", "crowds", "crowd_size", ngram_cols)


def _build_prefix_buckets(ngram_sets_df: DataFrame, shared_df: DataFrame) -> DataFrame:
    """Build each text's replacement buckets from its prefix.

    N-grams unique to a text come first in its prefix but produce no buckets.
    """
    prefix_sql = "array_distinct(slice(shared, 1, greatest(n_prefix - (n_rare - size(shared)), 0)))"
    buckets_sql = "flatten(transform(crowds, crowd -> transform(prefix, name -> xxhash64(crowd, name))))"
    return (
        ngram_sets_df.selectExpr(
            "id", "crowds", "int(n_prefix)", "size(rare) AS n_rare"
        )
        .join(shared_df, "id", "left")
        .withColumn("shared", expr("coalesce(shared.holders, array())"))
        .withColumn("prefix", expr(prefix_sql))
        .selectExpr(
            "id", f"{buckets_sql} || if(n_rare < n_prefix, crowds, array()) AS instead"
        )
    )
