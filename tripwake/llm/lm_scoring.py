"""Score documents by masked pseudo-log-likelihood, using a network trained on the same corpus.

A document's score is the sum over its tokens of log P(token | left and right context), following
Salazar et al., "Masked Language Model Scoring" (2020). Tokens are runs of letters and digits,
with ASCII letters lowercased, and runs of punctuation or symbols.

The vocabulary is built from all documents, and training makes one pass over every token.
Training runs in rounds over disjoint splits of the corpus: each task updates the current weights
on its partition, and the results are averaged (McDonald, Hall and Mann, 2010).

The network predicts a shortlist of frequent tokens, plus a single class for all rare tokens
(Schwenk, 2007). A rare token's probability is the class probability times its relative frequency
in the class. The full token counts grow with the corpus, so they stay in a table and are joined.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    explode,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from tripwake.llm import frames
from tripwake.llm.texts import (
    Texts,
    Tokens,
    lengths_to_bounds,
    iter_text_batches,
    list_array,
    segment_ids,
)
from tripwake.llm.window_network import NetworkShape, Trainer, WindowNetwork

# Class of each byte: 0 for separators, 1 for word characters, 2 for punctuation and symbols.
_BYTE_CLASSES = bytes(
    1 if byte > 127 or chr(byte).isalnum() else 2 * (byte > 32) for byte in range(256)
)
_WEIGHT_SUMS_SCHEMA = "part int, fan int, n long, total array<double>"
_WEIGHTS_PER_ROW = 2**13
_TASKS_PER_SUM = 512
_BATCH_TOKENS = 1024
# Pseudo-count that gives unseen tokens a non-zero probability, below that of a token seen once.
_UNSEEN_COUNT = 0.5


def _tokenize(texts: Texts) -> Tokens:
    return texts.lowered().tokens(texts.kinds(_BYTE_CLASSES))


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A masked language model over a shortlist of frequent tokens.

    `vocabulary` holds the shortlist's token hashes and `counts` their frequencies, with one extra
    entry for the rare-token class. `token_counts` holds the count `n` of every `token` in the
    corpus. It is a scratch table, so it is only valid until scratch storage is cleaned up.
    """

    shape: NetworkShape
    vocabulary: np.ndarray
    counts: np.ndarray
    weights: np.ndarray | None = None
    token_counts: DataFrame | None = None

    def network(self) -> WindowNetwork:
        return WindowNetwork(self.shape, self.counts, self.weights)

    def encode(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids padded around each text, and each token's position and text index."""
        radius = self.shape.radius
        pad_id = len(self.counts)
        vocab_ids = pc.index_in(
            tokens.hashes.view(np.int64), value_set=pa.array(self.vocabulary)
        )
        oov_ids = pad_id + 1 + (tokens.hashes % self.shape.buckets).astype(np.int32)
        text_ids = segment_ids(tokens.bounds)
        positions = np.arange(len(text_ids)) + radius * (text_ids + 1)
        ids = np.full(len(text_ids) + radius * len(tokens.bounds), pad_id)
        ids[positions] = pc.coalesce(vocab_ids, oov_ids).to_numpy()
        return ids, positions, text_ids


def score_documents(
    docs: DataFrame, model: MaskedLanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens`, `log_likelihood` (natural log) and per-token `perplexity` columns.

    Texts are not truncated. A null or blank text has no tokens, a log-likelihood of 0 and a
    null perplexity. Scores depend only on the text, so ids may be null or duplicated.
    """
    packed = frames.pack(docs, digest=frames.content_digest(text_col))
    network_scores = _score_with_network(
        replace(model, token_counts=None), col("row")[text_col]
    )
    # Key rare tokens by a numeric row id, which is cheaper to shuffle than the digest.
    indexed = packed.select("digest", network_scores).withColumn(
        "no", monotonically_increasing_id()
    )
    base_scores = frames.store(indexed, "network-scores")

    # No rare token is more frequent than a shortlisted one, which limits join key skew.
    rare_tokens = base_scores.select("no", explode("rare").alias("token"))
    corrections = (
        frames.join_materialized(rare_tokens, model.token_counts, ["token"], "inner")
        .groupBy("no")
        .agg(F.sum(log(col("n") / _UNSEEN_COUNT)).alias("gain"))
    )
    scores = (
        base_scores.join(corrections, "no", "left")
        .selectExpr(
            "digest", "n_tokens", "if_unseen + coalesce(gain, 0) AS log_likelihood"
        )
        .dropDuplicates(["digest"])
        .withColumn("perplexity", exp(-try_divide("log_likelihood", "n_tokens")))
    )
    scored = frames.join_materialized(
        packed, frames.store(scores, "scores"), ["digest"], "left"
    )
    return frames.unpack(scored, "n_tokens", "log_likelihood", "perplexity")


def _score_with_network(model: MaskedLanguageModel, text: Column) -> Column:
    """Compute `n_tokens`, the `rare` tokens and `if_unseen`, the score treating them as unseen."""
    unseen_log_prob = np.log(_UNSEEN_COUNT / (model.counts[-1] - 1 + _UNSEEN_COUNT))

    def score_batches(columns):
        network = model.network()
        for texts in iter_text_batches(columns):
            tokens = _tokenize(texts)
            ids, positions, text_ids = model.encode(tokens)
            is_rare = ids[positions] >= len(model.vocabulary)
            scores = np.where(is_rare, unseen_log_prob, 0)
            for start in range(0, len(positions), _BATCH_TOKENS):
                batch_slice = slice(start, start + _BATCH_TOKENS)
                scores[batch_slice] += network.log_probabilities(
                    ids, positions[batch_slice]
                )
            n_rare = np.bincount(text_ids[is_rare], minlength=len(texts))
            yield {
                "n_tokens": np.bincount(text_ids, minlength=len(texts)),
                "if_unseen": np.bincount(text_ids, scores, len(texts)).astype(float),
                "rare": list_array(
                    lengths_to_bounds(n_rare), tokens.hashes[is_rare].view(np.int64)
                ),
            }

    schema = "n_tokens long, if_unseen double, rare array<long>"
    return frames.apply_arrow_udf(score_batches, schema, frames.utf8(text))


def train_masked_model(
    docs: DataFrame,
    vocabulary_size: int = 32_767,
    shape: NetworkShape = NetworkShape(),
    steps: Sequence[float] = (1 / 16, 1 / 4),
    text_col: str = "text",
) -> MaskedLanguageModel:
    """Train on all documents, averaging weights at each corpus fraction in `steps` and at the end.

    Only the network and its shortlist of `vocabulary_size` tokens are collected to the driver.
    The weights vary slightly with the input partitioning. If the corpus has no tokens, the model
    scores every text as 0.
    """
    texts = docs.select(frames.utf8(text_col).alias("text"))
    counts = texts.mapInArrow(_count_tokens, "token long, n long").groupBy("token")
    counts = frames.store(counts.agg(F.sum("n").alias("n")), "tokens")
    model = _unigram_model(counts, vocabulary_size, shape)
    hash_fraction = pmod(xxhash64("text"), 2**20) / 2**20
    for low, high in pairwise((0, *steps, 1)):
        model = _run_training_round(
            model, texts.where((hash_fraction >= low) & (hash_fraction < high))
        )
    return replace(model, token_counts=counts)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    text_batches = iter_text_batches(batch["text"] for batch in batches)
    for chunks in batched(
        (_tokenize(texts).hashes.view(np.int64) for texts in text_batches), 64
    ):
        counts = pa.chunked_array(chunks, pa.int64()).value_counts()
        yield pa.record_batch(counts.flatten(), ["token", "n"])


def _unigram_model(
    counts: DataFrame, vocab_size: int, shape: NetworkShape
) -> MaskedLanguageModel:
    (n_tokens,) = counts.agg(F.sum("n")).first()
    top_tokens = counts.orderBy(desc("n"), "token").limit(vocab_size).toArrow()
    vocab_counts = top_tokens["n"].to_numpy()
    # Add one so that unseen tokens also get a non-zero probability.
    n_rare_tokens = (n_tokens or 0) - vocab_counts.sum() + 1
    vocabulary = top_tokens["token"].to_numpy()
    return MaskedLanguageModel(
        shape, vocabulary, np.append(vocab_counts, n_rare_tokens)
    )


def _sum_weighted_parameters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    n_tokens, total = 0, 0
    for batch in batches:
        n_tokens += batch["n"].to_numpy().sum()
        total += batch["total"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
    keys = {name: batch[name][:1] for name in ("part", "fan")}
    yield pa.record_batch(keys | {"n": [n_tokens], "total": [total]})


def _run_training_round(
    model: MaskedLanguageModel, texts: DataFrame
) -> MaskedLanguageModel:
    """Train on each partition, then tree-aggregate the parameters into a token-weighted mean."""

    def train_partition(batches):
        trainer, n_tokens = Trainer(model.network()), 0
        for text_batch in iter_text_batches(batch["text"] for batch in batches):
            ids, positions, _ = model.encode(_tokenize(text_batch))
            trainer.learn(ids, positions)
            n_tokens += len(positions)
        if n_tokens:
            total = trainer.network.weights.astype(float) * n_tokens
            bounds = np.append(np.arange(0, len(total), _WEIGHTS_PER_ROW), len(total))
            chunk_ids = np.arange(len(bounds) - 1, dtype=np.int32)
            group_ids = np.full_like(
                chunk_ids, TaskContext.get().partitionId() // _TASKS_PER_SUM
            )
            n = np.full(len(chunk_ids), n_tokens)
            yield pa.record_batch(
                dict(
                    part=chunk_ids, fan=group_ids, n=n, total=list_array(bounds, total)
                )
            )

    sums = texts.mapInArrow(train_partition, _WEIGHT_SUMS_SCHEMA)
    for keys in (["part", "fan"], ["part"]):
        sums = sums.groupBy(keys).applyInArrow(
            _sum_weighted_parameters, _WEIGHT_SUMS_SCHEMA
        )
    sums = sums.toArrow().sort_by("part")
    if not len(sums):
        return model
    mean_weights = pc.list_flatten(sums["total"]).to_numpy() / sums["n"][0].as_py()
    return replace(model, weights=mean_weights.astype(np.float32))
