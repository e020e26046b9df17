"""Score document quality with a line-level conditional random field, defined in `line_crf`."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, xxhash64

from tripwake.llm import frames
from tripwake.llm.line_crf import LineCrf
from tripwake.llm.line_features import FEATURES, Lines, extract_line_features
from tripwake.llm.texts import lengths_to_bounds, iter_text_batches, list_array


def _extract_line_features(columns):
    for texts in iter_text_batches(columns):
        lines = extract_line_features(texts)
        yield {
            "features": list_array(
                lines.bounds * len(FEATURES), lines.features.ravel()
            ),
            "lengths": list_array(lines.bounds, lines.lengths),
        }


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 4000,
    sample_lines: int = 100_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> LineCrf:
    """Fit the model to labels of 0 (bad) and 1 (good), ignoring nulls and other values.

    Documents are sampled by id hash, up to `sample_docs` labels and `sample_lines` total lines,
    and are never truncated. Line features are extracted on the executors, so no text is collected
    to the driver. If there is no labelled text, the model classifies every line as good.
    """
    sampled_labels = (
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("int").alias("label")
        )
        .where("label IN (0, 1) AND id IS NOT NULL")
        .withColumn("lot", xxhash64("id"))
        .orderBy("lot", "label")
        .limit(sample_docs)
    )
    features = frames.apply_arrow_udf(
        _extract_line_features, "features array<float>, lengths array<long>", "text"
    )
    texts = docs.select(col(id_col).alias("id"), frames.utf8(text_col).alias("text"))
    sample = texts.join(broadcast(sampled_labels), "id").select(
        "lot", "label", features
    )
    sample = frames.store(sample.where("size(lengths) > 0"), "lines")

    selected_hashes = []
    remaining_lines = sample_lines
    for id_hash, n_lines in sorted(
        sample.groupBy("lot").agg(F.sum(size("lengths"))).collect()
    ):
        if n_lines <= remaining_lines:
            selected_hashes.append(id_hash)
            remaining_lines -= n_lines
    if not selected_hashes:
        return LineCrf.untrained()
    rows = sample.where(
        f"lot IN ({', '.join(f'{id_hash}L' for id_hash in selected_hashes)})"
    ).toArrow()
    rows = rows.sort_by([("lot", "ascending"), ("label", "ascending")])
    lines = Lines(
        pc.list_flatten(rows["features"]).to_numpy().reshape(-1, len(FEATURES)),
        pc.list_flatten(rows["lengths"]).to_numpy(),
        lengths_to_bounds(pc.list_value_length(rows["lengths"]).to_numpy()),
    )
    return LineCrf.fit(lines, rows["label"].to_numpy())


def score_quality(docs: DataFrame, model: LineCrf, text_col: str = "text") -> DataFrame:
    """Add `score` (0 to 1) and `line_scores`, the marginal P(good) of each non-blank line.

    Texts are scored in full, without a shuffle. A null or blank text has no lines and scores 0.
    Scores depend only on the text, so other columns may be null and rows may be duplicated.
    """

    def score_batches(columns):
        for texts in iter_text_batches(columns):
            lines = extract_line_features(texts)
            marginals = model.line_marginals(lines)
            line_scores = list_array(lines.bounds, marginals.astype(np.float32))
            yield {
                "score": model.qualities(lines, marginals),
                "line_scores": line_scores,
            }

    text = frames.utf8(col("row")[text_col])
    scores = frames.apply_arrow_udf(
        score_batches, "score double, line_scores array<float>", text
    )
    return frames.unpack(
        frames.pack(docs).select("row", scores), "score", "line_scores"
    )


def filter_by_quality(
    docs: DataFrame, model: LineCrf, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Return the documents that score at least `threshold`, preserving the input columns."""
    scored = score_quality(frames.pack(docs, text=col(text_col)), model)
    return frames.unpack(scored.where(col("score") >= threshold))
