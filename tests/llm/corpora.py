"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCS_SCHEMA = "doc_id long, text string"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "row id digest key lot size bucket block host cohort rank copy rest _salts a.b".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random synthetic words, some with non-ASCII letters."""
    rng = random.Random(seed)
    syllables = "ba de fi go lu mä né po ra si tu vo".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 11]) for start in range(0, n_words, 11))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def expected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each id to its degree and the minimum id in its connected component."""
    adjacency = {node: set() for node in ids}
    for left, right in edges:
        adjacency[left].add(right)
        adjacency[right].add(left)
    roots = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += adjacency[node]
    return {node: (len(adjacency[node]), roots[node]) for node in adjacency}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
