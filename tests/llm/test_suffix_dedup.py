"""Tests that suffix-sort deduplication matches a brute-force sliding-window implementation."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import read_rows
from tripwake.llm import queries
from tripwake.llm.suffix_dedup import SuffixDedup
from tripwake.llm.suffix_sort import find_repeated_windows


def brute_force_dedup(
    texts: dict[int, str | None], width: int
) -> list[tuple[int, list, bytes]]:
    """Return the ID, removed spans and remaining bytes for each document."""
    seen, result = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [
            data[offset : offset + width] for offset in range(len(data) - width + 1)
        ]
        spans = []
        for offset in (
            offset for offset, window in enumerate(windows) if window in seen
        ):
            start = spans.pop()[0] if spans and offset <= spans[-1][1] else offset
            spans.append((start, offset + width))
        seen.update(windows)
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        result.append(
            (
                doc_id,
                spans,
                b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])),
            )
        )
    return result


def assert_matches_brute_force(dedup: SuffixDedup, spark, texts: list) -> None:
    rows = sorted(dedup.mark(documents(spark, texts)).collect())
    actual = [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in rows
    ]
    assert actual == brute_force_dedup(dict(enumerate(texts)), dedup.width)


@settings(deadline=None)
@given(st.lists(st.sampled_from([b"\0", b"\xff", b"abababababab"])), st.integers(1, 30))
def test_groups_repeated_windows_in_sorted_order(fragments, width):
    data = b"".join(fragments)
    windows = [data[offset : offset + width] for offset in range(len(data) - width + 1)]
    suffixes, group_ids = find_repeated_windows(
        np.frombuffer(data, np.uint8), np.arange(len(windows)), width
    )
    repeated = sorted(window for window in windows if windows.count(window) > 1)
    assert [windows[suffix] for suffix in suffixes] == repeated
    assert list(group_ids) == [
        n for n, (_, group) in enumerate(groupby(repeated)) for _ in group
    ]


@pytest.mark.parametrize(
    "dedup",
    [
        SuffixDedup(),
        SuffixDedup(block_bytes=5000, bucket_bytes=300, sample_share=1),
        SuffixDedup(block_bytes=5000, bucket_bytes=1000, fan_out=7),
    ],
    ids=["default", "tiny_buckets_and_frequent_anchors", "three_passes"],
)
def test_deduplicates_documents_passages_and_periodic_texts(spark, dedup):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 12_000)
    texts = [
        *(
            f"{generate_text(n, 15)} {passage[: 30 + 7 * n]} {generate_text(-n - 500, 15)}"
            for n in range(10, 70)
        ),
        *[passage] * 30,
        *("ab " * n for n in (10, 300, 16, 17, 18, 2000)),
        *(long_text, apply_random_edits(long_text, 1, 200), generate_text(3, 40) * 2),
        *(None, "", "x" * 49, "x" * 49, "y" * 25, "y" * 25, "y" * 50, "y" * 50),
    ]
    assert_matches_brute_force(dedup, spark, texts)


@pytest.mark.parametrize("width", [1, 7, 12, 27])
def test_matches_brute_force_across_widths_on_small_alphabet(spark, width):
    rng = random.Random(width)
    texts = [
        "".join(rng.choices(["a", "é", "\0aaaa"], k=rng.randrange(90)))
        for _ in range(80)
    ]
    assert_matches_brute_force(
        SuffixDedup(width, block_bytes=999, bucket_bytes=400, sample_share=0.3),
        spark,
        texts,
    )


def test_preserves_valid_utf8_and_columns_for_edge_case_rows(spark):
    passage = "0123456789" * 5
    rows = [
        (-2, f"é{passage}é"),
        (1, f"one ©{passage}è two"),
        (2, passage),
        (3, None),
        (4, ""),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[1], (None, "a")], DOCS_SCHEMA)
    )
    deduped_df = SuffixDedup().deduplicate(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [rows[0], (1, "one  two"), *rows[3:]]
    )
    assert SuffixDedup().mark(docs_df.limit(0)).collect() == []


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in brute_force_dedup(texts, 50)
        for n_bytes in [len(texts[doc_id].encode())]
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)
