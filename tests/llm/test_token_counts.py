"""Tests that token counts match the tokenizer libraries and cached texts are not re-encoded."""

import json
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    DOCS_SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import read_rows
from tripwake.llm import queries
from tripwake.llm.__main__ import main
from tripwake.llm.texts import Texts
from tripwake.llm.token_counts import TokenizerFile, count_tokens

TEXTS = [
    None,
    "",
    " ",
    "a  b\n",
    "a b",
    "<|endoftext|>",
    "é😀",
    "é",
    generate_text(1, 50_000),
    "a b",
]


def get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def make_reference_counter(filename: str):
    if filename.endswith(".model"):
        processor = SentencePieceProcessor(model_file=get_tokenizer_path(filename))
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(filename))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def as_texts(texts: list[str]) -> Texts:
    return Texts.of(pa.array(texts, pa.string()))


def test_per_word_counts_match_full_text_encoding():
    tokenizer = TokenizerFile.read(get_tokenizer_path("byte_bpe_50k.json"))
    assert tokenizer.splits_before_space
    per_word_counter = tokenizer.counter()
    reference_counter = make_reference_counter("byte_bpe_50k.json")
    whitespace = [chr(code) for code in range(0x110000) if chr(code).isspace()] + [
        "\u180e",
        "\ufeff",
    ]
    fragments = [
        " ",
        "\n",
        "\n\n",
        "the",
        "'",
        "'ll",
        "s",
        "12",
        "...",
        "à",
        "漢",
        "<|endoftext|>",
    ]
    fragment_strategy = (
        st.sampled_from(fragments)
        | st.sampled_from(whitespace)
        | st.characters(codec="utf-8")
    )

    @settings(deadline=None, max_examples=300)
    @given(st.lists(st.lists(fragment_strategy, max_size=20).map("".join), max_size=8))
    def assert_counts_match(texts):
        assert per_word_counter(as_texts(texts)).tolist() == list(
            map(reference_counter, texts)
        )

    assert_counts_match()
    boundary_cases = [
        f"a{left}{space}{right}b"
        for space in whitespace
        for left in fragments
        for right in fragments
    ]
    assert per_word_counter(as_texts(boundary_cases)).tolist() == list(
        map(reference_counter, boundary_cases)
    )


@pytest.mark.parametrize(
    "part, change",
    [
        ("normalizer", {"type": "Strip", "strip_left": True, "strip_right": True}),
        ("pre_tokenizer", {"add_prefix_space": True}),
        ("pre_tokenizer", {"use_regex": False}),
        ("added_tokens", {"rstrip": True}),
        ("added_tokens", {"content": "two words"}),
    ],
)
def test_encodes_full_text_when_whitespace_splitting_is_unsafe(part, change):
    config = json.loads(
        TokenizerFile.read(get_tokenizer_path("byte_bpe_50k.json")).content
    )
    original = config[part] or {}
    config[part] = (
        [original[0] | change] if isinstance(original, list) else original | change
    )
    tokenizer = TokenizerFile("tokenizers", json.dumps(config).encode())
    text = "two words <|endoftext|>  and\nlines   more"
    expected = len(
        Tokenizer.from_buffer(tokenizer.content).encode(text, add_special_tokens=False)
    )
    assert not tokenizer.splits_before_space
    assert tokenizer.counter()(as_texts([text])).tolist() == [expected]


def test_encodes_each_distinct_word_of_long_text_once(monkeypatch):
    tokenizer_inputs = []
    text = generate_text(2, 20_000)
    reference_counter = make_reference_counter("byte_bpe_50k.json")

    def record_and_count(word: str) -> int:
        tokenizer_inputs.append(word)
        return reference_counter(word)

    monkeypatch.setattr(TokenizerFile, "_text_counter", lambda _: record_and_count)
    per_word_counter = TokenizerFile.read(
        get_tokenizer_path("byte_bpe_50k.json")
    ).counter()
    assert per_word_counter(as_texts([text, "", text])).tolist() == [
        reference_counter(text),
        0,
        reference_counter(text),
    ]
    assert max(map(len, tokenizer_inputs)) <= 10 and len(tokenizer_inputs) == len(
        set(tokenizer_inputs)
    )


def test_shared_cache_isolates_counts_by_tokenizer(spark, tmp_path):
    for filename in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"):
        reference_counter = make_reference_counter(filename)
        assert_same_rows(
            count_tokens(
                documents(spark, TEXTS), get_tokenizer_path(filename), str(tmp_path)
            ),
            [
                (n, len((text or "").encode()), reference_counter(text), False)
                for n, text in enumerate(TEXTS)
            ],
        )


@pytest.mark.parametrize("limits", [None, "tiny_limits"])
def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, request, limits
):
    if limits:
        request.getfixturevalue(limits)
    runs = [
        ["a", "b b", *["c"] * 20, *"defghijklmnopqrstuvwxyz"],
        ["a", "a", "c", "A", "A"],
        ["A"],
    ]
    cached_texts = set()
    for texts in runs:
        counts_df = count_tokens(
            documents(spark, texts),
            get_tokenizer_path("byte_bpe_50k.json"),
            str(tmp_path),
        )
        expected = [
            (n, len(t), len(t.split()), t in cached_texts) for n, t in enumerate(texts)
        ]
        assert_same_rows(counts_df, expected)
        cached_texts.update(texts)
        assert spark.read.parquet(str(tmp_path)).count() == len(cached_texts)


def test_handles_edge_case_rows_and_rejects_unknown_tokenizer_format(spark, tmp_path):
    rows = [(1, "a"), (1, "a"), (1, "b b"), (None, "a"), (None, None)]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    args = get_tokenizer_path("byte_bpe_50k.json"), str(tmp_path)
    assert count_tokens(docs_df.limit(0), *args).collect() == []
    counts_df = count_tokens(docs_df, *args).select("doc_id", "n_tokens")
    assert_same_rows(counts_df, [(1, 1), (1, 1), (1, 2), (None, 1), (None, 0)])
    with pytest.raises(ValueError, match="not one of"):
        TokenizerFile.read("vocabulary.txt")


def test_sample_document_counts_match_reference_tokenizer(spark, sample_dir):
    reference_counter = make_reference_counter("byte_bpe_50k.json")
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            n_tokens := reference_counter(row["text"]),
            n_tokens > 512,
            False,
        )
        for row in read_rows(sample_dir, "documents")
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)


def test_cli_reuses_cache(spark, sample_dir, tmp_path):
    for run in ("first", "second"):
        main(
            f"token_counts --data {sample_dir} --cache {tmp_path} --save {tmp_path}/{run}".split()
        )
        cache_flags_df = (
            spark.read.parquet(f"{tmp_path}/{run}").select("cached").distinct()
        )
        assert cache_flags_df.collect() == [(run == "second",)]
