"""Cached token counting, which avoids re-encoding a text with the same tokenizer."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from importlib import import_module, metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, octet_length, xxhash64

from tripwake.llm import frames
from tripwake.llm.texts import Texts, lengths_to_bounds, iter_text_batches
from tripwake.operators.joins import lookup_join
from tripwake.sources.tables import create_empty_df
from tripwake.storage.files import ManagedDirectory

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
_CACHE_SCHEMA = "digest binary, n_tokens long"
_BATCH_BYTES = 2**22
_ASCII_SPACE_TABLE = bytes(byte in b" \t\n\r" for byte in range(256))
# The last two UTF-8 bytes of each non-ASCII whitespace character; U+3000 is the highest.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(char.encode()[-2:])
    for char in filter(str.isspace, map(chr, range(128, 0x3001)))
]


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition, serialized with tasks so executors need no access to the file."""

    library: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        """Load a Hugging Face tokenizers `.json` file or a SentencePiece `.model` file."""
        file = Path(path)
        if file.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(f"{path} is not one of {', '.join(_LIBRARY_BY_EXTENSION)}")
        return cls(_LIBRARY_BY_EXTENSION[file.suffix], file.read_bytes())

    @property
    def version(self) -> str:
        """A digest of the library name, library version and tokenizer definition."""
        library = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(library.encode() + self.content).hexdigest()

    @property
    def splits_before_space(self) -> bool:
        """Whether the tokenizer always splits where whitespace follows non-whitespace.

        The byte-level regex does, unless a normalizer, prefix space or added token interferes.
        """
        if self.library != "tokenizers":
            return False
        definition = json.loads(self.content)
        pre_tokenizer = definition.get("pre_tokenizer") or {}
        has_whitespace_tokens = any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in definition.get("added_tokens", ())
        )
        uses_byte_level_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        alters_text = definition.get("normalizer") or pre_tokenizer.get(
            "add_prefix_space"
        )
        return uses_byte_level_regex and not (alters_text or has_whitespace_tokens)

    def counter(self) -> Callable[[Texts], np.ndarray]:
        """Return a function that counts tokens per untruncated text, without BOS, EOS or padding."""
        count = self._text_counter()
        if self.splits_before_space:
            return partial(_count_by_words, count)
        return lambda texts: _count_whole_texts(count, texts.to_arrow())

    def _text_counter(self) -> Callable[[str], int]:
        library = import_module(self.library)
        if self.library == "sentencepiece":
            model = library.SentencePieceProcessor(model_proto=self.content)
            return lambda text: len(model.encode(text))
        model = library.Tokenizer.from_buffer(self.content)
        model.no_truncation()
        model.no_padding()
        # Encode one text per call so the library uses only the task's own core.
        return lambda text: len(
            model.encode_batch_fast([text], add_special_tokens=False)[0]
        )


def _count_whole_texts(count: Callable[[str], int], texts: pa.Array) -> np.ndarray:
    return np.fromiter(map(count, texts.cast(pa.large_string()).to_pylist()), np.int64)


def _count_by_words(count: Callable[[str], int], texts: Texts) -> np.ndarray:
    """Count tokens per text by summing over its words, each with its leading whitespace.

    Encoding needs roughly 140 times the input size in memory, so a long text cannot be encoded
    in one call. Each distinct word in the batch is encoded only once.
    """
    space_positions = 2 + np.flatnonzero(texts.kinds(_ASCII_SPACE_TABLE)[2:])
    prev_byte = texts.data[space_positions - 1]
    prev_two_bytes = texts.data[space_positions - 2].astype(np.uint16) << 8 | prev_byte
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[space_positions] = (prev_byte > 32) & ~np.isin(
        prev_two_bytes, _UNICODE_SPACE_SUFFIXES
    )
    is_boundary[texts.bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    words = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
    cumulative_counts = lengths_to_bounds(
        _count_whole_texts(count, words.dictionary)[words.indices.to_numpy()]
    )
    return np.diff(cumulative_counts[np.searchsorted(boundaries, texts.bounds)])


@dataclass(frozen=True)
class CountCache:
    """Token counts keyed by content digest, with one Parquet directory per tokenizer version."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read the cache. Concurrent runs may leave duplicate digests with identical counts."""
        if not ManagedDirectory(self.spark, self.path).names():
            return create_empty_df(self.spark, _CACHE_SCHEMA)
        return self.spark.read.schema(_CACHE_SCHEMA).parquet(self.path)

    def append(self, entries_df: DataFrame) -> None:
        entries_df.write.mode("append").parquet(self.path)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `n_bytes`, `n_tokens` and `cached` (whether it was a cache hit).

    Content is normalized only in ways the tokenizer cannot detect: null becomes empty and invalid
    UTF-8 becomes U+FFFD. Grouping and cache joins use digests rather than texts; each distinct
    cache miss is then counted once, in full, and appended to the cache. Ids only distinguish
    copies of a text, so they may be null or duplicated. Every input row is returned.
    """
    tokenizer = TokenizerFile.read(tokenizer_path)
    cache = CountCache(docs.sparkSession, f"{cache_dir}/tokenizer={tokenizer.version}")
    content = frames.utf8(make_valid_utf8(text_col))
    texts = docs.select(
        col(id_col).alias("id"),
        xxhash64(id_col).alias("copy"),
        frames.content_digest(content).alias("digest"),
        content.alias("text"),
    )
    keys_df = texts.withColumn("n_bytes", octet_length("text").cast("long")).drop(
        "text"
    )
    keys_df = frames.store(keys_df, "digests")

    distinct_df = keys_df.groupBy("digest").agg(F.min("copy").alias("copy"))
    misses_df = frames.store(
        distinct_df.join(cache.read(), "digest", "left_anti"), "misses"
    )
    if n_misses := misses_df.count():
        cache.append(
            _compute_token_counts(
                _select_cache_misses(texts, keys_df, misses_df, n_misses), tokenizer
            )
        )

    counts_df = (
        distinct_df.join(cache.read(), "digest")
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
        .join(misses_df.selectExpr("digest", "false AS cached"), "digest", "left")
        .fillna({"cached": True})
    )
    joined_df = lookup_join(
        keys_df, frames.store(counts_df, "counts"), ["digest"], salt_by="copy"
    )
    return joined_df.select(col("id").alias(id_col), "n_bytes", "n_tokens", "cached")


def _select_cache_misses(
    texts: DataFrame, keys_df: DataFrame, misses_df: DataFrame, n_misses: int
) -> DataFrame:
    """Select the uncached texts with a semi or anti join, whichever needs the smaller key set."""
    join_keys = ["digest", "copy"]
    if 2 * n_misses <= keys_df.count():
        return frames.join_materialized(texts, misses_df, join_keys, "left_semi")
    skipped_df = frames.store(
        keys_df.select(join_keys).join(misses_df, join_keys, "left_anti"), "skipped"
    )
    return frames.join_materialized(texts, skipped_df, join_keys, "left_anti")


def _compute_token_counts(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def count_tokens_udf(columns):
        count = tokenizer.counter()
        for batch in iter_text_batches(columns, _BATCH_BYTES):
            yield {"n_tokens": count(batch)}

    return texts.select(
        "digest", frames.apply_arrow_udf(count_tokens_udf, "n_tokens long", "text")
    )
