"""Per-line character, word and repetition features for the quality classifier."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np

from tripwake.llm.texts import HASH_MULTIPLIER, Texts, changes, mix, segment_ids

_CHAR_CLASSES = {
    "lower": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "period": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "bracket": b"\"'()[]-",
    "separator": b"|/\\_=<>",
}
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (n for n, members in enumerate(_CHAR_CLASSES.values()) if byte in members),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
FEATURES = (
    *_CHAR_CLASSES,
    *("symbol", "length", "word_length", "short_words", "long_words", "capital_start"),
    *("full_stop", "stutters", "repeated_words", "repeated_phrases"),
)


@dataclass(frozen=True)
class Lines:
    """The non-blank lines of a batch of texts. Text `i` spans lines `bounds[i]:bounds[i + 1]`."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def _flag_duplicates(keys: np.ndarray) -> np.ndarray:
    """Flag hashes that occurred earlier. Indices are packed into the low bits to sort only once."""
    index_bits = len(keys).bit_length()
    sorted_keys = np.sort(
        mix(keys) << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    seen = np.zeros(len(keys), bool)
    seen[
        sorted_keys[~changes(sorted_keys >> index_bits)] & np.uint64(2**index_bits - 1)
    ] = True
    return seen


def extract_line_features(texts: Texts) -> Lines:
    """Extract vocabulary-independent features for each line, scaled between 0 and about 1."""
    words = texts.words()
    text_ids = segment_ids(words.bounds)
    n_words = len(words.starts)
    is_line_start = np.zeros(n_words + 1, bool)
    is_line_start[
        np.searchsorted(words.starts, np.flatnonzero(texts.data == ord("\n")))
    ] = True
    is_line_start[words.bounds] = True
    word_bounds = np.flatnonzero(is_line_start)
    first = word_bounds[:-1]
    last = word_bounds[1:] - 1
    line_ids = segment_ids(word_bounds)
    starts = words.starts[first]
    ends = words.starts[last] + words.lengths[last]
    lengths = ends - starts
    word_counts = np.diff(word_bounds)

    classes = texts.kinds(_BYTE_TO_CLASS)
    # Segments alternate between the whitespace before a line and the line itself.
    offsets = np.concatenate(
        ([0], np.column_stack((starts, ends)).ravel(), [len(classes)])
    )
    bins = (
        np.repeat(np.arange(len(offsets) - 1) * _N_CHAR_CLASSES, np.diff(offsets))
        + classes
    )
    counts = np.bincount(bins, minlength=(len(offsets) - 1) * _N_CHAR_CLASSES)
    class_fractions = counts.reshape(-1, _N_CHAR_CLASSES)[1::2] / lengths[:, None]

    def mean_per_line(word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values, first, dtype=np.int64) / word_counts

    previous = np.roll(words.hashes, 1)
    trigrams = (
        np.roll(words.hashes, 2) * HASH_MULTIPLIER + previous
    ) * HASH_MULTIPLIER + words.hashes
    position = np.arange(n_words) - words.bounds[text_ids]
    trigrams = np.where(
        position >= 2, trigrams, position.astype(np.uint64) * HASH_MULTIPLIER
    )
    features = np.column_stack(
        (
            np.sqrt(class_fractions),
            np.log1p(np.minimum(lengths, 3000)) / 8,
            mean_per_line(np.minimum(words.lengths, 20)) / 10,
            mean_per_line(words.lengths <= 3),
            mean_per_line(words.lengths > 20),
            np.isin(texts.data[starts], list(_CHAR_CLASSES["upper"])),
            np.isin(texts.data[ends - 1], list(b".!?\"'")),
            mean_per_line((words.hashes == previous) & ~is_line_start[:-1]),
            mean_per_line(_flag_duplicates(words.hashes + line_ids.astype(np.uint64))),
            mean_per_line(_flag_duplicates(trigrams + text_ids.astype(np.uint64))),
        )
    )
    return Lines(
        features.astype(np.float32), lengths, np.searchsorted(first, words.bounds)
    )
