"""Strict JSON parsing built on Spark's variant type.

Spark's JSON functions are permissive: they ignore trailing content, coerce numbers to strings
and cannot distinguish a missing key from a null. Validation needs to detect all three cases.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    concat,
    lit,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tripwake.functions.columns import ColumnOrName, first_match
from tripwake.session import register_module_by_value

register_module_by_value(__name__)

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches an entire flat object, a string, or a structural character (bracket, brace or comma).
_STRUCTURE_PATTERN = re.compile(
    rf'\{{(?:[^"\[{{}}]++|{_STRING_PATTERN})*+\}}|{_STRING_PATTERN}|([\[\]{{}},])'
)
_LINE_BREAK_PATTERN = re.compile(r"[\r\n]\s*+")


def parse(text: ColumnOrName, schema: str = "variant") -> Column:
    """Parse a string containing exactly one JSON value; return null for any other input.

    Values that do not match `schema` become null, at any nesting level.

    The text is wrapped in an array with its own hash appended as a sentinel. The sentinel is the
    second element only if there is no trailing content. For duplicate keys the last value is used,
    provided that `allow_duplicate_json_keys` has been called for the session.
    """
    sentinel = xxhash64(text)
    wrapped_json = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))

    def unwrap_value(pair: Column) -> Column:
        sentinel_matches = try_variant_get(pair, "$[1]", "bigint") == sentinel
        return when(sentinel_matches, try_variant_get(pair, "$[0]", schema))

    return transform(F.array(try_parse_json(wrapped_json)), unwrap_value)[0]


def members(text: ColumnOrName) -> Column:
    """Parse a JSON object into a map of key to variant; return null for any other input."""
    return parse(text, "map<string, variant>")


def array_length(text: ColumnOrName) -> Column:
    """Return the length of a JSON array without copying its elements, or null for other input."""
    return array_size(parse(text, "array<boolean>"))


def as_integer(value: Column) -> Column:
    """Return a variant's value if it is an integer literal that fits in 64 bits, otherwise null."""
    return when(
        schema_of_variant(value) == "BIGINT", try_variant_get(value, "$", "bigint")
    )


def type_name(variant_schema: Column) -> Column:
    """Map a `schema_of_variant` result to its JSON type name."""
    prefixes = {
        "null": "VOID",
        "boolean": "BOOLEAN",
        "string": "STRING",
        "array": "ARRAY",
        "object": "OBJECT",
    }
    cases = {
        name: variant_schema.startswith(prefix) for name, prefix in prefixes.items()
    }
    return first_match(cases, otherwise="number")


def _split_array(text: str) -> list[str]:
    elements = []
    depth = 0
    start = text.index("[") + 1
    for token in _STRUCTURE_PATTERN.finditer(text, start):
        if delimiter := token[1]:
            depth += (delimiter in "[{") - (delimiter in "]}")
            if depth < 0 or (depth == 0 and delimiter == ","):
                elements.append(
                    _LINE_BREAK_PATTERN.sub("", text[start : token.start()].strip())
                )
                start = token.end()
    return elements


def extract_array_elements(text: ColumnOrName) -> Column:
    """Split a valid, non-empty JSON array into one single-line JSON string per element.

    Elements are sliced from the source text, however deeply they nest, so numbers and escape
    sequences are preserved verbatim.
    """

    def split_batch(arrays: pa.Array) -> pa.Array:
        return pa.array(
            [_split_array(array.as_py()) for array in arrays], pa.list_(pa.string())
        )

    return arrow_udf(split_batch, "array<string>")(text)


def encode(struct: ColumnOrName) -> Column:
    """Serialize a struct to JSON, keeping nulls so validation can tell them from missing keys."""
    return to_json(struct, {"ignoreNullFields": "false"})
