"""Extract headings and tables from HTML.

Spark has no function that parses nested tags or decodes entities, so a single Arrow UDF extracts
the text from each page. The extracted values are then mapped to fields in Spark.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, rlike

from tripwake.functions.columns import ColumnOrName
from tripwake.session import register_module_by_value

register_module_by_value(__name__)

# The HTML elements that have no closing tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_HIDDEN_CONTENT_PATTERN = (
    r"!--.*?(?:-->|\Z)|(script|style)(?=[\s/>]).*?(?:</\1\s*>|\Z)|[!?][^>]*+>"
)
_ATTRIBUTES_PATTERN = r"""[\s/](?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_NOISE_PATTERN = re.compile(
    rf"(?is)<(?!/?t[rdh]>)(?:{_HIDDEN_CONTENT_PATTERN}|(/?[a-z][^\s/>]*+){_ATTRIBUTES_PATTERN}>)"
)
_BLOCK_PATTERN = re.compile(r"(?is)<(h2|table)>(.*?)(?:</\1>|\Z)|<(/?[a-z][^>]*+)>")
_HEADING, _TABLE = (
    re.compile(rf"(?is)<{tag}>(.*?)(?:</{tag}>|\Z)") for tag in ("h2", "table")
)
_INLINE_TAG_PATTERN = re.compile(r"(?i)<(?!/?t[rdh]>)/?[a-z][^>]*+>")
_ROW_START_PATTERN = re.compile(r"(?i)<tr>")
_CELL_TEXT_PATTERN = r"([^<]*+(?:<(?!/?t[rdh]>)[^<]*+)*+)"
_ANY_CELL, _HEADER_CELL, _DATA_CELL = (
    re.compile(f"(?i)<{tag}>{_CELL_TEXT_PATTERN}") for tag in ("t[dh]", "th", "td")
)

# (heading number, last word of the heading, column names, data rows)
Table = tuple[int, str | None, list[str], list[list[str]]]
_SPARK_TYPE = """array<struct<
    heading_no: bigint, last_word: string, header: array<string>, rows: array<array<string>>>>"""
_STRING_LIST_TYPE = pa.list_(pa.string())
_ARROW_TYPE = pa.struct(
    {
        "heading_no": pa.int64(),
        "last_word": pa.string(),
        "header": _STRING_LIST_TYPE,
        "rows": pa.list_(_STRING_LIST_TYPE),
    }
)


def _clean_html(page: str) -> str:
    """Strip comments, scripts, styles and attributes from a page."""

    def normalize_tag(match: re.Match) -> str:
        if not match[2]:
            return ""
        return (
            f"<{match[2]}></{match[2]}>" if match[0].endswith("/>") else f"<{match[2]}>"
        )

    return _NOISE_PATTERN.sub(normalize_tag, page)


def _last_word(heading: str) -> str | None:
    words = html.unescape(_INLINE_TAG_PATTERN.sub("", heading)).split()
    return words[-1] if words else None


def _rows(table: str) -> list[str]:
    return _ROW_START_PATTERN.split(_INLINE_TAG_PATTERN.sub("", table))[1:]


def _extract_cells(row: str, cell_pattern: re.Pattern) -> list[str]:
    cells = cell_pattern.findall(row)
    return list(map(html.unescape, cells)) if "&" in row else cells


def _extract_tables_under_headings(page: str) -> Iterator[Table]:
    open_tags = [""]
    pending_headings = [[]]
    heading_no = 0
    for block_tag, content, other_tag in _BLOCK_PATTERN.findall(_clean_html(page)):
        tag = (block_tag or other_tag).lower()
        if tag == "h2":
            heading_no += 1
            pending_headings[-1].append((heading_no, _last_word(content)))
        elif tag == "table":
            rows = [
                list(map(str.strip, _extract_cells(row, _ANY_CELL)))
                for row in _rows(content)
            ]
            yield from (
                (*heading, rows[0], rows[1:])
                for heading in pending_headings[-1]
                if rows
            )
            pending_headings[-1] = []
            heading_no += content.lower().count("<h2>")
        elif tag.startswith("/"):
            if tag[1:] in open_tags:
                depth = len(open_tags) - 1 - open_tags[::-1].index(tag[1:])
                del open_tags[depth:], pending_headings[depth:]
        elif tag not in _VOID_TAGS:
            open_tags.append(tag)
            pending_headings.append([])


def _extract_first_table(page: str) -> Iterator[Table]:
    page = _clean_html(page)
    if table := _TABLE.search(page):
        heading = _HEADING.search(page)
        rows = _rows(table[1])
        header = [name for row in rows for name in _extract_cells(row, _HEADER_CELL)]
        cells = [_extract_cells(row, _DATA_CELL) for row in rows[1:]]
        yield 1, heading and _last_word(heading[1]), header, cells


def _scrape_batch(
    pages: pa.Array, scrape: Callable[[str], Iterator[Table]]
) -> pa.Array:
    """Scrape a batch of pages, converting each result to Arrow immediately.

    As Python objects, a page's cells use many times more memory than the page itself.
    """
    result_type = pa.list_(_ARROW_TYPE)
    chunks = [
        pa.array([list(scrape(page.as_py() or ""))], result_type) for page in pages
    ]
    return pa.chunked_array(chunks, result_type).combine_chunks()


def _apply_scrape_udf(
    page: ColumnOrName, scrape: Callable[[str], Iterator[Table]]
) -> Column:
    def scrape_pages(pages: pa.Array) -> pa.Array:
        return _scrape_batch(pages, scrape)

    return arrow_udf(scrape_pages, _SPARK_TYPE)(page)


def tables_under_headings(page: ColumnOrName) -> Column:
    """Extract the next sibling table for each `h2`; multiple headings can share a table.

    The first row is the header, `th` and `td` both count as cells, and all values are trimmed.
    """
    return _apply_scrape_udf(page, _extract_tables_under_headings)


def first_table(page: ColumnOrName) -> Column:
    """Extract the page's first table, if any, along with the first `h2`.

    The `th` cells form the header and the `td` cells the data; whitespace is preserved.
    """
    return _apply_scrape_udf(page, _extract_first_table)


def has_table(page: ColumnOrName) -> Column:
    """Check for an opening table tag outside comments and scripts, stopping at the first match."""
    prefix_pattern = rf"(?:[^<]++|<(?:{_HIDDEN_CONTENT_PATTERN})|<(?!table[\s/>]))*+"
    return rlike(page, lit(rf"(?is)\A{prefix_pattern}<table"))
