"""Extract the main text of web pages by wrapper induction over pages from the same host."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    lower,
    max_by,
    min_by,
    octet_length,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from tripwake.llm import dom, frames
from tripwake.llm.wrappers import Wrapper
from tripwake.operators.joins import lookup_join

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# Distinct pages needed to induce a separate wrapper. Smaller families merge into the closest one.
_MIN_FAMILY_PAGES = 8


def extract_host(url: Column) -> Column:
    """Return the URL's lowercased host, or an empty string if it has none."""
    return regexp_extract(lower(coalesce(url, lit(""))), _HOST_PATTERN, 1)


def _hash_layout_paths(html: bytes) -> list[int]:
    """Hash the distinct DOM label paths from a page's root to its layout elements."""
    hashes = set()
    stack = [(dom.parse(html.decode(errors="replace")), 0)]
    while stack:
        node, path_hash = stack.pop()
        if node.tag not in dom.FLOW_TAGS:
            hashes.add(
                path_hash := crc32(f"<{node.tag} {node.names}".encode(), path_hash)
            )
        stack += [
            (child, path_hash) for child in node.children if child.tag != dom.TEXT_TAG
        ]
    return sorted(hashes)


def _with_layout(packed: DataFrame) -> DataFrame:
    """Add each page's DOM path hashes as `paths`, and their combined hash as `layout`."""

    def extract_paths(columns: Iterator[pa.Array]) -> Iterator[dict]:
        for column in columns:
            yield {
                "paths": pa.array(
                    map(_hash_layout_paths, column.to_pylist()), pa.list_(pa.int64())
                )
            }

    with_paths = packed.select(
        "*", frames.apply_arrow_udf(extract_paths, "paths array<long>", "html")
    )
    return with_paths.withColumn("layout", xxhash64("paths"))


def _assign_layout_families(layouts: DataFrame) -> DataFrame:
    """Assign each layout a `family`, that family's `n_cohorts`, and a co-location key (`bond`).

    A page's family is identified by its rarest path that occurs on enough of the host's pages.
    If that family is too small, the page falls back to its rarest path that also occurs in a large
    enough family, and joins that family. Pages sharing a path that only a few pages have are
    co-located, provided they fit in one cohort, duplicates included.
    """
    by_path, by_layout, by_family = (
        ["host", key] for key in ("path", "layout", "family")
    )
    paths = layouts.select(
        *by_layout, "n_pages", "weight", explode("paths").alias("path")
    )
    path_stats = paths.groupBy(by_path).agg(
        expr("sum(n_pages) spread"), expr("sum(weight) load")
    )
    paths = lookup_join(
        paths, frames.store(path_stats, "paths"), by_path, salt_by="layout"
    )
    is_rare = col("spread") < _MIN_FAMILY_PAGES
    candidates = paths.groupBy(*by_layout, "n_pages").agg(
        min_by("path", struct(is_rare, "spread", "path")).alias("family")
    )
    candidates = frames.store(candidates, "wishes")
    sizes = frames.store(
        candidates.groupBy(by_family).agg(F.sum("n_pages").alias("size")), "sizes"
    )
    path_families = (
        lookup_join(candidates.drop("n_pages"), sizes, by_family, salt_by="layout")
        .where(col("size") >= _MIN_FAMILY_PAGES)
        .join(layouts, by_layout)
        .withColumn("path", explode("paths"))
        .groupBy(by_path)
        .agg(max_by("family", struct("size", "family")).alias("family"))
    )
    nearest_family = min_by("family", struct(isnull("family"), "spread", "path"))
    can_colocate = is_rare & expr("spread > 1 AND load <= 1")
    colocation_key = max_by("path", when(can_colocate, struct("spread", "path")))
    assignments = frames.store(
        lookup_join(
            paths, frames.store(path_families, "leads"), by_path, salt_by="layout"
        )
        .groupBy(*by_layout, "weight")
        .agg(
            coalesce(nearest_family, lit(-1)).alias("family"),
            colocation_key.alias("bond"),
        ),
        "members",
    )
    cohort_counts = frames.store(
        assignments.groupBy(by_family).agg(_n_cohorts()), "cohorts"
    )
    return lookup_join(
        assignments.drop("weight"), cohort_counts, by_family, salt_by="layout"
    )


def _n_cohorts() -> Column:
    return greatest(ceil(F.round(F.sum("weight"), 6)), lit(1)).alias("n_cohorts")


def _extract_cohort_text(cohort: pa.Table) -> pa.Table:
    html_pages = cohort["html"].to_pylist()
    trees = {
        html: dom.parse(html.decode(errors="replace"))
        for html in sorted(set(html_pages))
    }
    wrapper = Wrapper(list(trees.values()))
    texts = pa.array(
        (wrapper.main_text(trees[html]) for html in html_pages), pa.string()
    )
    return pa.table({"row": cohort["row"], "text": texts})


def extract_main_text(
    pages: DataFrame,
    cohort_pages: int = 64,
    cohort_bytes: int = 2**23,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Replace the HTML column with `text`, the page's main content with one line per block.

    Hosts exceeding `cohort_pages` or `cohort_bytes` are split into families of similar layouts,
    and each family is hash-partitioned into cohorts of about that size. Each cohort induces a
    wrapper from all its pages. This spreads large hosts across tasks while keeping pages with a
    rare layout together. Each page is parsed twice for its layout and once for its text.

    Pages are not truncated. Null HTML or a page without main content yields an empty text. Pages
    without a host are grouped as one host. All rows are kept, including duplicates and null ids.
    """
    html = frames.utf8(html_col)
    packed = frames.pack(
        pages,
        host=extract_host(col(url_col)),
        lot=xxhash64(id_col, url_col, html),
        html=html,
    ).withColumn("row", col("row").dropFields(f"`{html_col}`"))

    weight = greatest(octet_length("html") / cohort_bytes, lit(1 / cohort_pages))
    packed = _with_layout(packed)
    layouts = packed.groupBy("host", "layout", "paths").agg(
        count_distinct(xxhash64("html")).alias("n_pages"), F.sum(weight).alias("weight")
    )
    layouts = frames.store(layouts, "layouts")
    large_hosts = frames.store(
        layouts.groupBy("host").agg(_n_cohorts()).where("n_cohorts > 1"), "hosts"
    )
    large_host_layouts = lookup_join(
        layouts, large_hosts.select("host"), ["host"], salt_by="layout", how="inner"
    )
    families = frames.store(_assign_layout_families(large_host_layouts), "families")
    cohort_sql = "pmod(coalesce(bond, lot), coalesce(n_cohorts, 1)) AS cohort"
    schema = packed.select("row", lit(None).cast("string").alias("text")).schema
    return frames.unpack(
        lookup_join(packed, families, ["host", "layout"], salt_by="lot")
        .selectExpr("host", "family", cohort_sql, "row", "html")
        .groupBy("host", "family", "cohort")
        .applyInArrow(_extract_cohort_text, schema),
        "text",
    )
