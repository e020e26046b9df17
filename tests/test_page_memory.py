"""Tests that Python worker memory usage during scraping does not grow with the page count."""

import tracemalloc

import pyarrow as pa
import pytest

from tests.rows import frame
from tripwake.functions import markup
from tripwake.sources import polls

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Synthetic HTML page.
PAGE = (
    f"<h2>trip 1</h2><table>{('<tr>' + '<td>12345</td>' * 24 + '</tr>') * 40}</table>"
)


@pytest.mark.parametrize("scraper", [markup.tables_under_headings, markup.first_table])
def test_scraper_materializes_one_page_at_a_time(scraper, monkeypatch):
    monkeypatch.setattr(markup.F, "arrow_udf", lambda func, _: func)
    single_page_result = scraper(pa.array([PAGE]))
    pages = pa.array([PAGE] * 200 + [None])
    tracemalloc.start()
    try:
        tables = scraper(pages)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < pages.nbytes / 4
    assert tables.to_pylist() == single_page_result.to_pylist() * 200 + [[]]
    assert scraper(pages[:0]).type == tables.type


@pytest.mark.parametrize("records", [polls.all_trip_tables, polls.first_trip_table])
@pytest.mark.parametrize(("chosen", "expected"), [(None, "4m"), ("32m", "32m")])
def test_uses_small_arrow_batches_unless_configured(spark, records, chosen, expected):
    session = spark.newSession()
    if chosen:
        session.conf.set(MAX_BATCH_BYTES_KEY, chosen)
    pages_df = frame(
        session, "stop_pages", [{"fetch_id": 1, "http_status": 200, "html": PAGE}]
    )
    assert records(pages_df).count() == 39
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == expected
