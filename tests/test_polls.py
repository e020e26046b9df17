"""Test ingestion of polled responses and pages against Python's JSON and HTML parsers."""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from html.parser import HTMLParser
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.outages import InjectedFailure, fail_once_after
from tests.rows import (
    DAY,
    at,
    append_stream_file,
    frame,
    messages,
    read_rows,
    reading,
    write_tables,
)
from tripwake.jobs.landing import get_failure_table, gather_snapshots, read_stop_records
from tripwake.plans import ingest, loads
from tripwake.plans.sql import statement
from tripwake.schemas import STOP_FIELDS
from tripwake.sources.polls import explode_responses
from tripwake.storage.warehouse import Warehouse
from tripwake.streaming.publishers import publish_readings
from tripwake.streaming.reading_loader import ReadingLoader
from tripwake.streaming.subscription import Subscription

TABLE = "<table><tr><th>ons</th><th>offs</th></tr><tr><td>1</td><td>2</td></tr></table>"
# Synthetic pages covering HTML edge cases.
EDGE_CASE_PAGES = [
    "",
    TABLE,
    "<h2>no table 1</h2>",
    f"<h2>a 1</h2><p>x</p><br><h2> </h2>{TABLE}{TABLE}<h2>a 3</h2>",
    f"<div><h2>inside 1</h2></div>{TABLE}<h2>outside 2</h2><div>{TABLE}</div></p>{TABLE}",
    f"<!DOCTYPE html><!-- {TABLE} --><script>'<h2>x</h2>'</script>"
    f"<H2 title='a>b'>a&nbsp;<b>4</b>2</H2 >{TABLE}",
    "<h2>5</h2><table><tr><td>ons</td></tr><tr></tr><tr><td></td><td>surplus</td></tr></table>",
    '<h2>6</h2><table border="1"><caption>c</caption><thead><tr><th> ons</th><th>offs</th>'
    "<th>offs</th><th>d&#111;or</th></tr></thead><tbody><tr\nclass=x>"
    "<td>\u2003a <i>b</i>&nbsp;</td><td>first</td><td>&lt;td&gt; &amp;lt; "
    "&apos;&#x1F68C;&eacute 1 < 2</td><td>x<!-- </td> -->y</td></tr></tbody></table>",
    "<h2>7</h2><table><tr><th>ons</th></tr><tr><th>offs</th><td>1</td><td>2</td></tr></table>",
    "<h2>8</h2><table></table>",
    f"<table><tr><td><h2>in a cell</h2></td></tr><tr><td/></tr></table><h2>9</h2><p id=a />{TABLE}",
]


@dataclass
class Element:
    tag: str
    parent: Element | None = field(default=None, repr=False, compare=False)
    children: list = field(default_factory=list)

    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )

    def find(self, *tags: str) -> list[Element]:
        elements = (child for child in self.children if isinstance(child, Element))
        return [
            descendant
            for child in elements
            for descendant in [child, *child.find(*tags)]
            if descendant.tag in tags
        ]


class TreeBuilder(HTMLParser):
    def __init__(self, page: str):
        super().__init__()
        self.root = self.current = Element("")
        self.feed(page)

    def handle_starttag(self, tag, attributes):
        self.current.children.append(Element(tag, self.current))
        if tag != "br":
            self.current = self.current.children[-1]

    def handle_endtag(self, tag):
        if tag == self.current.tag:
            self.current = self.current.parent

    def handle_data(self, data):
        self.current.children.append(data)


def last_word(heading: Element) -> str | None:
    return (heading.text().split() or [None])[-1]


def extract_stop_fields(headers: list[str], cells: list[str]) -> list[str | None]:
    record = dict(zip(headers, cells + [None] * len(headers)))
    return [record.get(name) for name in STOP_FIELDS]


def poll(
    fetch_id: int,
    status: int | None = 200,
    vehicle_id: int = 1,
    seconds: int = 0,
    **content,
) -> dict:
    return {
        "fetch_id": fetch_id,
        "fetched_at": at(seconds),
        "vehicle_id": vehicle_id,
        "http_status": status,
    } | content


@pytest.fixture
def pages(spark, sample_dir, tmp_path) -> tuple[str, list[tuple[dict, Element]]]:
    rows = read_rows(sample_dir, "stop_pages") + [
        poll(-n, html=page) for n, page in enumerate(EDGE_CASE_PAGES)
    ]
    fleet = read_rows(sample_dir, "fleet") + [{"vehicle_id": 1}]
    successful_polls = [
        row for row in rows if row["html"] and row["http_status"] == 200
    ]
    trees = [
        (row, TreeBuilder(row["html"]).root)
        for row in successful_polls
        if {"vehicle_id": row["vehicle_id"]} in fleet
    ]
    return write_tables(tmp_path / "in", stop_pages=rows, fleet=fleet), trees


def test_stop_page_dump_extracts_table_for_each_heading(spark, pages, tmp_path):
    data_dir, trees = pages
    expected = []
    for page, root in trees:
        for heading_no, heading in enumerate(root.find("h2"), 1):
            siblings = [
                child for child in heading.parent.children if isinstance(child, Element)
            ]
            following = siblings[
                [id(sibling) for sibling in siblings].index(id(heading)) :
            ]
            table = next(
                (sibling for sibling in following if sibling.tag == "table"),
                Element(""),
            )
            table_rows = [
                [cell.text().strip() for cell in row.find("th", "td")]
                for row in table.find("tr")
            ]
            for row_no, cells in enumerate(table_rows[1:], 1):
                expected.append(
                    (
                        page["fetch_id"],
                        heading_no,
                        row_no,
                        last_word(heading),
                        *extract_stop_fields(table_rows[0], cells),
                    )
                )
    ingest.stop_page_dump_job(spark, data_dir, str(tmp_path))
    assert_same_rows(
        ingest.stop_page_dump_job(spark, data_dir, str(tmp_path)), expected
    )
    assert list(tmp_path.glob("records/poll_date=2024-03-09/*.json"))


def test_stop_page_publish_uses_first_table_of_each_page(spark, pages, tmp_path):
    data_dir, trees = pages
    expected = []
    for page, root in trees:
        trip_id = next(map(last_word, root.find("h2")), None)
        for table in root.find("table")[:1]:
            headers = [cell.text() for cell in table.find("th")]
            for row_no, row in enumerate(table.find("tr")[1:], 1):
                fields = extract_stop_fields(
                    headers, [cell.text() for cell in row.find("td")]
                )
                expected.append(
                    (
                        page["fetch_id"],
                        row_no,
                        *fields,
                        str(page["vehicle_id"]),
                        trip_id,
                    )
                )
    ingest.stop_page_publish_job(spark, data_dir, str(tmp_path))
    assert_same_rows(
        ingest.stop_page_publish_job(spark, data_dir, str(tmp_path)), expected
    )
    failed_df = spark.read.parquet(f"{tmp_path}/failed_polls").where("vehicle_id = 1")
    assert_same_rows(
        failed_df.select("fetch_id", "reason"), [(0, "no_table"), (-2, "no_table")]
    )


def test_breadcrumb_publish_preserves_json_element_values(spark, sample_dir, tmp_path):
    # Synthetic response bodies covering JSON edge cases.
    edge_case_body = (
        r'[ {"ACT_TIME": 1.0, "a": null,'
        + "\r\n"
        + r' "b": [{"c": "]\"}, \ud800"}], "a": 1e999}, "{}", -0, null, []]'
    )
    nested_body = json.dumps([json.loads("[" * 40 + '"é"' + "]" * 40), {"ACT_TIME": 5}])
    rows = read_rows(sample_dir, "breadcrumb_responses") + [
        poll(-1, body=edge_case_body),
        poll(-2, status=299, body=nested_body),
        poll(-3, status=300, body="[1]"),
        poll(-4, body="[1] [2]"),
    ]
    fleet = read_rows(sample_dir, "fleet") + [{"vehicle_id": 1}]
    expected = []
    for row in rows:
        try:
            elements = json.loads(row["body"] or "")
        except ValueError:
            continue
        if (
            {"vehicle_id": row["vehicle_id"]} in fleet
            and row["http_status"] < 300
            and isinstance(elements, list)
        ):
            for record_no, value in enumerate(elements, 1):
                derived_fields = [None] * 3
                if isinstance(value, dict):
                    act_time = value.get("ACT_TIME")
                    derived_fields = (
                        len(value),
                        list(value.values()).count(None),
                        act_time if type(act_time) is int else None,
                    )
                expected.append(
                    (
                        row["fetch_id"],
                        record_no,
                        row["vehicle_id"],
                        ascii(value),
                        *derived_fields,
                    )
                )

    published = ingest.breadcrumb_publish_job(
        spark, write_tables(tmp_path, breadcrumb_responses=rows, fleet=fleet)
    ).collect()
    assert not any("\n" in row.payload or "\r" in row.payload for row in published)
    assert_same_rows(
        [(*row[:3], ascii(json.loads(row.payload)), *row[4:]) for row in published],
        expected,
    )


def test_subscriber_receives_each_published_reading_exactly_once(
    spark, tiny_limits, tmp_path
):
    fleet_df = frame(
        spark, "fleet", [{"vehicle_id": vehicle_id} for vehicle_id in (1, 5, 6)]
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    batches = [
        [
            poll(1, body=f"[{reading(METERS=1)}, {reading(METERS=2)}]"),
            poll(2, status=None),
        ],
        [
            poll(3, seconds=5000, body=f"[{reading(METERS=3)}]"),
            poll(4, vehicle_id=2, body="[1]"),
        ],
    ]
    publish_metrics = []
    for polls in batches:
        subscription = Subscription(
            spark,
            append_stream_file(tmp_path, "breadcrumb_responses", polls),
            f"{tmp_path}/publisher",
        )
        publish_metrics.append(
            publish_readings(
                subscription, fleet_df, f"{tmp_path}/topic", f"{tmp_path}/failed"
            )
        )
        totals = ReadingLoader(
            Subscription(spark, f"{tmp_path}/topic", f"{tmp_path}/loader"), warehouse
        ).run()
    assert publish_metrics == [
        {"published": 2, "failed_polls": 1},
        {"published": 1, "failed_polls": 0},
    ]
    assert (
        totals["received"]
        == totals["accepted"]
        == warehouse.breadcrumb.read().count()
        == 3
    )


def test_polls_to_warehouse_loads_exactly_the_published_messages(
    spark, sample_dir, tmp_path
):
    result_df = loads.polls_to_warehouse_job(spark, sample_dir, f"{tmp_path}/out")
    for topic, source_table in {
        "breadcrumb_messages": "breadcrumb_responses",
        "stop_messages": "stop_pages",
    }.items():
        (tmp_path / f"{topic}.parquet").symlink_to(
            tmp_path / "out" / source_table / "topic"
        )
    for name in ("trip", "breadcrumb", "stopevent"):
        (tmp_path / f"{name}.parquet").symlink_to(
            Path(sample_dir, f"{name}.parquet").resolve()
        )
    assert result_df.count() > len(read_rows(sample_dir, "trip"))
    assert_matches_sql(result_df, statement("feeds_to_warehouse_job"), str(tmp_path))


def test_snapshots_keep_latest_valid_json_and_rerun_overwrites_date_partition(
    spark, tmp_path
):
    fleet_df = frame(
        spark, "fleet", [{"vehicle_id": vehicle_id} for vehicle_id in (1, 2, 500)]
    )

    def write_snapshots(*polls: dict) -> dict[str, int]:
        responses_df = frame(spark, "breadcrumb_responses", list(polls))
        return gather_snapshots(
            responses_df, fleet_df, f"{tmp_path}/snapshots", f"{tmp_path}/failed"
        )

    def read_snapshot(day: str) -> dict:
        files = Path(tmp_path, "snapshots", f"snapshot_date={day}").glob("part-*")
        return {
            key: value
            for path in files
            for key, value in json.loads(path.read_text()).items()
        }

    counts_by_date = write_snapshots(
        poll(1, body="[1]"),
        poll(2, body="[\n2\n]"),
        poll(3, seconds=9, body="[3"),
        poll(4, vehicle_id=2, status=404, body='{"detail": "none"}'),
        poll(5, vehicle_id=500, body="null"),
        poll(6, seconds=86_400, body="[6]"),
    )
    assert counts_by_date == {"2024-03-09": 3, "2024-03-10": 1}
    assert read_snapshot("2024-03-09") == {
        "1": [2],
        "2": {"detail": "none"},
        "500": None,
    }
    failure_table = get_failure_table(spark, f"{tmp_path}/failed")
    assert failure_table.read().select("fetch_id", "reason").collect() == [
        (3, "not_json")
    ]
    write_snapshots(poll(7, body="[7]"))
    assert (read_snapshot("2024-03-09"), read_snapshot("2024-03-10")) == (
        {"1": [7]},
        {"1": [6]},
    )
    assert failure_table.read().isEmpty()


def make_trip_section(trip_id: int, *service_keys: str) -> str:
    headers = "vehicle_number route_number direction service_key trip_number".split()
    rows = [
        headers,
        *((1, 10 * trip_id, 1, service_key, 5) for service_key in service_keys),
    ]
    cells = ("".join(f"<td>{cell}</td>" for cell in row) for row in rows)
    return f"<h2>Trip {trip_id}</h2><table>{''.join(f'<tr>{row}</tr>' for row in cells)}</table>"


def write_three_trip_tables(directory: Path, *pages: dict) -> str:
    trips = [{"trip_id": trip_id, "vehicle_id": 1} for trip_id in (1, 2, 3)]
    empty_tables = dict.fromkeys(
        ["breadcrumb", "stopevent", "breadcrumb_responses"], []
    )
    return write_tables(
        directory,
        stop_pages=list(pages),
        fleet=[{"vehicle_id": 1}],
        trip=trips,
        **empty_tables,
    )


def test_polls_to_warehouse_enriches_every_trip_on_a_page(spark, tmp_path):
    page = poll(1, html="".join(make_trip_section(n, *"W" * n) for n in (1, 2, 3)))
    result_df = loads.polls_to_warehouse_job(
        spark, write_three_trip_tables(tmp_path, page)
    )
    assert_same_rows(
        result_df, [(n, 10 * n, 1, "Weekday", "Back", 0, n, 1) for n in (1, 2, 3)]
    )


def test_stop_dump_loads_exactly_once_despite_failure_and_new_pages(
    spark, tmp_path, monkeypatch
):
    first_page = poll(
        9,
        html=make_trip_section(1, "M", "S")
        + "<h2>Trip 7</h2>"
        + make_trip_section(2, "M"),
    )
    same_day_page = poll(5, seconds=1, html=make_trip_section(3, "S"))
    next_day_page = poll(6, seconds=86_400, html=make_trip_section(1, "S"))

    def load_pages(*pages: dict):
        return loads.stop_dump_load_job(
            spark, write_three_trip_tables(tmp_path, *pages), f"{tmp_path}/out"
        )

    fail_once_after(monkeypatch, Warehouse, "enrich_trips")
    with pytest.raises(InjectedFailure):
        load_pages(first_page)
    expected = [
        (9, 1, 1, 1, 10, "Back", "M", 1),
        (9, 2, 1, 1, 20, "Back", "M", 7),
        (9, 3, 1, 1, 20, "Back", "M", 2),
        (6, 1, 1, 1, 10, "Back", "Saturday", 1),
    ]
    for _ in range(2):
        assert_same_rows(load_pages(first_page, same_day_page, next_day_page), expected)
    warehouse = Warehouse(spark, f"{tmp_path}/out/warehouse")
    assert_same_rows(warehouse.stopevent.read(), [row[3:] for row in expected])
    expected_trips = [
        (1, 10, 1, "Saturday", "Back"),
        (2, 20, 1, "Weekday", "Back"),
        (3, None, 1, None, None),
    ]
    assert_same_rows(warehouse.trip.read(), expected_trips)
    rejected_df = spark.read.parquet(warehouse.quarantine("dumped_stop_events"))
    assert_same_rows(
        rejected_df.select("fetch_id", "row_no", "reason"),
        [(9, 2, "other_service_key"), (5, 1, "other_service_key")],
    )


def test_sample_dump_load_matches_message_load_with_daily_flush(
    spark, sample_dir, tmp_path
):
    inserted_df = loads.stop_dump_load_job(spark, sample_dir, f"{tmp_path}/out")
    records = read_stop_records(spark, f"{tmp_path}/out/records")
    records = records.orderBy(
        "fetched_at", "fetch_id", "heading_no", "row_no"
    ).collect()
    payloads = (
        (
            86_400 * (row.poll_date - DAY).days,
            json.dumps(
                {name: row[name] for name in STOP_FIELDS}
                | {"trip_id": row.event_no_trip}
            ),
        )
        for row in records
    )
    trips = read_rows(sample_dir, "trip")
    reference_dir = write_tables(
        tmp_path, stop_messages=messages(*payloads), trip=trips
    )
    assert_matches_sql(
        inserted_df.select(inserted_df.columns[3:]),
        statement("stop_event_load_job"),
        reference_dir,
    )
    enriched_df = Warehouse(spark, f"{tmp_path}/out/warehouse").trip.read()
    assert_matches_sql(enriched_df, statement("trip_enrich_job"), reference_dir)


def test_explode_responses_preserves_raw_json_around_deeply_nested_element(spark):
    elements = [
        '{"ACT_TIME":5.0,"x":1e999}',
        "[" * 300 + '"],"' + "]" * 300,
        '{"a": {"b": 1E2}}',
    ]
    responses_df = frame(
        spark, "breadcrumb_responses", [poll(1, body=f"[{' , '.join(elements)}]")]
    )
    assert [
        row.payload for row in explode_responses(responses_df).collect()
    ] == elements
