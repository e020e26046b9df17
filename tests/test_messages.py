"""Tests for message decoding against a pure Python reference. All payloads are synthetic."""

import json
import math
import os
import re
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql.functions import expr

from tests.compare import assert_same_rows
from tests.rows import ABSENT, frame, messages, reading, stop_event
from tripwake.analytics.feed_quality import schema_drift
from tripwake.functions.clock import operation_date, period_number, period_start
from tripwake.functions.numbers import decimal_text, integer_text
from tripwake.schemas import READING_COLUMNS, READING_FIELDS, STOP_MESSAGE_FIELDS
from tripwake.sources.messages import decode_readings, decode_stop_events
from tripwake.sources.topics import from_json_lines, from_kafka, message_id, to_kafka

LITERALS = r"""
    null true 0 -0 1.0 1e2 1E-2 -0.0 01 +1 1. .5 1e999 NaN Infinity "NaN" "" "1" [] {}
    'a' "\q" "\u0041" 2147483648 9223372036854775807 9223372036854775808 0.1234567890123456789012
    "09mar2024:23:59:59" "29FEB2023:00:00:00" "08MAR2024:00:00:60" "08MAR2024:00:00:00\n"
""".split()


def parse_strict_object(payload: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_operation_date(text) -> datetime | None:
    if isinstance(text, str) and re.fullmatch(
        r"\d\d[A-Za-z]{3}\d{4}(:\d\d){3}", text, re.ASCII
    ):
        try:
            return datetime.strptime(text, "%d%b%Y:%H:%M:%S")
        except ValueError:
            pass
    return None


def matches_type(value, data_type: str) -> bool:
    if data_type == "string":
        return parse_operation_date(value) is not None
    if data_type == "double":
        return type(value) in (int, float) and math.isfinite(value)
    limit = 2**31 if data_type == "int" else 2**63
    return type(value) is int and -limit <= value < limit


def expected_decoded_reading(payload: str) -> tuple:
    record = parse_strict_object(payload)
    fields = {
        key: record[key]
        for key in READING_FIELDS
        if record and record.get(key) is not None
    }
    if record is None or not all(
        matches_type(value, READING_FIELDS[key]) for key, value in fields.items()
    ):
        return False, *[None] * 12
    typed = {
        key: float(v) if READING_FIELDS[key] == "double" else v
        for key, v in fields.items()
    }
    tstamp = None
    if {"OPD_DATE", "ACT_TIME"} <= fields.keys():
        tstamp = parse_operation_date(fields["OPD_DATE"]) + timedelta(
            seconds=fields["ACT_TIME"]
        )
    return (
        True,
        *map(typed.get, READING_FIELDS),
        tstamp,
        sorted(READING_FIELDS.keys() - record.keys()),
    )


def generate_payload_variants(valid: str, keys: list[str]) -> list[str]:
    """Return edge-case variants of a valid JSON payload.

    Variants set each key to each literal as the first or last member, add text around the
    object, or apply random single-character mutations.
    """
    payloads = [
        valid,
        "",
        " ",
        "{}",
        "null",
        f"[{valid}]",
        json.dumps(valid),
        f" \n{valid}\r\t",
    ]
    payloads += [
        valid + suffix for suffix in ("x", "}", "]", ",1", ",1]", valid, "\x00", "//")
    ]
    payloads += [prefix + valid for prefix in ("\ufeff", "\x0c", "/**/")] + [
        valid[:-1] + ",}"
    ]
    for key in keys:
        for literal in LITERALS:
            payloads += [
                f'{valid[:-1]}, "{key}": {literal}}}',
                f'{{"{key}":{literal},{valid[1:]}',
            ]
    rng = Random(5)
    for _ in range(1500):
        index = rng.randrange(len(valid))
        mutation = rng.choice(["", *'{}[]",:\\ \t0e.-x'])
        payloads.append(valid[:index] + mutation + valid[index + rng.randrange(2) :])
    return payloads


def decode_all(spark, decoder, payloads: list[str], columns: list[str]) -> list[tuple]:
    decoded_df = decoder(frame(spark, "breadcrumb_messages", messages(*payloads)))
    return decoded_df.orderBy("message_id").select(columns).collect()


def test_decode_readings_matches_reference(spark):
    keys = [
        "EVENT_NO_TRIP",
        "ACT_TIME",
        "METERS",
        "OPD_DATE",
        "meters",
        r"\u004dETERS",
        "_flaw",
    ]
    payloads = generate_payload_variants(reading(), keys) + [
        reading(**{key: ABSENT}) for key in READING_FIELDS
    ]
    payloads.append(
        reading(OPD_DATE="10MAR2024:00:00:00", ACT_TIME=9000, MORE={"METERS": "x"})
    )
    columns = ["well_formed", *READING_COLUMNS, "tstamp", "absent_keys"]
    for payload, row in zip(
        payloads, decode_all(spark, decode_readings, payloads, columns), strict=True
    ):
        assert tuple(row) == expected_decoded_reading(payload), payload


def test_decode_stop_events_matches_reference(spark):
    complete_payload = stop_event(**dict.fromkeys(STOP_MESSAGE_FIELDS, "1"))
    payloads = generate_payload_variants(
        complete_payload, ["direction", "DIRECTION"]
    ) + [
        stop_event(),
        stop_event(ons=None),
    ]
    rows = decode_all(
        spark, decode_stop_events, payloads, ["well_formed", *STOP_MESSAGE_FIELDS]
    )
    for payload, row in zip(payloads, rows, strict=True):
        record = parse_strict_object(payload)
        values = [(record or {}).get(key) for key in STOP_MESSAGE_FIELDS]
        is_valid = record is not None and all(
            isinstance(value, str | None) for value in values
        )
        assert list(row) == [
            is_valid,
            *(value if is_valid else None for value in values),
        ], payload


def test_parses_numeric_strings(spark):
    cases = [
        ("12", 12, 12.0),
        (" \t\v+012\r\n", 12, 12.0),
        ("12.0", None, 12.0),
        ("-1.5e2", None, -150.0),
        ("-9223372036854775808", -(2**63), -(2.0**63)),
        ("9223372036854775808", None, 2.0**63),
        *(
            (text, None, None)
            for text in [
                "",
                "-",
                "NaN",
                "inf",
                "1e999",
                "1d",
                "0x1",
                "1_0",
                "١",
                "\xa01",
                None,
            ]
        ),
    ]
    text_df = spark.createDataFrame([case[:1] for case in cases], "text string")
    assert_same_rows(
        text_df.select("text", integer_text("text"), decimal_text("text")), cases
    )


def test_time_buckets_ignore_time_zone_and_floor_before_epoch(spark):
    text_df = spark.createDataFrame(
        [("10mar2024:02:30:10",), ("31DEC1969:23:59:59",)], "text string"
    )
    time_df = text_df.select(operation_date("text").alias("time"))
    assert time_df.select(
        period_start("time", 60), period_number("time", 1000)
    ).collect() == [
        (datetime(2024, 3, 10, 2, 30), 1_710_037),
        (datetime(1969, 12, 31, 23, 59), -1),
    ]


def test_schema_drift_counts_last_value_of_unescaped_top_level_keys(spark):
    payloads = (
        r'{"a": 1, "\u0061": "1", "A": {"a": 2}}',
        '{"a": [], "": true}',
        "{}",
        "[1]",
        '{"a": 1',
    )
    drift_df = schema_drift(
        {"feed": frame(spark, "stop_messages", messages(*payloads))}
    )
    expected_keys = [("a", "string"), ("A", "object"), ("a", "array"), ("", "boolean")]
    assert_same_rows(
        drift_df.select("key_name", "json_type", "share"),
        [(*key, 1 / 3) for key in expected_keys],
    )


def test_converts_between_kafka_records_and_messages(spark):
    kafka_df = spark.createDataFrame(
        [(b"12", b"{}", 1, 7), (None, None, 2, 7)],
        "key binary, value binary, partition int, offset bigint",
    ).withColumn("timestamp", expr("timestamp '2024-03-09 05:00:00Z'"))
    first, second = from_kafka(kafka_df, "Europe/Paris").collect()
    assert first[1:] == (datetime(2024, 3, 9, 6), 12, "{}")
    assert second.payload == "" and second.message_id != first.message_id
    assert to_kafka(from_kafka(kafka_df)).first() == ("12", "{}")


def test_json_lines_preserve_order_and_timestamp_across_splits_and_time_zones(
    spark, tmp_path
):
    (tmp_path / "lines").write_text("".join(f"{n}\n" for n in range(2000)))
    os.utime(tmp_path / "lines", (86_400, 86_400))
    for time_zone in ("Asia/Tokyo", "America/Los_Angeles"):
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", time_zone)
        session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
        lines = sorted(
            from_json_lines(session, str(tmp_path), streaming=False).collect()
        )
        assert [line.payload for line in lines] == list(map(str, range(2000)))
        assert len({line.message_id for line in lines}) == 2000
        assert {line.received_at for line in lines} == {datetime(1970, 1, 2)}


def test_message_ids_do_not_collide_for_large_poll_ids(spark):
    def compute_ids(*records: tuple[int, int]) -> list:
        df = spark.createDataFrame(records, "poll bigint, record bigint")
        return df.select(message_id("poll", "record")).collect()

    ids = compute_ids((-1, 5), (7, 1), (7, 2), (7 + 2**40, 1), (1_710_000_000_000, 1))
    assert ids == sorted(set(ids))
    for record in [(2**43, 1), (7, 2**20)]:
        with pytest.raises(Exception, match="does not fit"):
            compute_ids(record)
