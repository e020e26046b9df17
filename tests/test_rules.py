"""Test each validation rule, and rule precedence, on synthetic payloads."""

from dataclasses import replace

from tests.rows import ABSENT, frame, messages, reading, stop_event
from tripwake.functions.geo import BoundingBox
from tripwake.jobs.validation import (
    validate_reading_messages,
    validate_stop_messages,
    write_validation_results,
)
from tripwake.operators import reading_rules, stop_rules


def collect_reasons(validated_df) -> list[str]:
    return [row.reason for row in validated_df.orderBy("message_id").collect()]


def test_reading_rules(spark, tmp_path):
    other_day = "07MAR2024:00:00:00"
    cases = [
        ("malformed", reading(METERS="100")),
        ("missing_trip", reading(EVENT_NO_TRIP=None, ACT_TIME=None)),
        ("missing_time", reading(OPD_DATE=ABSENT)),
        ("missing_stop", reading(EVENT_NO_STOP=ABSENT)),
        ("lat_range", reading(GPS_LATITUDE=45.71, GPS_LONGITUDE=0)),
        ("lon_range", reading(GPS_LONGITUDE=-121.99)),
        ("negative_meters", reading(METERS=-1, OPD_DATE=other_day)),
        ("ok", reading()),
        ("duplicate", reading(METERS=100.0, GPS_LATITUDE=45.3)),
        ("duplicate", reading(METERS=-1)),
        ("ok", reading(EVENT_NO_STOP=None, GPS_LATITUDE=45.7, GPS_LONGITUDE=-124)),
        ("other_date", reading(ACT_TIME=1, OPD_DATE="08Mar2024:00:00:00")),
        ("duplicate", reading(ACT_TIME=1)),
        ("missing_meters", reading(METERS=ABSENT)),
        ("duplicate", reading(METERS=None)),
        ("no_position", reading(ACT_TIME=2, GPS_LATITUDE=None, GPS_LONGITUDE=ABSENT)),
        ("ok", reading(ACT_TIME=3, GPS_LATITUDE=None, METERS=None, GPS_SATELLITES=99)),
        ("duplicate", (1000, reading())),
        ("ok", (1000, reading(ACT_TIME=4, OPD_DATE=other_day))),
        ("other_date", (1999.9, reading(ACT_TIME=5))),
    ]
    expected, payloads = zip(*cases)
    messages_df = frame(spark, "breadcrumb_messages", messages(*payloads))
    assert collect_reasons(
        write_validation_results(validate_reading_messages(messages_df), str(tmp_path))
    ) == list(expected)
    rejected_df = spark.read.parquet(f"{tmp_path}/data/*/outcome=rejected")
    assert rejected_df.where("reason = 'malformed'").first().payload == payloads[0]
    accepted_df = spark.read.parquet(f"{tmp_path}/data/*/outcome=accepted")
    assert accepted_df.count() == expected.count("ok")


def test_bounding_box_and_date_are_configurable(spark):
    rows = messages(
        reading(GPS_LATITUDE=1),
        reading(GPS_LATITUDE=1, METERS=1, OPD_DATE="09MAR2024:00:00:00"),
    )
    rules = replace(reading_rules.STANDARD, area=BoundingBox(0, 2, -180, 180))
    deduplicated_df = reading_rules.deduplicate_readings(
        reading_rules.screen(frame(spark, "breadcrumb_messages", rows), rules)
    )
    assert collect_reasons(
        reading_rules.assign_verdicts(deduplicated_df, rules, "09MAR2024:00:00:00")
    ) == ["other_date", "ok"]


def test_stop_rules(spark):
    cases = [
        ("malformed", stop_event(direction=0)),
        ("missing_direction", stop_event(direction=None, trip_number=None)),
        ("missing_trip_number", stop_event(trip_number=ABSENT)),
        ("missing_service_key", stop_event(service_key=None)),
        ("missing_route_number", stop_event(route_number=None, service_key="S")),
        ("bad_direction", stop_event(direction=" 0")),
        ("bad_service_key", stop_event(service_key="w")),
        ("arrive_after_leave", stop_event(arrive_time="10000", leave_time=" 9999")),
        ("other_service_key", stop_event(service_key="M", x_coordinate=None)),
        ("ok", stop_event(arrive_time="9999", leave_time="10000", trip_number="")),
        (
            "ok",
            stop_event(arrive_time="99999.0", x_coordinate=None, y_coordinate=ABSENT),
        ),
        ("lone_coordinate", stop_event(x_coordinate="", y_coordinate=None)),
        ("ok", (500, stop_event(service_key="U"))),
    ]
    expected, payloads = zip(*cases)
    assert collect_reasons(
        validate_stop_messages(frame(spark, "stop_messages", messages(*payloads)))
    ) == list(expected)


def test_service_key_is_configurable(spark):
    messages_df = frame(
        spark, "stop_messages", messages(stop_event(service_key="U"), stop_event())
    )
    assert collect_reasons(stop_rules.judge(stop_rules.screen(messages_df), "W")) == [
        "other_service_key",
        "ok",
    ]
