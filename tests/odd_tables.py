"""Generate small synthetic tables that cover edge cases.

The data includes nulls in every nullable column, ties, duplicates, NaN and extreme values,
timestamps in the daylight saving time gap, and malformed payloads. Keys are skewed: one trip,
vehicle and stop each account for a third of the rows. Messages, staged readings and visits are
listed in arrival order.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from math import inf, nan
from random import Random

from tests.rows import ABSENT, reading, stop_event

DST_GAP_START = datetime(2024, 3, 10, 2, 0)
TRIPS = [7, 7, 7, -1, 1, 2, 3, 4, 2**40]
VEHICLES = [9999, 9999, 10, 11, -5]
DATES = ["10MAR2024:00:00:00"] * 12 + [
    "10Mar2024:00:00:00",
    "09MAR2024:00:00:00",
    "10MAR2024:00:00:20",
]
BAD_DATES = [
    "31FEB2024:00:00:00",
    "",
    " 10MAR2024:00:00:00",
    "10MAR2024:24:00:00",
    'a,"b"\r\nc\\',
]


class _RandomDataGenerator(Random):
    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.1 else default

    def latitude(self):
        return self.mostly(
            45.5 + self.randrange(-3, 4) * 0.0013, None, 0.0, 45.2, 45.7, 46.1
        )

    def longitude(self):
        return self.mostly(
            -122.7 + self.randrange(-2, 3) * 0.0037, None, 0.0, -124.0, -121.9
        )

    def reading(self) -> str:
        step = self.randrange(40)
        payload = reading(
            EVENT_NO_TRIP=self.mostly(self.choice(TRIPS), None, ABSENT, "7", 7.0, 8, 9),
            EVENT_NO_STOP=self.mostly(5, None, ABSENT),
            VEHICLE_ID=self.mostly(self.choice(VEHICLES[:3]), None, ABSENT),
            OPD_DATE=self.mostly(self.choice(DATES), None, ABSENT, *BAD_DATES),
            ACT_TIME=self.mostly(7000 + 20 * step, None, -30, 90000, 2**31 - 1, 2**31),
            METERS=self.mostly(90 * step, None, ABSENT, -1, 0.5, True),
            GPS_LATITUDE=self.mostly(self.latitude(), None, ABSENT),
            GPS_LONGITUDE=self.mostly(self.longitude(), None, ABSENT),
            NOTE=self.mostly(ABSENT, "é\n}", {"METERS": "x"}, [1, None], False),
        )
        indented = json.dumps(json.loads(payload), indent=1)
        return self.mostly(
            payload, payload[:40], "", "null", "[]", "{}", payload + "x", indented
        )

    def stop_event(self) -> str:
        arrival_time = 7000 + 20 * self.randrange(40)
        payload = stop_event(
            trip_id=self.mostly(str(self.choice(TRIPS)), None, " 7 ", "7.0", "8"),
            vehicle_number=self.mostly(
                str(self.choice(VEHICLES[:3])), None, ABSENT, "", "+10"
            ),
            route_number=self.mostly(self.choice("123"), None, "n/a", ""),
            direction=self.mostly(self.choice("01"), None, "2", " 0", 0),
            service_key=self.mostly("W", "M", "M", "S", "U", "w", None),
            trip_number=self.mostly("15", "", ABSENT),
            arrive_time=self.mostly(
                str(arrival_time), "x", None, "10000", str(-(2**63))
            ),
            leave_time=self.mostly(
                str(arrival_time + self.choice([0, 20, 130])), "9" * 18, "9" * 19
            ),
            x_coordinate=self.mostly("7640000.5", None, "1e3", "NaN", "1e999", ".5"),
            location_id=["1", "2", " 2", "3", "", ABSENT, "1"][arrival_time % 7],
            stop_time=["7000", "7060", str(2**31)][arrival_time % 3],
        )
        return self.mostly(payload, payload[:-1], "", '"detail"', payload, payload)


def _make_messages(rng: _RandomDataGenerator, make_payload, count: int) -> list[dict]:
    rows = []
    received_at = DST_GAP_START - timedelta(hours=3)
    for message_id in rng.sample(range(10 * count), count):
        received_at += timedelta(
            seconds=rng.choice([0, 0, 0.25, 3] * 4 + [200_000 // count])
        )
        new_content = {
            "polled_vehicle_id": rng.choice(VEHICLES),
            "payload": make_payload(),
        }
        content = rng.choice(rows) if rows and rng.random() < 0.2 else new_content
        rows.append(content | {"message_id": message_id, "received_at": received_at})
    return sorted(rows, key=lambda row: (row["received_at"], row["message_id"]))


def _make_staged_reading(rng: _RandomDataGenerator, seq: int) -> dict:
    step = seq // 4 + rng.choice([0, 0, 0, -1, -60])
    return {
        "seq": 3 * seq - 50,
        "vehicle_id": rng.mostly(rng.choice(VEHICLES), None, 12),
        "event_no_trip": rng.mostly(rng.choice(TRIPS[:-2]), None, 100 + seq),
        "event_no_stop": rng.mostly(5, None),
        "act_time": rng.mostly(
            6000 + 20 * step + step // 25 * 580, None, 6000, -(2**31)
        ),
        "gps_latitude": rng.mostly(rng.latitude(), None, nan),
        "gps_longitude": rng.mostly(rng.longitude(), None, -inf),
        "meters": rng.mostly(400.0 * abs(step), None, -1.0, 0.0, nan, inf),
        "opd_date": rng.mostly(rng.choice(DATES), None, *BAD_DATES),
        "gps_satellites": rng.mostly(float(rng.randrange(14)), None, nan),
        "gps_hdop": rng.mostly(rng.randrange(30) / 10, None, inf),
    }


def _make_breadcrumbs(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for _ in range(70):
        trip_id = rng.mostly(rng.choice(TRIPS), None, *range(20, 26))
        timestamp = DST_GAP_START + timedelta(
            hours=rng.choice([-42, -34, -2.02, 0, 0.98]), minutes=rng.randrange(9)
        )
        base_speed = rng.choice([0.0, 0.4, 1.9, 4.0, 9.0])
        for _ in range(rng.randrange(1, 14)):
            timestamp += timedelta(
                seconds=rng.choice([0, 0.5, 20, 20, 30, 60, 61, 120, 121])
            )
            speed = base_speed * rng.uniform(1, 1.3)
            row = {
                "tstamp": rng.mostly(
                    timestamp, timestamp.replace(second=0, microsecond=0), None
                ),
                "latitude": rng.mostly(rng.latitude(), 45.5, nan),
                "longitude": rng.longitude(),
                "speed": rng.mostly(speed, None, -3.0, 0.5, 2.0, 100.0, 1e18, nan, inf),
                "trip_id": trip_id,
            }
            rows += [row] * rng.mostly(1, 2, 3)
    return rows


def _make_visit(rng: _RandomDataGenerator, visit_id: int) -> dict:
    trip_id = rng.choice([*TRIPS, 7, 20 + visit_id // 40])
    scheduled_time = (
        rng.choice([7200, 24000]) * (visit_id > 150)
        + 30 * (visit_id // 5)
        + rng.mostly(0, -300)
    )
    arrival_time = scheduled_time + rng.choice([-61, -60, 0, 300, 301, 420, 421, 500])
    stop_id = rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7 + visit_id // 100])
    return {
        "visit_id": visit_id,
        "service_date": rng.mostly(
            DST_GAP_START.date(), date(2024, 3, 6), date(2024, 3, 9)
        ),
        "trip_id": rng.mostly(trip_id, trip_id, None),
        "train": rng.mostly(rng.randrange(2), None),
        "route_number": rng.mostly(rng.choice([1, 1, 1, 2, 3]), None),
        "direction": rng.mostly(rng.choice([0, 0, 1]), None, 2),
        "location_id": rng.mostly(stop_id, stop_id, None),
        "stop_time": rng.mostly(scheduled_time, scheduled_time, None, -100),
        "arrive_time": rng.mostly(arrival_time, None, arrival_time + 99, 2**31 - 1),
        "leave_time": rng.mostly(arrival_time + rng.choice([0, 0, 30]), None, -(2**31)),
        "dwell": rng.mostly(rng.randrange(40), None, 900),
        "lift": rng.mostly(0, 1, None),
        "ons": rng.mostly(rng.randrange(6), None, -1, 100, 255),
        "offs": rng.mostly(rng.randrange(6), None, -1, 100, 255),
        "x_coordinate": rng.mostly(
            7_640_000.0 + 110 * (stop_id % 3) + rng.randrange(3), None, nan
        ),
        "y_coordinate": rng.mostly(680_000.0 + 200 * (stop_id // 3), None, inf, 1e300),
    }


def _make_responses(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for fetch_id in range(30):
        body = json.dumps(
            [json.loads(reading())] * rng.randrange(3), indent=rng.choice([None, 1])
        )
        rows.append(
            {
                "fetch_id": fetch_id,
                "fetched_at": DST_GAP_START
                - timedelta(hours=rng.choice([0, 1, 3, 30])),
                "vehicle_id": rng.choice(VEHICLES),
                "http_status": rng.choice([200, 200, 206, 404, None]),
                "body": rng.choice(
                    [body, body, body[:-1], body + "]", None, "null", '{"a": 1}', "<p>"]
                ),
            }
        )
    return rows


def _make_snapshots(rng: _RandomDataGenerator) -> list[dict]:
    def make_element():
        try:
            return json.loads(rng.reading())
        except ValueError:
            return 5

    rows = []
    for snapshot_id in range(16):
        entries = {
            key: rng.choice(
                [[make_element() for _ in range(rng.randrange(9))]] * 4
                + [None, {"a": []}, "[1]"]
            )
            for key in rng.sample(
                ["9999", "10", "010", " 10", "-5", "11", "x"], rng.randrange(5)
            )
        }
        body = json.dumps(entries, indent=2)
        body = rng.choice([body] * 8 + [body[:-1], body + "{}", "[]"])
        rows.append(
            {
                "snapshot_id": snapshot_id,
                "snapshot_date": date(2024, 3, 1 + snapshot_id // 5),
                "body": body,
            }
        )
    return rows


def _make_warehouse_codes(rng: _RandomDataGenerator) -> dict:
    return {
        "service_key": rng.mostly("Weekday", None, "M", "weekday", "", "Wednesday é"),
        "direction": rng.mostly("Out", None, "Back", "Out "),
    }


def build_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    vehicle_by_trip = {
        trip_id: rng.mostly(rng.choice(VEHICLES[:3]), None)
        for trip_id in [*TRIPS[:-1], *range(20, 25)]
    }
    event_trip_ids = rng.choices([*TRIPS, 20, 21, None], k=50)
    return {
        "fleet": [{"vehicle_id": vehicle_id} for vehicle_id in (9999, 10, -5, 77)],
        "breadcrumb_responses": _make_responses(rng),
        "vehicle_snapshots": _make_snapshots(rng),
        "breadcrumb_messages": _make_messages(rng, rng.reading, 700),
        "stop_messages": _make_messages(rng, rng.stop_event, 350),
        "staged_readings": [_make_staged_reading(rng, seq) for seq in range(400)],
        "stop_visits": [_make_visit(rng, visit_id) for visit_id in range(450)],
        "breadcrumb": _make_breadcrumbs(rng),
        "trip": [
            {
                "trip_id": trip_id,
                "route_id": rng.mostly(1, None, 2),
                "vehicle_id": vehicle_id,
            }
            | _make_warehouse_codes(rng)
            for trip_id, vehicle_id in vehicle_by_trip.items()
        ],
        "stopevent": [
            {
                "trip_id": trip_id,
                "route_number": rng.mostly(1, None, 2),
                "vehicle_number": rng.mostly(vehicle_by_trip.get(trip_id), None, 11),
                **_make_warehouse_codes(rng),
            }
            for trip_id in event_trip_ids
        ],
    }
