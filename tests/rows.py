"""Build small input tables from dictionaries. Omitted columns default to null."""

from __future__ import annotations

import json
import os
import time
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripwake.schemas import TABLE_SCHEMAS

# Aligned to the boundaries of 10, 300, 500 and 1000-second windows.
START = datetime(2024, 3, 9, 6, 0)
DAY = date(2024, 3, 8)
ABSENT = object()


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows),
        StructType.fromDDL(TABLE_SCHEMAS[table_name]),
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def append_stream_file(data_dir: Path, table_name: str, rows: list[dict]) -> str:
    """Append a file to a streaming source, with a later modification time than existing files."""
    folder = data_dir / f"{table_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.iterdir()))
    path = folder / f"{file_index:04d}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), path)
    os.utime(path, (time.time() + file_index,) * 2)
    return str(folder)


def split_into_chunks(rows: list, n_chunks: int) -> list[list]:
    return [
        rows[len(rows) * k // n_chunks : len(rows) * (k + 1) // n_chunks]
        for k in range(n_chunks)
    ]


def _json_with_overrides(defaults: dict, overrides: dict) -> str:
    return json.dumps(
        {
            key: value
            for key, value in (defaults | overrides).items()
            if value is not ABSENT
        }
    )


def reading(**overrides) -> str:
    defaults = {
        "EVENT_NO_TRIP": 1,
        "EVENT_NO_STOP": 2,
        "OPD_DATE": "08MAR2024:00:00:00",
        "VEHICLE_ID": 3,
        "METERS": 100,
        "ACT_TIME": 30000,
        "GPS_LONGITUDE": -122.6,
        "GPS_LATITUDE": 45.5,
        "GPS_SATELLITES": 11.0,
        "GPS_HDOP": 0.8,
    }
    return _json_with_overrides(defaults, overrides)


def stop_event(**overrides) -> str:
    defaults = {
        "trip_id": "1",
        "vehicle_number": "3",
        "route_number": "20",
        "direction": "0",
        "service_key": "W",
        "trip_number": "1500",
        "arrive_time": "30000",
        "leave_time": "30020",
        "x_coordinate": "7640000.5",
        "y_coordinate": "680000.5",
    }
    return _json_with_overrides(defaults, overrides)


def messages(*payloads: str | tuple[float, str], first_id: int = 1) -> list[dict]:
    """Build message rows in order from payloads or (seconds after `START`, payload) tuples."""
    timed_payloads = (
        item if isinstance(item, tuple) else (0, item) for item in payloads
    )
    return [
        {
            "message_id": n,
            "received_at": at(seconds),
            "polled_vehicle_id": 3,
            "payload": payload,
        }
        for n, (seconds, payload) in enumerate(timed_payloads, first_id)
    ]


def make_visits(*visits: dict) -> list[dict]:
    return [
        {"visit_id": n, "service_date": DAY} | visit
        for n, visit in enumerate(visits, 1)
    ]


def point(
    trip_id: int, seconds: float, x: float, y: float, speed: float | None = 5.0
) -> dict:
    """Build a breadcrumb row located `x` feet east and `y` feet north of the city centre."""
    position = {"latitude": 45.5 + y / 364_800, "longitude": -122.7 + x / 255_700}
    return {"trip_id": trip_id, "tstamp": at(seconds), "speed": speed, **position}


def is_located(row: dict) -> bool:
    """Return whether a breadcrumb has a trip ID, a timestamp and a position in the service area."""
    if None in (row["trip_id"], row["tstamp"], row["latitude"], row["longitude"]):
        return False
    return 45.2 <= row["latitude"] <= 45.7 and -124 <= row["longitude"] <= -122


def group_tracks_by_trip(breadcrumbs: list[dict]) -> dict[int, list[tuple]]:
    points_by_trip = {}
    for row in filter(is_located, breadcrumbs):
        points_by_trip.setdefault(row["trip_id"], set()).add(
            (row["tstamp"], row["latitude"], row["longitude"])
        )
    return {trip_id: sorted(track) for trip_id, track in points_by_trip.items()}
