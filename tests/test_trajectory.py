"""Test trip reconstruction against a per-trip pandas reference implementation."""

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.rows import frame
from tripwake.operators.trajectory import BREADCRUMB_COLUMNS, rebuild_breadcrumbs

READING_STRATEGY = st.fixed_dictionaries(
    {
        "event_no_trip": st.integers(1, 4),
        "act_time": st.sampled_from([0, 20, 7200, 9000, 86_400, 90_000]),
        "meters": st.none() | st.integers(0, 5000).map(float),
        "gps_latitude": st.sampled_from([None, 45.3, 45.6]),
        "gps_longitude": st.sampled_from([None, -122.1, -123.0]),
    }
)


def rebuild_with_pandas(rows: list[dict]) -> list[tuple]:
    dtypes = dict.fromkeys(["meters", "gps_latitude", "gps_longitude"], float)
    pdf = pd.DataFrame(rows).astype(dtypes).sort_values(["act_time", "seq"])
    trips = pdf.groupby("event_no_trip")
    elapsed_seconds = trips.act_time.diff()
    speed = (trips.meters.diff() / elapsed_seconds).mask(elapsed_seconds == 0, 0.0)
    result = pdf.assign(
        tstamp=pd.Timestamp("2024-03-10") + pd.to_timedelta(pdf.act_time, unit="s"),
        latitude=trips.gps_latitude.ffill(),
        longitude=trips.gps_longitude.ffill(),
        speed=speed.groupby(pdf.event_no_trip).bfill(),
        trip_id=pdf.event_no_trip,
    )[list(BREADCRUMB_COLUMNS)]
    return [
        (
            tstamp.to_pydatetime(),
            *(None if pd.isna(value) else value for value in values),
        )
        for tstamp, *values in result.itertuples(index=False)
    ]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(readings=st.lists(READING_STRATEGY, min_size=12, max_size=40))
def test_rebuild_breadcrumbs_matches_pandas(spark, readings):
    rows = [
        row | {"seq": seq, "opd_date": "10MAR2024:00:00:00"}
        for seq, row in enumerate(readings)
    ]
    result = rebuild_breadcrumbs(
        frame(spark, "staged_readings", rows), within=[], arrival=["seq"]
    )
    assert_same_rows(result, rebuild_with_pandas(rows))
