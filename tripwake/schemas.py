"""Field lists of the two feeds and the schemas of all input and warehouse tables."""

from __future__ import annotations

# GPS reading fields and their types, in staging file column order.
READING_FIELDS = {
    "VEHICLE_ID": "bigint",
    "EVENT_NO_TRIP": "bigint",
    "EVENT_NO_STOP": "bigint",
    "ACT_TIME": "int",
    "GPS_LATITUDE": "double",
    "GPS_LONGITUDE": "double",
    "METERS": "double",
    "OPD_DATE": "string",
    "GPS_SATELLITES": "double",
    "GPS_HDOP": "double",
}
READING_COLUMNS = {
    name.lower(): data_type for name, data_type in READING_FIELDS.items()
}

# Stop record fields and the types they are cast to, in source page order.
STOP_FIELDS = {
    "vehicle_number": "bigint",
    "leave_time": "bigint",
    "train": "bigint",
    "route_number": "bigint",
    "direction": "bigint",
    "service_key": "string",
    "trip_number": "bigint",
    "stop_time": "bigint",
    "arrive_time": "bigint",
    "dwell": "bigint",
    "location_id": "bigint",
    "door": "bigint",
    "lift": "bigint",
    "ons": "bigint",
    "offs": "bigint",
    "estimated_load": "string",
    "maximum_speed": "bigint",
    "train_mileage": "double",
    "pattern_distance": "double",
    "location_distance": "double",
    "x_coordinate": "double",
    "y_coordinate": "double",
    "data_source": "bigint",
    "schedule_status": "bigint",
}
STOP_MESSAGE_FIELDS = {**STOP_FIELDS, "vehicle_id": "bigint", "trip_id": "bigint"}

# Sort key for ordering messages by arrival.
ARRIVAL_ORDER_COLUMNS = ("received_at", "message_id")


def to_ddl(fields: dict[str, str]) -> str:
    """Convert a name-to-type mapping to a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


MESSAGE_SCHEMA = "message_id bigint, received_at timestamp_ntz, polled_vehicle_id bigint, payload string"
_POLL_SCHEMA = (
    "fetch_id bigint, fetched_at timestamp_ntz, vehicle_id bigint, http_status int"
)

TABLE_SCHEMAS = {
    "fleet": "vehicle_id bigint",
    "breadcrumb_responses": f"{_POLL_SCHEMA}, body string",
    "stop_pages": f"{_POLL_SCHEMA}, html string",
    "vehicle_snapshots": "snapshot_id bigint, snapshot_date date, body string",
    "breadcrumb_messages": MESSAGE_SCHEMA,
    "stop_messages": MESSAGE_SCHEMA,
    "staged_readings": f"seq bigint, {to_ddl(READING_COLUMNS)}",
    "stop_visits": (
        "visit_id bigint, service_date date, trip_id bigint, vehicle_number bigint, "
        "leave_time int, train bigint, route_number bigint, direction int, service_key string, "
        "trip_number bigint, stop_time int, arrive_time int, dwell int, location_id bigint, "
        "door int, lift int, ons int, offs int, estimated_load string, maximum_speed int, "
        "train_mileage double, pattern_distance double, location_distance double, "
        "x_coordinate double, y_coordinate double, data_source int, schedule_status int"
    ),
    "trip": (
        "trip_id bigint, route_id bigint, vehicle_id bigint, service_key string, direction string"
    ),
    "breadcrumb": (
        "tstamp timestamp_ntz, latitude double, longitude double, speed double, trip_id bigint"
    ),
    "stopevent": (
        "vehicle_number bigint, route_number bigint, direction string, service_key string, "
        "trip_id bigint"
    ),
    "map_lines": "file_id bigint, line_no bigint, line_text string",
}
