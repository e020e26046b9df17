"""Decode the JSON payloads of the reading and stop event feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    from_json,
    is_variant_null,
    map_keys,
    map_values,
    struct,
    transform,
    when,
)

from tripwake.functions import strict_json
from tripwake.functions.clock import add_seconds, operation_date
from tripwake.functions.columns import with_pushdown_barrier
from tripwake.functions.numbers import decimal_text, integer_text
from tripwake.schemas import (
    READING_COLUMNS,
    READING_FIELDS,
    STOP_MESSAGE_FIELDS,
    to_ddl,
)
from tripwake.session import allow_duplicate_json_keys

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_flaw",
}
# Variant types accepted for each column type, in addition to null.
_VARIANT_TYPES = {
    "int": ["BIGINT"],
    "bigint": ["BIGINT"],
    "double": ["BIGINT", "DECIMAL", "DOUBLE"],
    "string": ["STRING"],
}
_STOP_STRING_FIELDS = dict.fromkeys(STOP_MESSAGE_FIELDS, "string")

# The only closing brace is the last character, which rules out nested objects and trailing content.
_IS_FLAT_JSON_SQL = """endswith(payload, '}')
    AND NOT contains(string(substr(binary(payload), 1, octet_length(payload) - 1)), '}')"""
# Every colon is followed by a quote, so all values are strings.
_IS_ALL_STRINGS_SQL = """NOT contains(replace(replace(payload, ': "'), ':"'), ':')"""


def variant_struct_type(fields: dict[str, str]) -> str:
    """Return the DDL for a struct with each of the given fields typed as variant."""
    return f"struct<{to_ddl(dict.fromkeys(fields, 'variant'))}>"


def _validated_record_sql(fields: dict[str, str]) -> str:
    """Build SQL that casts the `_parsed` variants to a typed struct, or null on a type mismatch."""
    checks = ["_parsed IS NOT NULL"]
    for dtype in sorted(set(fields.values())):
        variants = ", ".join(f"_parsed.{key}" for key in fields if fields[key] == dtype)
        allowed_types = ", ".join(
            f"'{name}'" for name in ["VOID", *_VARIANT_TYPES[dtype]]
        )
        type_check = (
            f"substring_index(schema_of_variant(v), '(', 1) IN ({allowed_types})"
        )
        if dtype == "int":
            type_check += " AND try_cast(v AS int) <=> try_cast(v AS bigint)"
        checks.append(f"forall(array({variants}), v -> v IS NULL OR {type_check})")
    casts = ", ".join(
        f"try_cast(_parsed.{key} AS {dtype}) {key}" for key, dtype in fields.items()
    )
    return f"CASE WHEN {' AND '.join(checks)} THEN struct({casts}, string(NULL) AS _flaw) END"


def _with_parsed_record(
    messages: DataFrame, fields: dict[str, str], plain: str = "true"
) -> DataFrame:
    """Add `_record`: the payload as a typed struct, or null if it does not match the schema.

    A single typed parse handles nearly all payloads. Those that it flags as corrupt, that are not
    flat or that fail the SQL predicate `plain` fall back to variant parsing, which is several
    times slower but fully strict.
    """
    allow_duplicate_json_keys(messages.sparkSession)
    typed_record = from_json(
        "payload", f"{to_ddl(fields)}, _flaw string", _STRICT_JSON_OPTIONS
    )
    variant_record = strict_json.parse("payload", variant_struct_type(fields))
    return (
        messages.withColumn("_typed", typed_record)
        .withColumn(
            "_settled",
            F.expr(f"_typed._flaw IS NULL AND {_IS_FLAT_JSON_SQL} AND {plain}"),
        )
        .withColumn("_parsed", when(~col("_settled"), variant_record))
        .selectExpr(
            *messages.columns,
            f"if(_settled, _typed, {_validated_record_sql(fields)}) AS _record",
        )
    )


def _select_reading_columns(records: DataFrame) -> DataFrame:
    passthrough_cols = [name for name in records.columns if name != "_record"]
    abs_values = [
        f"abs(_record.{key})"
        for key, dtype in READING_FIELDS.items()
        if dtype == "double"
    ]
    is_well_formed = F.expr(f"""
        _record IS NOT NULL AND greatest(0, {", ".join(abs_values)}) < double('inf')
        AND (_record.OPD_DATE IS NULL OR _midnight IS NOT NULL)""")
    reading = when(is_well_formed, struct("_record", "_midnight"))
    return (
        records.withColumn("_midnight", operation_date("_record.OPD_DATE"))
        .select(*passthrough_cols, with_pushdown_barrier(reading).alias("_reading"))
        .withColumn(
            "tstamp", add_seconds("_reading._midnight", "_reading._record.ACT_TIME")
        )
        .selectExpr(
            *passthrough_cols,
            "_reading IS NOT NULL AS well_formed",
            *(f"_reading._record.{key} AS {key.lower()}" for key in READING_FIELDS),
            "tstamp",
        )
    )


def decode_readings(messages: DataFrame) -> DataFrame:
    """Decode each `payload` into `well_formed`, the ten reading fields, `tstamp` and `absent_keys`.

    A reading is well formed if it is a single strict JSON object whose known keys are absent, null
    or correctly typed: ids and the time are integer literals, measurements are finite numbers, and
    the date is an operation date. Otherwise all the other new columns are null. `absent_keys`
    is a sorted array that excludes keys with an explicit null.
    """
    expected_keys = ", ".join(f"'{key}'" for key in sorted(READING_FIELDS))
    all_non_null = " AND ".join(f"{name} IS NOT NULL" for name in READING_COLUMNS)
    absent_keys_sql = f"""CASE WHEN {all_non_null} THEN array()
        WHEN well_formed THEN array_except(array({expected_keys}), json_object_keys(payload)) END"""
    readings = _select_reading_columns(_with_parsed_record(messages, READING_FIELDS))
    return readings.withColumn("absent_keys", F.expr(absent_keys_sql))


def decode_parsed_readings(df: DataFrame, column: str) -> DataFrame:
    """Decode a `variant_struct_type` column like `decode_readings`, but without `absent_keys`."""
    parsed_df = df.withColumnRenamed(column, "_parsed")
    records = parsed_df.withColumn(
        "_record", F.expr(_validated_record_sql(READING_FIELDS))
    )
    return _select_reading_columns(records.drop("_parsed"))


def decode_stop_events(messages: DataFrame) -> DataFrame:
    """Decode each `payload` into `well_formed` and the 26 string fields of a stop event.

    A stop event is well formed if it is a single strict JSON object whose known keys are absent,
    null or strings. Otherwise all its fields are null.
    """
    return (
        _with_parsed_record(messages, _STOP_STRING_FIELDS, plain=_IS_ALL_STRINGS_SQL)
        .select(
            *messages.columns, with_pushdown_barrier(col("_record")).alias("_event")
        )
        .selectExpr(
            *messages.columns,
            "_event IS NOT NULL AS well_formed",
            *(f"_event.{name}" for name in STOP_MESSAGE_FIELDS),
        )
    )


def cast_stop_fields(events: DataFrame) -> DataFrame:
    """Cast the numeric fields of decoded stop events and list failed casts in `bad_fields`.

    Fields of the same type are cast together as one array. Casting them individually generates a
    method too large for the JVM to compile.
    """
    typed_arrays, numeric_exprs = {}, {}
    for dtype, convert in {"bigint": integer_text, "double": decimal_text}.items():
        names = [
            name for name in STOP_MESSAGE_FIELDS if STOP_MESSAGE_FIELDS[name] == dtype
        ]
        typed_arrays[f"_{dtype}s"] = transform(array(*names), convert)
        numeric_exprs |= {
            name: f"_{dtype}s[{index}]" for index, name in enumerate(names)
        }
    failure_checks = ", ".join(
        f"if({name} IS NOT NULL AND {expr} IS NULL, '{name}', NULL)"
        for name, expr in sorted(numeric_exprs.items())
    )
    return events.withColumns(typed_arrays).selectExpr(
        *(f"{numeric_exprs.get(name, name)} AS {name}" for name in events.columns),
        f"if(well_formed, array_compact(array({failure_checks})), NULL) AS bad_fields",
    )


def with_payload_stats(messages: DataFrame) -> DataFrame:
    """Add `n_keys`, `n_nulls` and integer `act_time`; null if the payload is not a JSON object."""
    allow_duplicate_json_keys(messages.sparkSession)
    members = col("_members")
    stats = {
        "n_keys": array_size(map_keys(members)),
        "n_nulls": array_size(F.filter(map_values(members), is_variant_null)),
        "act_time": strict_json.as_integer(members["ACT_TIME"]),
    }
    return (
        messages.withColumn("_members", strict_json.members("payload"))
        .withColumns({name: stat.cast("bigint") for name, stat in stats.items()})
        .drop("_members")
    )
