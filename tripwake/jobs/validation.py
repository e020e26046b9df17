"""Batch-validate a table of messages using the same rules as the subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tripwake.operators import reading_rules, stop_rules
from tripwake.operators.reading_rules import OK, STANDARD, ReadingRules
from tripwake.operators.stop_rules import FOR_ENRICHING, StopRules
from tripwake.storage.outputs import store
from tripwake.storage.scratch import materialize


def _materialize_screened(screened_df: DataFrame, keep_payload: bool) -> DataFrame:
    """Materialize the messages to avoid reparsing them, since validation scans them twice."""
    return materialize(
        screened_df if keep_payload else screened_df.drop("payload"), "screened"
    )


def validate_reading_messages(
    messages: DataFrame, rules: ReadingRules = STANDARD, keep_payload: bool = True
) -> DataFrame:
    """Decode and validate reading messages, returning each with its `flush_no` and `reason`."""
    screened_df = reading_rules.screen(messages, rules)
    if not rules.checked:
        return screened_df.fillna({"reason": OK})
    screened_df = _materialize_screened(screened_df, keep_payload)
    deduplicated_df = materialize(
        reading_rules.deduplicate_readings(screened_df), "firsts"
    )
    return reading_rules.verdicts(
        screened_df, reading_rules.assign_verdicts(deduplicated_df, rules)
    )


def validate_stop_messages(
    messages: DataFrame, rules: StopRules = FOR_ENRICHING, keep_payload: bool = True
) -> DataFrame:
    """Decode and validate stop-event messages, returning each with its `flush_no` and `reason`."""
    return stop_rules.judge(
        _materialize_screened(stop_rules.screen(messages, rules), keep_payload)
    )


def write_validation_results(validated_df: DataFrame, path: str) -> DataFrame:
    """Write messages partitioned by `outcome` (accepted or rejected) and return the stored rows."""
    outcome = (
        when(col("reason") == OK, "accepted").otherwise("rejected").alias("outcome")
    )
    output_cols = (
        "message_id",
        "received_at",
        "polled_vehicle_id",
        "payload",
        "flush_no",
        "reason",
    )
    return store(validated_df.select(*output_cols, outcome), path, "outcome")
