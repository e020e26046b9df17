"""Mappings from the feed's service and direction codes to warehouse values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, create_map, lit

from tripwake.functions.columns import ColumnOrName, as_column

# Feed code to warehouse name.
SERVICE_NAMES = {"M": "Weekday", "W": "Weekday", "S": "Saturday", "U": "Sunday"}
DIRECTION_NAMES = {"0": "Out", "1": "Back"}

# Allowed values for the warehouse's two categorical columns.
DOMAINS = {
    "service_key": ("Weekday", "Saturday", "Sunday"),
    "direction": ("Out", "Back"),
}


def map_code_to_name(code: ColumnOrName, mapping: dict[str, str]) -> Column:
    """Map a code to its name, leaving unmapped codes unchanged."""
    lookup = create_map(*(lit(text) for pair in mapping.items() for text in pair))
    return coalesce(lookup[as_column(code)], code)


def in_domain(column: str) -> Column:
    """Check whether `service_key` or `direction` has an allowed value; null input returns null."""
    return col(column).isin(*DOMAINS[column])
