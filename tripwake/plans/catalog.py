"""Registry of all plans by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tripwake.plans import (
    ingest,
    learning,
    live,
    loads,
    maps,
    quality,
    service,
    trips,
    upkeep,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (ingest, loads, upkeep, quality, maps, trips, service, live, learning)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
