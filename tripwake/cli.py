"""Command-line interface: one subcommand per long-running job, plus `run` for any plan."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripwake.analytics.feed_quality import snapshot_totals
from tripwake.jobs import maintenance, map_files, repairs, stop_dump
from tripwake.jobs.export import Exporter, RecordingTarget
from tripwake.operators import reading_rules
from tripwake.plans.catalog import PLANS
from tripwake.schemas import TABLE_SCHEMAS
from tripwake.session import build_session
from tripwake.sources import extracts
from tripwake.sources.snapshots import read_snapshot_files
from tripwake.sources.topics import from_json_lines
from tripwake.storage.jdbc import JdbcTarget
from tripwake.storage.scratch import scratch_scope
from tripwake.storage.staging import read_archived_readings
from tripwake.storage.warehouse import Warehouse
from tripwake.streaming import publishers, receivers
from tripwake.streaming.daily import load_feeds
from tripwake.streaming.reading_loader import ReadingLoader
from tripwake.streaming.stop_loaders import StopEventLoader, TripEnricher
from tripwake.streaming.subscription import Pace, Subscription
from tripwake.streaming.visit_loader import VisitLoader, get_service_dates

_RULE_SETS = {
    "standard": reading_rules.STANDARD,
    "single-day": reading_rules.SINGLE_DAY,
    "unchecked": reading_rules.UNCHECKED,
}
_OPTIONS = {
    "plan": {
        "choices": PLANS,
        "metavar": "PLAN",
        "help": "a name that the `plans` command lists",
    },
    "statement": {"help": "Spark SQL over the warehouse's tables and trip_stop_events"},
    "--data": {"required": True, "help": "folder with the input tables"},
    "--out": {"help": "folder for the files and the state that the plan writes"},
    "--first-day": {"type": date.fromisoformat, "help": "first day to predict"},
    "--source": {"required": True, "help": "topic, table or folder to read"},
    "--target": {"required": True, "help": "folder to write"},
    "--readings": {"required": True, "help": "topic of GPS readings"},
    "--stop-events": {"required": True, "help": "topic of stop events"},
    "--state": {"required": True, "help": "folder for what is needed to restart"},
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--history": {"help": "folder with tables that a new warehouse starts from"},
    "--archive": {"required": True, "help": "folder for the staged rows"},
    "--journal": {"required": True, "help": "folder for the accepted payloads"},
    "--failures": {"required": True, "help": "folder for the list of failed polls"},
    "--fleet": {"required": True, "help": "Parquet table of the listed vehicle ids"},
    "--every": {
        "type": float,
        "help": "run until stopped, with so many seconds between batches",
    },
    "--files-per-batch": {"type": int, "help": "most topic files per micro-batch"},
    "--json-lines": {
        "action": "store_true",
        "help": "the topic is a folder of JSON-lines files",
    },
    "--zone": {
        "default": "UTC",
        "help": "clock on which JSON-lines files count as received",
    },
    "--first-table-only": {
        "action": "store_true",
        "help": "publish only a page's first trip",
    },
    "--rules": {
        "choices": _RULE_SETS,
        "default": "standard",
        "help": "how strictly to check",
    },
    "--codec": {"default": "gzip", "help": "compression of the archive, or none"},
    "--unknown-position": {
        "type": float,
        "help": "value to store for unknown coordinates",
    },
    "--separator": {"default": extracts.SEPARATOR, "help": "text between fields"},
    "--no-footer": {"action": "store_true", "help": "keep the last line of each file"},
    "--connection": {"help": "JSON file with the JDBC url and properties"},
    "--record": {
        "help": "folder for a record of the rows sent, in place of a database"
    },
    "--save": {
        "help": "new folder for the result as Parquet; without it the first rows are shown"
    },
}
_STREAM_OPTIONS = ("--source", "--state", "--every", "--files-per-batch")
_WAREHOUSE_OPTIONS = ("--warehouse", "--history")
_LOAD_OPTIONS = (
    *_STREAM_OPTIONS,
    "--json-lines",
    "--zone",
    *_WAREHOUSE_OPTIONS,
    "--archive",
)

Command = Callable[[SparkSession, Namespace], DataFrame | dict | None]
_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command] = options
        return command

    return register


def _build_trigger_config(args: Namespace) -> Pace:
    return Pace(args.every, args.files_per_batch)


def _build_subscription(spark: SparkSession, args: Namespace) -> Subscription:
    is_json_lines = getattr(args, "json_lines", False)
    topic = (
        from_json_lines(spark, args.source, zone=args.zone)
        if is_json_lines
        else args.source
    )
    return Subscription(spark, topic, args.state, _build_trigger_config(args))


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if args.history:
        return Warehouse.starting_from(spark, args.warehouse, args.history)
    return Warehouse(spark, args.warehouse)


def _read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


@_register_command(
    "plan", "--data", "--out", "--first-day", "--every", "--files-per-batch", "--save"
)
def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a plan over a folder of input tables."""
    plan = PLANS[args.plan]
    trigger = _build_trigger_config(args)
    options = {
        "out_dir": args.out,
        "first_day": args.first_day,
        "pace": trigger != Pace() and trigger,
    }
    plan_kwargs = {name: value for name, value in options.items() if value}
    if unsupported := plan_kwargs.keys() - inspect.signature(plan).parameters.keys():
        raise SystemExit(f"{args.plan} takes no {', '.join(sorted(unsupported))}")
    return plan(spark, args.data, **plan_kwargs)


@_register_command(*_STREAM_OPTIONS, "--fleet", "--target", "--failures")
def publish_readings(spark: SparkSession, args: Namespace) -> dict:
    """Publish the readings in landed responses to a topic."""
    fleet = _read_table(spark, "fleet", args.fleet)
    return publishers.publish_readings(
        _build_subscription(spark, args), fleet, args.target, args.failures
    )


@_register_command(
    *_STREAM_OPTIONS, "--fleet", "--target", "--failures", "--first-table-only"
)
def publish_stop_events(spark: SparkSession, args: Namespace) -> dict:
    """Publish the stop records on landed pages to a topic."""
    fleet = _read_table(spark, "fleet", args.fleet)
    return publishers.publish_stop_events(
        _build_subscription(spark, args),
        fleet,
        args.target,
        args.failures,
        args.first_table_only,
    )


@_register_command(*_STREAM_OPTIONS, "--target")
def journal(spark: SparkSession, args: Namespace) -> dict:
    """Append a topic's payloads to a dated text journal."""
    return {
        "received": receivers.journal(_build_subscription(spark, args), args.target)
    }


@_register_command("--source", "--state", "--save")
def drain(spark: SparkSession, args: Namespace) -> DataFrame:
    """Discard pending messages for the consumer that uses this state folder."""
    return receivers.drain(
        Subscription(spark, args.source, args.state), f"{args.state}/discarded"
    )


@_register_command(*_LOAD_OPTIONS, "--rules", "--codec", "--unknown-position")
def load_readings(spark: SparkSession, args: Namespace) -> dict:
    """Validate GPS readings, rebuild their trips and load them into the warehouse."""
    loader_args = (
        _build_subscription(spark, args),
        _open_warehouse(spark, args),
        args.archive,
    )
    return ReadingLoader(
        *loader_args, _RULE_SETS[args.rules], args.codec, args.unknown_position
    ).run()


@_register_command(*_WAREHOUSE_OPTIONS, "--archive")
def replay_quarantine(spark: SparkSession, args: Namespace) -> dict:
    """Load the quarantined readings that were rejected for their date."""
    return repairs.replay_misdated(_open_warehouse(spark, args), args.archive)


@_register_command(*_WAREHOUSE_OPTIONS, "--archive")
def rebuild_from_archive(spark: SparkSession, args: Namespace) -> None:
    """Rebuild trips split across flush boundaries, using the reading loader's archive."""
    repairs.rebuild_from_archive(_open_warehouse(spark, args), args.archive)


@_register_command("--source", *_WAREHOUSE_OPTIONS, "--save")
def load_stop_dump(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the dated JSON records of the full scrape into the warehouse."""
    return stop_dump.load_stop_dump(args.source, _open_warehouse(spark, args))


@_register_command(*_LOAD_OPTIONS)
def load_stop_visits(spark: SparkSession, args: Namespace) -> dict:
    """Load full stop events as visits, with service dates from the reading loader's archive."""
    dates = get_service_dates(
        read_archived_readings(spark, args.archive, with_arrival=True)
    )
    return VisitLoader(
        _build_subscription(spark, args), _open_warehouse(spark, args), dates
    ).run()


@_register_command(*_LOAD_OPTIONS, "--journal")
def load_stop_events(spark: SparkSession, args: Namespace) -> dict:
    """Validate stop events and load them into the warehouse."""
    loader_args = (
        _build_subscription(spark, args),
        _open_warehouse(spark, args),
        args.archive,
    )
    return StopEventLoader(*loader_args, args.journal).run()


@_register_command(*_LOAD_OPTIONS)
def enrich_trips(spark: SparkSession, args: Namespace) -> dict:
    """Set the route, service key and direction of trips from stop events."""
    return TripEnricher(
        _build_subscription(spark, args), _open_warehouse(spark, args), args.archive
    ).run()


@_register_command(
    "--readings",
    "--stop-events",
    *_WAREHOUSE_OPTIONS,
    "--archive",
    "--state",
    "--files-per-batch",
)
def daily(spark: SparkSession, args: Namespace) -> dict:
    """Run the three subscribers in order until both backlogs are processed."""
    loader_args = (
        args.readings,
        args.stop_events,
        _open_warehouse(spark, args),
        args.archive,
        args.state,
    )
    return load_feeds(spark, *loader_args, args.files_per_batch)


@_register_command("--source", *_WAREHOUSE_OPTIONS, "--save")
def rebuild_trips(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recompute whole trips from a table of staged readings and replace them in the warehouse."""
    staged = _read_table(spark, "staged_readings", args.source)
    return (
        maintenance.rebuild_trips(_open_warehouse(spark, args), staged)
        .groupBy("rebuilt")
        .count()
    )


@_register_command(*_WAREHOUSE_OPTIONS, "--save")
def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rewrite the warehouse's readings by date, removing duplicates and placeholders."""
    return maintenance.compact_breadcrumbs(_open_warehouse(spark, args))


@_register_command("statement", *_WAREHOUSE_OPTIONS, "--save")
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement on the warehouse."""
    warehouse = _open_warehouse(spark, args)
    for name, table in warehouse.tables().items():
        table.read().createOrReplaceTempView(name)
    warehouse.stop_visits.read().createOrReplaceTempView("stop_visits")
    warehouse.refresh_view()
    return spark.sql(args.statement)


@_register_command(*_WAREHOUSE_OPTIONS, "--state", "--connection", "--record")
def export_tables(spark: SparkSession, args: Namespace) -> dict:
    """Export new rows and changed trips to a relational database, or record them in a folder."""
    if bool(args.connection) == bool(args.record):
        raise SystemExit("give either --connection or --record")
    if args.connection:
        properties = json.loads(Path(args.connection).read_text(encoding="utf-8"))
        target = JdbcTarget(properties.pop("url"), properties)
    else:
        target = RecordingTarget(spark, args.record)
    exporter = Exporter(_open_warehouse(spark, args), target, args.state)
    sent = exporter.run()
    return {
        "sent": sent,
        "held_back": dict(exporter.held_back().groupBy("reason").count().collect()),
    }


@_register_command("--source", "--target", "--separator", "--no-footer")
def export_geojson(spark: SparkSession, args: Namespace) -> dict:
    """Convert text extracts of longitude, latitude and speed to GeoJSON files."""
    lines = extracts.read_extract_files(spark, args.source)
    points = extracts.parse_extract_points(
        lines, args.separator, footer=not args.no_footer
    )
    return {"features": map_files.export_points(points, args.target).count()}


@_register_command("--source", "--fleet", "--save")
def count_snapshots(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the fleet vehicles' readings in snapshot files."""
    return snapshot_totals(
        read_snapshot_files(spark, args.source), _read_table(spark, "fleet", args.fleet)
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("tripwake", description="Bus telemetry on Spark.")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("plans", help="List the plans that `run` knows.").set_defaults(
        command=None
    )
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command; print its counts as JSON, or show or save its rows."""
    args = _build_parser().parse_args(argv)
    if not args.command:
        print("\n".join(f"{name:32}{plan.__doc__}" for name, plan in PLANS.items()))
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tripwake").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        result = args.command(spark, args)
        if isinstance(result, dict):
            print(json.dumps(result))
        elif result is not None and args.save:
            result.write.parquet(args.save)
        elif result is not None:
            result.show()
