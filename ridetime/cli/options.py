"""Shared CLI options and helpers that build config objects from parsed arguments."""

from argparse import ArgumentParser, Namespace
from collections.abc import Iterable
from datetime import UTC, date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from ridetime.config import PARK, RAW_PREFIX, CleaningRules, RideRules, Zone
from ridetime.functions.instants import MINUTE
from ridetime.jobs import daily
from ridetime.jobs.reports import REPORTS, ZONE_REPORTS
from ridetime.plans.catalog import named_queries
from ridetime.sources.settings import read_zones, ride_zones
from ridetime.streaming.catalog import LIVE_TABLES

# An option is required unless it has a default.
_OPTIONS = {
    "--attach": {
        "help": "say where a database lies, if there is no metastore that knows",
        "nargs": 2,
        "metavar": ("DATABASE", "FOLDER"),
        "action": "append",
        "default": [],
    },
    "--inputs": {"help": "folder of input tables, each named <table>.parquet"},
    "--bucket": {"help": "object store or folder that holds the raw files"},
    "--prefix": {
        "help": "where the raw files lie within the bucket",
        "default": RAW_PREFIX,
    },
    "--landing": {"help": "folder that mirrors the raw files"},
    "--checkpoint": {"help": "folder in which the stream keeps its progress"},
    "--archive": {"help": "new folder for the archive"},
    "--root": {"help": "folder for the landing files, checkpoint and tables"},
    "--database": {"help": "database for the tables", "default": "ridetime"},
    "--table": {"help": "table to write"},
    "--bronze": {"help": "table of nested snapshots"},
    "--silver": {"help": "table of clean positions"},
    "--spikes": {"help": "table for the removed positions"},
    "--trips": {"help": "table of trips"},
    "--stats": {"help": "table of ride-time statistics"},
    "--model": {"help": "table of a trained model"},
    "--line": {"help": "public name of the line", "default": None},
    "--direction": {
        "help": "direction on the bus's sign",
        "type": int,
        "default": None,
    },
    "--zones": {
        "help": "table, .json or .parquet file of zones, one of which is 'home'",
        "default": "geo_zones",
    },
    "--park-lat": {"type": float, "default": PARK.lat},
    "--park-lon": {"type": float, "default": PARK.lon},
    "--park-radius-m": {"type": float, "default": PARK.radius_m},
    "--max-age-minutes": {"type": float, "default": CleaningRules.max_age / MINUTE},
    "--max-lead-minutes": {"type": float, "default": CleaningRules.max_lead / MINUTE},
    "--lat-range": {"type": float, "nargs": 2, "default": CleaningRules.lat_range},
    "--lon-range": {"type": float, "nargs": 2, "default": CleaningRules.lon_range},
    "--min-ride-minutes": {"type": float, "default": RideRules.min_ride / MINUTE},
    "--max-ride-minutes": {"type": float, "default": RideRules.max_ride / MINUTE},
    "--visit-gap-minutes": {"type": float, "default": RideRules.visit_gap / MINUTE},
    "--time-zone": {
        "help": "time zone of the local hours",
        "default": RideRules.time_zone,
    },
    "--first": {"help": "first UTC date", "type": date.fromisoformat},
    "--last": {"help": "last UTC date, inclusive", "type": date.fromisoformat},
    "--last-task": {"choices": daily.TASKS, "default": daily.TASKS[-1]},
    "--incremental": {
        "help": "merge new snapshots into silver and gold in place of rebuilding them",
        "action": "store_true",
        "default": False,
    },
    "--since": {
        "help": "look for new raw files only in the folders of this UTC date and later ones",
        "type": date.fromisoformat,
        "default": None,
    },
    "--watch-list": {
        "help": "use this feed's JSON watch-list in place of the table watched_routes",
        "nargs": 2,
        "metavar": ("FILE", "FEED"),
        "default": None,
    },
    "--watch-lists": {
        "help": "folder of JSON watch-lists, each naming its feed in 'source'"
    },
    "--snapshots": {
        "help": "bronze table, or path of a folder in which Parquet snapshots arrive"
    },
    "--every": {
        "help": "keep running, with a batch every so often ('1 minute')",
        "default": None,
    },
    "--max-batch-bytes": {
        "help": "cut a backlog into batches",
        "type": int,
        "default": None,
    },
    "--at": {
        "help": "time to ask about, local unless it has an offset; by default now",
        "type": datetime.fromisoformat,
        "default": None,
    },
    "--over": {"help": "bronze, silver, trips or summaries table, as the report needs"},
    "--output": {
        "help": "new folder for the result as Parquet; else it is shown",
        "default": None,
    },
    "kind": {"choices": LIVE_TABLES},
    "report": {
        "help": "one of %(choices)s",
        "choices": [*REPORTS, *ZONE_REPORTS],
        "metavar": "REPORT",
    },
    "trip": {"help": "home_to_park or park_to_home"},
    "query": {
        "help": "one of %(choices)s",
        "choices": named_queries(),
        "metavar": "QUERY",
    },
}

ZONE_OPTIONS = ("--zones", "--park-lat", "--park-lon", "--park-radius-m")
CLEANING_OPTIONS = (
    "--max-age-minutes",
    "--max-lead-minutes",
    "--lat-range",
    "--lon-range",
)
RIDE_OPTIONS = (
    "--min-ride-minutes",
    "--max-ride-minutes",
    "--visit-gap-minutes",
    "--time-zone",
)


def add_options(parser: ArgumentParser, names: Iterable[str]) -> None:
    for name in names:
        settings = _OPTIONS[name]
        if name.startswith("--"):
            settings = settings | {"required": "default" not in settings}
        parser.add_argument(name, **settings)


def zones_from_args(spark: SparkSession, args: Namespace) -> list[Zone]:
    """Build the home and park zones from the ``ZONE_OPTIONS`` arguments."""
    park = Zone(PARK.name, args.park_lat, args.park_lon, args.park_radius_m)
    return ride_zones(read_zones(spark, args.zones), park)


def timestamp_from_args(args: Namespace) -> datetime:
    """Resolve ``--at`` and ``--time-zone`` to a UTC timestamp, defaulting to now."""
    ts = args.at or datetime.now(UTC)
    return ts.replace(tzinfo=ts.tzinfo or ZoneInfo(args.time_zone)).astimezone(UTC)


def cleaning_rules_from_args(args: Namespace) -> CleaningRules:
    """Build cleaning rules from the ``CLEANING_OPTIONS`` arguments."""
    return CleaningRules(
        lat_range=tuple(args.lat_range),
        lon_range=tuple(args.lon_range),
        max_age=args.max_age_minutes * MINUTE,
        max_lead=args.max_lead_minutes * MINUTE,
    )


def ride_rules_from_args(args: Namespace) -> RideRules:
    """Build ride rules from the ``RIDE_OPTIONS`` arguments."""
    return RideRules(
        min_ride=args.min_ride_minutes * MINUTE,
        max_ride=args.max_ride_minutes * MINUTE,
        visit_gap=args.visit_gap_minutes * MINUTE,
        time_zone=args.time_zone,
    )
