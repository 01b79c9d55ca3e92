"""CLI command handlers. Each maps its options to a job call; its docstring is the help text."""

from argparse import Namespace
from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ridetime.cli.options import (
    CLEANING_OPTIONS,
    RIDE_OPTIONS,
    ZONE_OPTIONS,
    cleaning_rules_from_args,
    timestamp_from_args,
    ride_rules_from_args,
    zones_from_args,
)
from ridetime.functions.instants import HOUR, to_local_time
from ridetime.jobs import (
    audit,
    bronze,
    code_history,
    collect,
    daily,
    export,
    gold,
    quarantine,
    reports,
    reprocessing,
    silver,
    summaries,
    sync,
)
from ridetime.models import remaining_time, ride_time
from ridetime.operators.lookups import typical_ride_lookup
from ridetime.operators.routes import route_names
from ridetime.plans.catalog import named_queries
from ridetime.plans.inputs import Inputs
from ridetime.relations import create_small_df
from ridetime.schemas import INPUT_SCHEMAS
from ridetime.sources.settings import read_watch_list, read_zones
from ridetime.sources.tables import Table, ensure_database
from ridetime.streaming.catalog import LIVE_TABLES
from ridetime.streaming.live import LiveTable, bronze_stream, snapshot_stream
from ridetime.streaming.positions import LiveReportTable
from ridetime.streaming.trips import LiveSightingTable
from ridetime.streaming.zones import LiveZoneTraffic

CommandHandler = Callable[[SparkSession, Namespace], None]


class Command(NamedTuple):
    run: CommandHandler
    options: tuple[str, ...]


COMMANDS: dict[str, Command] = {}


def _register_command(
    name: str, *options: str
) -> Callable[[CommandHandler], CommandHandler]:
    def register(handler: CommandHandler) -> CommandHandler:
        COMMANDS[name] = Command(handler, options)
        return handler

    return register


@_register_command("collect", "--inputs", "--bucket", "--prefix", "--watch-list")
def _collect(spark: SparkSession, args: Namespace) -> None:
    """Archive fetched runs as raw snapshots in the bucket."""
    routes = read_watch_list(spark, *args.watch_list) if args.watch_list else None
    fetched = Inputs(spark, args.inputs).fetched_runs(routes)
    report = collect.archive_runs(*fetched, args.bucket, args.prefix)
    report.health.groupBy("all_failed").count().show()


@_register_command("route-names", "--watch-lists", "--output")
def _route_names(spark: SparkSession, args: Namespace) -> None:
    """List the lines that each feed's collector looks up, in order."""
    _write_or_show(route_names(read_watch_list(spark, args.watch_lists)), args)


@_register_command("sync", "--bucket", "--landing", "--prefix", "--since")
def _sync(spark: SparkSession, args: Namespace) -> None:
    """Copy new raw files from the bucket into the landing folder."""
    sync.sync_bucket(spark, args.bucket, args.landing, args.prefix, since=args.since)


@_register_command("bronze", "--landing", "--checkpoint", "--table", "--since")
def _bronze(spark: SparkSession, args: Namespace) -> None:
    """Load the landed files that are new into the bronze table."""
    bronze.ingest(spark, args.landing, args.checkpoint, args.table, args.since)


@_register_command("silver", "--bronze", "--table", *CLEANING_OPTIONS)
def _silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the table of clean positions."""
    silver.rebuild(
        _get_bronze_table(spark, args).read(),
        args.table,
        cleaning_rules_from_args(args),
    )


@_register_command(
    "gold", "--silver", "--trips", "--stats", *ZONE_OPTIONS, *RIDE_OPTIONS
)
def _gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the tables of trips and ride-time statistics."""
    gold.rebuild_trips(
        spark,
        args.silver,
        args.trips,
        zones_from_args(spark, args),
        ride_rules_from_args(args),
    )
    gold.rebuild_stats(spark, args.trips, args.stats)


@_register_command(
    "daily",
    *(
        "--bucket",
        "--prefix",
        "--root",
        "--database",
        "--last-task",
        "--incremental",
        "--since",
    ),
    *ZONE_OPTIONS,
    *CLEANING_OPTIONS,
    *RIDE_OPTIONS,
)
def _daily(spark: SparkSession, args: Namespace) -> None:
    """Run sync, bronze, silver and gold in order."""
    storage = daily.Storage(args.root, args.database)
    zones = zones_from_args(spark, args)
    rules = cleaning_rules_from_args(args), ride_rules_from_args(args)
    run_options = {
        "last_task": args.last_task,
        "incremental": args.incremental,
        "since": args.since,
    }
    daily.refresh(
        spark, args.bucket, storage, zones, args.prefix, *rules, **run_options
    )


@_register_command("how-long", "trip", "--stats", "--at", "--time-zone")
def _how_long(spark: SparkSession, args: Namespace) -> None:
    """Say how long a ride takes, typically and on a bad day."""
    requested_at = timestamp_from_args(args)
    request = create_small_df(
        spark, [(1, requested_at, args.trip)], INPUT_SCHEMAS["ride_requests"]
    )
    stats = Table.existing(spark, args.stats, gold.STATS).read()
    typical_ride_lookup(request, stats, args.time_zone).drop("request_id").show()


@_register_command(
    "backfill", "--bronze", "--table", "--first", "--last", *CLEANING_OPTIONS
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Clean a range of dates again, leaving the others as they are."""
    rules = cleaning_rules_from_args(args)
    snapshots = _get_bronze_table(spark, args).read(
        silver.run_dates(args.first, args.last, rules)
    )
    silver.backfill(snapshots, args.table, args.first, args.last, rules)


@_register_command(
    "backfill-gold",
    "--silver",
    "--trips",
    "--stats",
    "--first",
    "--last",
    *ZONE_OPTIONS,
    *RIDE_OPTIONS,
)
def _backfill_gold(spark: SparkSession, args: Namespace) -> None:
    """Bring trips and statistics in line with a range of dates of the silver table."""
    zones = zones_from_args(spark, args)
    rules = ride_rules_from_args(args)
    gold.backfill_trips(
        spark, args.silver, args.trips, args.first, args.last, zones, rules
    )
    gold.rebuild_stats(spark, args.trips, args.stats)


@_register_command(
    "audit",
    "--root",
    "--database",
    "--first",
    "--last",
    *ZONE_OPTIONS,
    *CLEANING_OPTIONS,
    *RIDE_OPTIONS,
)
def _audit(spark: SparkSession, args: Namespace) -> None:
    """Check a range of dates of the daily job's tables, and fail if any needs a backfill."""
    storage = daily.Storage(args.root, args.database)
    zones = zones_from_args(spark, args)
    ensure_database(spark, storage.database, storage.tables)
    rules = cleaning_rules_from_args(args), ride_rules_from_args(args)
    results = audit.audit_tables(spark, storage, args.first, args.last, zones, *rules)
    if mismatches := sorted(results.filter("NOT agree").collect()):
        raise SystemExit(
            "\n".join(
                f"{row.table} is wrong for {row.partition}." for row in mismatches
            )
        )


@_register_command(
    "preview",
    "--bronze",
    "--silver",
    "--trips",
    "--stats",
    "--table",
    *ZONE_OPTIONS,
    *CLEANING_OPTIONS,
    *RIDE_OPTIONS,
)
def _preview(spark: SparkSession, args: Namespace) -> None:
    """Record what reprocessing under the given rules would change, without changing it."""
    table_names = {"silver": args.silver, "trips": args.trips, "stats": args.stats}
    rules = (
        zones_from_args(spark, args),
        cleaning_rules_from_args(args),
        ride_rules_from_args(args),
    )
    reprocessing.preview_reprocessing(
        _get_bronze_table(spark, args).read(), table_names, args.table, *rules
    ).show()


@_register_command("denoise", "--silver", "--table", "--spikes")
def _denoise(spark: SparkSession, args: Namespace) -> None:
    """Store the clean positions without their GPS spikes."""
    silver.remove_spikes(_read_positions(spark, args), args.table, args.spikes)


@_register_command("quarantine-files", "--inputs", "--table", "--prefix")
def _quarantine_files(spark: SparkSession, args: Namespace) -> None:
    """Set aside the raw files that can't be loaded in full."""
    objects = Inputs(spark, args.inputs).table("bucket_objects")
    quarantine.quarantine_files(objects, args.table, args.prefix).groupBy(
        "status"
    ).count().show()


@_register_command("quarantine-reports", "--bronze", "--table", *CLEANING_OPTIONS)
def _quarantine_reports(spark: SparkSession, args: Namespace) -> None:
    """Set aside the vehicle reports that cleaning rejects."""
    snapshots = _get_bronze_table(spark, args).read()
    rejected = quarantine.quarantine_reports(
        snapshots, args.table, cleaning_rules_from_args(args)
    )
    rejected.groupBy("reason").count().show()


@_register_command("export", "--inputs", "--archive")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Write all raw snapshots to a compact archive and verify it."""
    export.export_snapshots(
        Inputs(spark, args.inputs).table("raw_snapshots"), args.archive
    )


@_register_command("code-history", "--inputs", "--table")
def _code_history(spark: SparkSession, args: Namespace) -> None:
    """Merge new registry editions into the history of route codes."""
    code_history.merge_editions(
        Inputs(spark, args.inputs).table("line_registry"), args.table
    )


@_register_command("ride-summaries", "--trips", "--table")
def _ride_summaries(spark: SparkSession, args: Namespace) -> None:
    """Store a histogram of ride times per trip, line and date."""
    summaries.store_ride_summaries(_read_trips(spark, args), args.table)


@_register_command("fleet-summaries", "--silver", "--table", "--time-zone")
def _fleet_summaries(spark: SparkSession, args: Namespace) -> None:
    """Store a sketch of the buses per line and date."""
    summaries.store_fleet_summaries(
        _read_positions(spark, args), args.table, args.time_zone
    )


@_register_command("train-ride-time", "--trips", "--table")
def _train_ride_time(spark: SparkSession, args: Namespace) -> None:
    """Train and store the model of a ride's duration."""
    ride_time.train(_read_trips(spark, args), args.table)


@_register_command(
    "train-remaining-time", "--silver", "--table", *ZONE_OPTIONS, *RIDE_OPTIONS
)
def _train_remaining_time(spark: SparkSession, args: Namespace) -> None:
    """Train and store the model of the minutes left until arrival."""
    zones = zones_from_args(spark, args)
    rules = ride_rules_from_args(args)
    examples = remaining_time.build_training_examples(
        _read_positions(spark, args), zones, rules
    )
    remaining_time.train(examples, zones, args.table, rules)


@_register_command(
    "predict-ride-time",
    "trip",
    "--line",
    "--direction",
    "--at",
    "--model",
    "--trips",
    *RIDE_OPTIONS,
)
def _predict_ride_time(spark: SparkSession, args: Namespace) -> None:
    """Predict how long a ride will take, given the rides that have just ended."""
    departed_at = timestamp_from_args(args)
    rules = ride_rules_from_args(args)
    schema = "trip string, line string, direction int, departed_at timestamp"
    departure = create_small_df(
        spark, [(args.trip, args.line, args.direction, departed_at)], schema
    )
    departure = departure.withColumn(
        "departed_local", to_local_time("departed_at", rules.time_zone)
    )
    hours = _epoch_hour_range(
        departed_at - ride_time.MAX_LOOKBACK - rules.reach, departed_at
    )
    recent_trips = Table.existing(spark, args.trips, gold.TRIPS).read_hours(hours)
    ride_time.predict(departure, recent_trips, args.model, rules).drop(
        "departed_at"
    ).show()


@_register_command(
    "arrivals", "--silver", "--model", "--at", "--output", *ZONE_OPTIONS, *RIDE_OPTIONS
)
def _arrivals(spark: SparkSession, args: Namespace) -> None:
    """List the buses that are on their way, and when each is expected to arrive."""
    now = timestamp_from_args(args)
    zones = zones_from_args(spark, args)
    rules = ride_rules_from_args(args)
    hours = _epoch_hour_range(now - rules.reach - HOUR, now)
    recent_positions = Table.existing(spark, args.silver, silver.POSITIONS).read_hours(
        hours
    )
    _write_or_show(
        remaining_time.predict_arrivals(
            recent_positions, now, zones, args.model, rules
        ),
        args,
    )


@_register_command(
    "follow",
    *("kind", "--snapshots", "--checkpoint", "--table", "--every", "--max-batch-bytes"),
    *ZONE_OPTIONS,
    *CLEANING_OPTIONS,
    *RIDE_OPTIONS,
)
def _follow(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table current from arriving snapshots."""
    open_stream = snapshot_stream if "/" in args.snapshots else bronze_stream
    snapshots = open_stream(spark, args.snapshots, args.max_batch_bytes)
    _get_live_table(spark, args).start(
        snapshots, args.checkpoint, args.every
    ).awaitTermination()


@_register_command(
    "report", "report", "--over", "--output", *ZONE_OPTIONS, *RIDE_OPTIONS
)
def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a report over a stored table."""
    zones = zones_from_args(spark, args) if args.report in reports.ZONE_REPORTS else ()
    _write_or_show(
        reports.run_report(
            spark, args.report, args.over, zones, ride_rules_from_args(args)
        ),
        args,
    )


@_register_command("query", "query", "--inputs", "--output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of input tables."""
    _write_or_show(named_queries()[args.query](spark, args.inputs), args)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _epoch_hour_range(start: datetime, end: datetime) -> range:
    return range(int(start.timestamp() // 3600), int(end.timestamp() // 3600) + 1)


def _get_bronze_table(spark: SparkSession, args: Namespace) -> Table:
    return Table.existing(spark, args.bronze, bronze.SNAPSHOTS)


def _read_positions(spark: SparkSession, args: Namespace) -> DataFrame:
    return Table.existing(spark, args.silver, silver.POSITIONS).read()


def _read_trips(spark: SparkSession, args: Namespace) -> DataFrame:
    return Table.existing(spark, args.trips, gold.TRIPS).read()


def _get_live_table(spark: SparkSession, args: Namespace) -> LiveTable:
    table_cls = LIVE_TABLES[args.kind]
    cleaning_rules = cleaning_rules_from_args(args)
    if issubclass(table_cls, LiveSightingTable):
        return table_cls(
            spark,
            args.table,
            zones_from_args(spark, args),
            cleaning_rules,
            ride_rules_from_args(args),
        )
    if issubclass(table_cls, LiveZoneTraffic):
        return table_cls(
            spark, args.table, read_zones(spark, args.zones), cleaning_rules
        )
    if issubclass(table_cls, LiveReportTable):
        return table_cls(spark, args.table, cleaning_rules)
    return table_cls(spark, args.table)
