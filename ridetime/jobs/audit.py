"""Reconcile each stored table with its upstream table under the current zones and rules.

Full rebuilds guarantee consistency. Incremental runs and backfills don't, and a rule may have
changed since a partition was written. The audit finds the dates that need a backfill.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.config import CleaningRules, RideRules, Zone
from ridetime.functions.fingerprints import fingerprint
from ridetime.functions.instants import utc_date
from ridetime.jobs import bronze, gold, silver
from ridetime.jobs.daily import Storage
from ridetime.operators.ride_stats import ride_time_stats
from ridetime.sources.tables import Table, date_partitions_in_range


def audit_tables(
    spark: SparkSession,
    storage: Storage,
    start_date: date,
    end_date: date,
    zones: Sequence[Zone],
    cleaning_rules: CleaningRules = CleaningRules(),
    ride_rules: RideRules = RideRules(),
) -> DataFrame:
    """Return ``stored_rows``, ``expected_rows`` and an ``agree`` flag per table and partition.

    Covers positions and trips from ``start_date`` to ``end_date`` (UTC, inclusive), and all
    statistics. No tables are modified.
    """
    snapshots = Table.existing(spark, storage.bronze, bronze.SNAPSHOTS)
    positions = Table.existing(spark, storage.silver, silver.POSITIONS)
    trips = Table.existing(spark, storage.trips, gold.TRIPS)
    stats = Table.existing(spark, storage.stats, gold.STATS)

    dates = date_partitions_in_range(start_date, end_date)
    run_dates = silver.run_dates(start_date, end_date, cleaning_rules)
    expected_positions = silver.positions_between(
        snapshots.read(run_dates), start_date, end_date, cleaning_rules
    )
    results = [
        _compare_partitions(positions, expected_positions, dates),
        _compare_partitions(
            trips,
            gold.trips_between(positions, start_date, end_date, zones, ride_rules),
            dates,
        ),
        _compare_partitions(stats, ride_time_stats(trips.read())),
    ]
    return reduce(DataFrame.unionByName, results)


def _compare_partitions(
    table: Table, expected: DataFrame, partitions: list[str] | None = None
) -> DataFrame:
    layout = table.layout
    partition = (
        utc_date(layout.timed_by) if layout.timed_by else F.col(layout.partition)
    )
    row_hash = fingerprint(layout.columns)
    hashed_dfs = (
        df.select(partition.cast("string").alias("partition"), row_hash.alias(name))
        for name, df in {"stored": table.read(partitions), "expected": expected}.items()
    )
    return (
        DataFrame.unionByName(*hashed_dfs, allowMissingColumns=True)
        .groupBy(F.lit(table.name).alias("table"), "partition")
        .agg(
            F.count("stored").alias("stored_rows"),
            F.count("expected").alias("expected_rows"),
            F.expr(
                "count(stored) = count(expected) AND sum(stored) = sum(expected) AS agree"
            ),
        )
    )
