"""Build and backfill the silver table of clean positions."""

import logging
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ridetime import schemas
from ridetime.config import CleaningRules, MotionRules
from ridetime.functions.instants import utc_date
from ridetime.operators.cleaning import (
    POSITION_COLUMNS,
    clean_positions,
    deduplicate,
    explode_reports,
    filter_valid_reports,
)
from ridetime.operators.copies import PARTITION_KEY, repartition_by_quarter_hour
from ridetime.operators.tracks import find_spikes
from ridetime.relations import broadcast_if_small, null_safe_join
from ridetime.sources.tables import TableSpec, Table, date_partitions_in_range

log = logging.getLogger(__name__)

POSITIONS = TableSpec(
    "Valid vehicle positions, one row per track and time.",
    schemas.POSITION_SCHEMA,
    timed_by="position_at",
    block_hours=6,
)
DENOISED = replace(POSITIONS, comment="Clean positions without GPS spikes.")
SPIKES = TableSpec(
    "Positions too far from both their neighbours to be true.",
    "line string, direction int, vehicle string, position_at timestamp, lat double, lon double, "
    "speed_in_kmh double, speed_out_kmh double",
    timed_by="position_at",
)


@dataclass(frozen=True)
class SilverReport:
    """Row counts for a rebuild: input vehicle reports and output positions."""

    raw_positions: int
    silver_positions: int


def rebuild(
    snapshots: DataFrame, table: str, rules: CleaningRules = CleaningRules()
) -> SilverReport:
    """Recreate ``table``, including its definition, from the clean positions in ``snapshots``."""
    reports = explode_reports(snapshots).selectExpr(*POSITION_COLUMNS, "error")
    observation = Observation()
    valid_reports = filter_valid_reports(
        reports.observe(observation, F.count("*").alias("reports")), rules
    ).drop("error")
    positions = deduplicate(
        repartition_by_quarter_hour(valid_reports), within=[PARTITION_KEY]
    )
    position_count = Table.redefine(snapshots.sparkSession, table, POSITIONS).replace(
        positions, grouped=True
    )
    # Spark prunes empty stages from the plan, along with their observed metrics.
    report = SilverReport(
        observation.get["reports"] if position_count else reports.count(),
        position_count,
    )
    log.info("Rebuilt %s: %s", table, report)
    return report


def backfill(
    snapshots: DataFrame,
    table: str,
    first: date,
    last: date,
    rules: CleaningRules = CleaningRules(),
) -> int:
    """Reprocess the UTC dates ``first`` to ``last`` and return the number of positions written.

    Rows are recomputed from the snapshots, so those rejected by earlier rules can be restored. Runs
    just outside the range are also read, since they may report positions inside it. Other date
    partitions are unchanged.
    """
    partitions = date_partitions_in_range(first, last)
    silver_table = Table.open(snapshots.sparkSession, table, POSITIONS)
    position_count = silver_table.replace(
        positions_between(snapshots, first, last, rules), partitions
    )
    log.info(
        "Replaced %s to %s of %s by %d positions.", first, last, table, position_count
    )
    return position_count


def positions_between(
    snapshots: DataFrame, first: date, last: date, rules: CleaningRules
) -> DataFrame:
    """Return the clean positions for the UTC dates ``first`` to ``last``."""
    candidate_snapshots = snapshots.filter(
        utc_date("run_at").isin(run_dates(first, last, rules))
    )
    return clean_positions(candidate_snapshots, rules).filter(
        utc_date("position_at").between(first, last)
    )


def run_dates(first: date, last: date, rules: CleaningRules) -> list[str]:
    """Return the UTC dates of runs that may contain valid positions from ``first`` to ``last``."""
    return date_partitions_in_range(first, last, rules.max_lead, rules.max_age)


def remove_spikes(
    positions: DataFrame,
    table: str,
    spikes_table: str,
    rules: MotionRules = MotionRules(),
) -> DataFrame:
    """Write GPS spikes to ``spikes_table`` and the rest to ``table``; return the stored spikes.

    Detection uses only the track key, timestamp and coordinates, to avoid windowing over full rows.
    """
    spark = positions.sparkSession
    spikes = Table.open(spark, spikes_table, SPIKES)
    spikes.replace(find_spikes(positions, rules))
    spike_keys = broadcast_if_small(spikes.read().select(*schemas.POSITION_KEY))
    denoised = null_safe_join(positions, spike_keys, schemas.POSITION_KEY, "left_anti")
    Table.open(spark, table, DENOISED).replace(denoised)
    return spikes.read()
