"""Dry-run reprocessing to show which rows new rules would add, remove or change in each table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.config import CleaningRules, RideRules, Zone
from ridetime.jobs.gold import STATS, TRIPS
from ridetime.jobs.silver import POSITIONS
from ridetime.operators.cleaning import POINT_COLUMNS, valid_reports
from ridetime.operators.copies import (
    IS_STORED,
    union_with_stored,
    repartition_by_quarter_hour,
    deduplicate_partitioned,
)
from ridetime.operators.geofence import zone_of
from ridetime.operators.ride_stats import ride_time_stats
from ridetime.operators.trips import find_trips
from ridetime.relations import create_small_df
from ridetime.schemas import BUCKET_KEY, POSITION_KEY, TRACK_KEY
from ridetime.sources.scratch import working_copies
from ridetime.sources.tables import TableSpec, Table

# Maps each layer to its table spec and key columns.
LAYERS = {
    "silver": (POSITIONS, POSITION_KEY),
    "trips": (TRIPS, (*TRACK_KEY, "departed_at")),
    "stats": (STATS, BUCKET_KEY),
}

_CHANGE_TYPES = ("added", "removed", "changed")


def preview_reprocessing(
    snapshots: DataFrame,
    layer_tables: Mapping[str, str],
    diff_prefix: str,
    zones: Sequence[Zone],
    cleaning_rules: CleaningRules = CleaningRules(),
    ride_rules: RideRules = RideRules(),
) -> DataFrame:
    """Count the keys in each layer that would be added, removed, changed or left unchanged.

    ``layer_tables`` maps each of ``LAYERS`` to its table name; these tables are not modified. Rows
    that differ are written to ``<diff_prefix>_<layer>`` with their ``old`` and ``new`` values.
    """
    spark, summary_rows = snapshots.sparkSession, []
    old_dfs = {
        name: Table.existing(spark, layer_tables[name], LAYERS[name][0]).read()
        for name in LAYERS
    }
    row_counts = {layer: df.count() for layer, df in old_dfs.items()}
    pairs = _pair_old_and_new_positions(
        old_dfs["silver"],
        valid_reports(snapshots, cleaning_rules),
        row_counts["silver"],
    )
    with working_copies(spark, "reprocessed") as materialize:
        positions = materialize(_filter_changed_or_in_zone(pairs, zones))
        trips = materialize(
            find_trips(positions.select(*POINT_COLUMNS), zones, ride_rules)
        )
        diffs = {
            "silver": _classify_changes(positions),
            "trips": diff_rows(old_dfs["trips"], trips, LAYERS["trips"][1]),
            "stats": diff_rows(old_dfs["stats"], ride_time_stats(trips), BUCKET_KEY),
        }
        for layer, (spec, _) in LAYERS.items():
            diff_table = Table.redefine(
                spark, f"{diff_prefix}_{layer}", build_diff_layout(spec)
            )
            diff_table.replace(diffs[layer])
            change_counts = dict(diff_table.read().groupBy("change").count().collect())
            added, removed, changed = (
                change_counts.get(change_type, 0) for change_type in _CHANGE_TYPES
            )
            summary_rows.append(
                (layer, added, removed, changed, row_counts[layer] - removed - changed)
            )
    schema = (
        "layer string, added bigint, removed bigint, changed bigint, unchanged bigint"
    )
    return create_small_df(spark, summary_rows, schema)


def build_diff_layout(spec: TableSpec) -> TableSpec:
    return TableSpec(
        "Rows that reprocessing would add, remove or change.",
        f"change string, old struct<{spec.columns}>, new struct<{spec.columns}>",
        split_by="change",
    )


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return ``(old, new, change)`` for each key whose rows differ, using null-safe equality."""
    row = F.struct(*old_df.columns)
    join_key = F.struct(*key_columns).alias("key")
    before = old_df.select(join_key, row.alias("old"))
    after = new_df.select(join_key, row.alias("new"))
    return _classify_changes(before.join(after, "key", "full"))


def _classify_changes(pairs: DataFrame) -> DataFrame:
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return pairs.filter("NOT old <=> new").select(
        "old", "new", change_type.alias("change")
    )


def _pair_old_and_new_positions(
    stored_positions: DataFrame, reports: DataFrame, stored_count: int
) -> DataFrame:
    """Pair each position's stored row (``old``) with its first valid report (``new``)."""
    row = F.struct(*stored_positions.columns)
    is_stored = F.col(IS_STORED)
    repartitioned = repartition_by_quarter_hour(
        union_with_stored(reports, stored_positions), 2 * stored_count
    )
    positions = deduplicate_partitioned(
        repartitioned, old=F.first(F.when(is_stored, row), ignorenulls=True)
    )
    return positions.select("old", F.when(~is_stored, row).alias("new"))


def _filter_changed_or_in_zone(pairs: DataFrame, zones: Sequence[Zone]) -> DataFrame:
    """Keep positions that changed or whose new point is in a zone, which filters out most rows.

    ``old`` and ``new`` are set to null for unchanged positions, as later steps need only the point.
    """
    is_changed = F.expr("NOT old <=> new")
    points = pairs.select("old", "new", *(f"new.{name}" for name in POINT_COLUMNS))
    filtered_points = points.filter(is_changed | zone_of(zones).isNotNull())
    return filtered_points.withColumns(
        {side: F.when(is_changed, F.col(side)) for side in ("old", "new")}
    )
