"""Flatten, validate and deduplicate nested snapshots into one row per vehicle position.

A *snapshot* is one collector run, a *poll* is one request in that run, and a *report* is one
vehicle entry in the response. The feed repeats a vehicle's last report until there is a new one, so
many reports are duplicates of one *position*.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetime.config import CleaningRules
from ridetime.functions.instants import elapsed_micros, to_micros, parse_iso_timestamp
from ridetime.relations import evaluated_once, first_per_group
from ridetime.schemas import POSITION_KEY, TRACK_KEY

POSITION_COLUMNS = (
    "line",
    "direction",
    "line_code",
    "vehicle",
    "accessible",
    "position_at",
    "lat",
    "lon",
    "run_at",
    "source_file",
)
POINT_COLUMNS = (*POSITION_KEY, "lat", "lon")

# Deduplication keeps the first report of each position in this sort order.
DEDUP_ORDER = ("run_at", "lat", "lon", "line_code", "accessible", "source_file")


def parse_run_timestamps(raw: DataFrame) -> DataFrame:
    """Parse ``run_at`` as a timestamp; unparseable values become null."""
    return raw.withColumn("run_at", parse_iso_timestamp("run_at"))


def explode_polls(snapshots: DataFrame, *fields: str) -> DataFrame:
    """Return one row per poll, with the snapshot columns and the poll's ``fields`` (default: all).

    Selecting fields, such as ``"line"`` or ``"response.vs"``, avoids reading the others:
    Spark can't prune a nested column after it has been exploded whole.
    """
    field_exprs = [
        F.expr(f"lines.{field} AS {field.split('.')[-1]}") for field in fields
    ]
    polls = F.arrays_zip(*field_exprs) if field_exprs else F.col("lines")
    return snapshots.select("*", F.inline(polls)).drop("lines")


def explode_reports(snapshots: DataFrame) -> DataFrame:
    """Return one unvalidated row per report, with readable names; ``time_text`` is the raw time."""
    polls = explode_polls(
        snapshots, "line", "direction", "code", "error", "response.vs"
    )
    column_mapping = {
        "code": "line_code",
        "p": "vehicle",
        "a": "accessible",
        "ta": "time_text",
        "py": "lat",
        "px": "lon",
    }
    reports = (
        polls.select("*", F.inline("vs")).drop("vs").withColumnsRenamed(column_mapping)
    )
    return reports.withColumn(
        "position_at", evaluated_once(parse_iso_timestamp("time_text"))
    )


def drop_failed_polls(df: DataFrame) -> DataFrame:
    """Keep polls or reports whose ``error`` is null; an empty string counts as an error."""
    return df.filter("error IS NULL")


def within_box(rules: CleaningRules) -> Column:
    """Check that a report is in the service area's bounding box. Null and NaN coordinates fail."""
    (south, north), (west, east) = rules.lat_range, rules.lon_range
    return F.expr(
        f"lat >= {south}D AND lat <= {north}D AND lon >= {west}D AND lon <= {east}D"
    )


def report_age_micros() -> Column:
    """Return a report's age at the start of its run, or null if either timestamp is null."""
    return elapsed_micros("position_at", "run_at")


def is_fresh(rules: CleaningRules) -> Column:
    """Check that a report's timestamp is present and within tolerance of its run time."""
    return report_age_micros().between(
        -to_micros(rules.max_lead), to_micros(rules.max_age)
    )


def rejection_reason(rules: CleaningRules) -> Column:
    """Return the first validation rule that a report fails, or null if it is valid."""
    return (
        F.when(F.col("error").isNotNull(), "failed_poll")
        .when(~within_box(rules).eqNullSafe(True), "outside_box")
        .when(F.col("position_at").isNull(), "no_time")
        .when(F.col("run_at").isNull(), "no_run_time")
        .when(report_age_micros() < -to_micros(rules.max_lead), "future")
        .when(report_age_micros() > to_micros(rules.max_age), "stale")
    )


def valid_reports(
    snapshots: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return valid reports, including duplicates. Needs no shuffle and supports streaming."""
    return filter_valid_reports(explode_reports(snapshots), rules).selectExpr(
        *POSITION_COLUMNS
    )


def filter_valid_reports(
    reports: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Filter :func:`explode_reports` output to rows that pass every rule, keeping all columns."""
    return drop_failed_polls(reports).filter(within_box(rules)).filter(is_fresh(rules))


def deduplicate(reports: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep one report per position within each group defined by the ``within`` columns."""
    order_by = [name for name in DEDUP_ORDER if name in reports.columns]
    # The timestamp goes first: it varies most, and Spark's sort compares a prefix of the first key.
    return first_per_group(reports, ["position_at", *TRACK_KEY, *within], order_by)


def clean_positions(
    snapshots: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return the earliest valid report of each position.

    Validation runs first, so a report rejected as future-dated in one run can pass in the next.
    """
    return deduplicate(valid_reports(snapshots, rules))


def track_points(
    snapshots: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return the keys and coordinates of :func:`clean_positions`, pruning before the shuffle."""
    reports = valid_reports(snapshots, rules).selectExpr(*POINT_COLUMNS, "run_at")
    return deduplicate(reports).drop("run_at")


def position_keys(
    snapshots: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return the keys of :func:`clean_positions`. Keys need no tie-break, so nothing is sorted."""
    return valid_reports(snapshots, rules).selectExpr(*POSITION_KEY).distinct()


def drop_missing_vehicle_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null vehicle id, which would merge many buses into one track."""
    return df.filter("vehicle IS NOT NULL")


def deduplicate_by_vehicle_time(df: DataFrame) -> DataFrame:
    """Keep the row with the smallest line and direction per non-null vehicle id and timestamp."""
    return first_per_group(
        drop_missing_vehicle_ids(df), ["position_at", "vehicle"], ["line", "direction"]
    )
