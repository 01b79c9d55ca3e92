"""Data quality reports on the records that cleaning drops and the issues it masks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetime.config import CleaningRules
from ridetime.functions.documents import count_entries
from ridetime.functions.geo import haversine_m
from ridetime.functions.instants import (
    elapsed_micros,
    elapsed_seconds,
    to_micros,
    utc_date,
)
from ridetime.operators.cleaning import (
    drop_failed_polls,
    explode_reports,
    position_keys,
    rejection_reason,
    report_age_micros,
)
from ridetime.operators.quantiles import integer_quantiles
from ridetime.relations import null_safe_join
from ridetime.schemas import POSITION_KEY, TRACK_KEY


def raw_counts(snapshots: DataFrame) -> DataFrame:
    """Return a single row with the counts of ``snapshots`` and unfiltered ``raw_positions``."""
    responses = snapshots.select(
        F.posexplode_outer("lines.response.vs").alias("poll_no", "vs")
    )
    return responses.agg(
        F.count_if(F.coalesce("poll_no", F.lit(0)) == 0).alias("snapshots"),
        F.coalesce(F.sum(count_entries("vs")), F.lit(0)).alias("raw_positions"),
    )


def cleaning_yield(
    snapshots: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return :func:`raw_counts` plus the count of ``silver_positions`` left after cleaning."""
    silver_count = position_keys(snapshots, rules).agg(F.count("*"))
    return raw_counts(snapshots).select(
        "*", silver_count.scalar().alias("silver_positions")
    )


def rejected_reports(
    snapshots: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Return each rejected report with its first rejection ``reason`` and its source file."""
    return (
        explode_reports(snapshots)
        .withColumn("reason", rejection_reason(rules))
        .filter(F.col("reason").isNotNull())
        .select(
            "source_file", "run_at", *TRACK_KEY, "time_text", "lat", "lon", "reason"
        )
    )


def report_outcomes(
    snapshots: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Count reports per run date, line and outcome: kept, duplicate or a rejection reason.

    Two grouping sets are aggregated in one pass: by date, to count the reports, and by position,
    to find the run date of the record that deduplication keeps. Duplicates are the difference.
    """
    is_valid = F.col("reason").isNull()
    other_keys = ["direction", "vehicle", "position_at"]
    reports = (
        explode_reports(snapshots)
        .withColumn("reason", rejection_reason(rules))
        .select(
            "line",
            "reason",
            "run_at",
            utc_date("run_at").alias("date"),
            *[F.when(is_valid, F.col(name)).alias(name) for name in other_keys],
        )
    )
    by_date = ["line", "reason", "date"]
    by_position = ["line", "reason", *other_keys]
    groups = reports.groupingSets([by_date, by_position], *by_date, *other_keys).agg(
        F.when(F.grouping("date") == 0, F.count("*")).alias("reports"),
        utc_date(F.min("run_at")).alias("run_date"),
    )
    counts = groups.groupBy("run_date", "line", "reason").agg(
        F.sum("reports").alias("reports"), F.count("position_at").alias("kept")
    )
    outcomes = F.create_map(
        F.lit("kept"),
        F.col("kept"),
        F.coalesce("reason", F.lit("duplicate")),
        F.col("reports") - F.col("kept"),
    )
    line_day_window = Window.partitionBy("run_date", "line")
    return (
        counts.select(
            "run_date", "line", F.explode(outcomes).alias("outcome", "reports")
        )
        .filter(F.col("reports") > 0)
        .withColumn("share", F.col("reports") / F.sum("reports").over(line_day_window))
    )


def conflicting_reports(reports: DataFrame) -> DataFrame:
    """Find positions whose valid duplicates have conflicting coordinates.

    ``max_offset_m`` is the largest distance from the coordinates that deduplication keeps.
    """
    location = F.struct(
        F.min("run_at").alias("run_at"), "lat", "lon", F.count("*").alias("copies")
    )
    locations = reports.groupBy(*POSITION_KEY, "lat", "lon").agg(
        location.alias("place")
    )
    conflicts = (
        locations.groupBy("position_at", *TRACK_KEY)
        .agg(
            F.sum("place.copies").alias("copies"),
            F.count("*").alias("places"),
            F.min("place").alias("kept"),
        )
        .filter(F.col("places") > 1)
    )
    # Both sides of the join use the full `place` struct, so they share one scan and shuffle.
    return (
        null_safe_join(locations, conflicts, POSITION_KEY)
        .filter(F.col("place") != F.col("kept"))
        .groupBy(*POSITION_KEY, "copies", "places")
        .agg(
            F.max(haversine_m("kept.lat", "kept.lon", "lat", "lon")).alias(
                "max_offset_m"
            )
        )
    )


def frozen_units(
    snapshots: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Find GPS fixes that the feed kept repeating for longer than ``rules.max_age``."""
    return (
        _report_timestamps(snapshots)
        .groupBy("vehicle", "position_at")
        .agg(
            F.min("run_at").alias("first_run_at"),
            F.max("run_at").alias("last_run_at"),
            F.count_distinct("run_at").alias("runs"),
        )
        .filter(
            elapsed_micros("first_run_at", "last_run_at") > to_micros(rules.max_age)
        )
    )


def clock_offsets(
    snapshots: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Compute each vehicle's median clock offset and classify it against the cleaning limits."""
    fixes = (
        _report_timestamps(snapshots)
        .groupBy("vehicle", "position_at")
        .agg(elapsed_seconds(F.min("run_at"), "position_at").alias("offset_s"))
    )
    medians = integer_quantiles(
        fixes, ["vehicle"], "offset_s", {"median_offset_s": 50}, "fixes"
    )
    clock_status = (
        F.when(F.col("median_offset_s") > rules.max_lead.total_seconds(), "ahead")
        .when(F.col("median_offset_s") < -rules.max_age.total_seconds(), "behind")
        .otherwise("ok")
    )
    return medians.withColumn("clock", clock_status)


def report_ages(
    snapshots: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Summarise report age at collection time, per line.

    Ages are continuous, so the percentiles are approximated with a mergeable sketch whose rank
    error is at most 1/10,000. The counts are exact.
    """
    pcts = (50, 90, 99)
    age_percentiles = F.percentile_approx("age", [pct / 100 for pct in pcts], 10_000)
    return (
        drop_failed_polls(explode_reports(snapshots))
        .select("line", report_age_micros().alias("age"))
        .filter(F.col("age").isNotNull())
        .groupBy("line")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(F.col("age") > to_micros(rules.max_age)).alias("stale"),
            *[
                (age_percentiles[i] / 1e6).alias(f"p{pct}_age_s")
                for i, pct in enumerate(pcts)
            ],
        )
    )


def _report_timestamps(snapshots: DataFrame) -> DataFrame:
    reports = drop_failed_polls(explode_reports(snapshots))
    return reports.select("vehicle", "position_at", "run_at").dropna()
