"""Data collection health metrics: failed polls, missed minutes and late-arriving files."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetime.config import LOCAL_TIME_ZONE
from ridetime.functions.documents import count_entries, count_reports, is_failure
from ridetime.functions.instants import (
    DAY,
    MINUTE,
    elapsed_micros,
    elapsed_seconds,
    floor_div,
    floor_to,
    to_micros,
    next_local_hour,
    parse_iso_timestamps,
    period_number,
    add_interval,
    utc_date,
)
from ridetime.operators.cleaning import explode_polls
from ridetime.operators.quantiles import integer_quantiles
from ridetime.operators.sequences import (
    sessionize_events,
    with_lag_lead,
    with_running_aggregates,
)
from ridetime.relations import evaluated_once, null_safe_join

_MINUTES_PER_DAY = DAY // MINUTE


def health_columns() -> list[Column]:
    """Return ``polls``, ``vehicles``, ``failed`` and ``all_failed`` for a nested snapshot."""
    poll_count = count_entries("lines.error")
    failed_count = count_entries(F.filter("lines.error", is_failure))
    return [
        poll_count.alias("polls"),
        count_reports().alias("vehicles"),
        failed_count.alias("failed"),
        ((poll_count > 0) & (failed_count == poll_count)).alias("all_failed"),
    ]


def run_health(snapshots: DataFrame) -> DataFrame:
    """Return one row of health metrics per snapshot."""
    return snapshots.select("source_file", "collector", "run_at", *health_columns())


def snapshots_with_run_time(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots whose ``run_at`` was parsed successfully."""
    return snapshots.filter(F.col("run_at").isNotNull())


def run_durations(
    snapshots: DataFrame, budget: timedelta = timedelta(seconds=40)
) -> DataFrame:
    """Compute run duration percentiles in milliseconds per collector and UTC date.

    Duration is measured from the start of a run to its last request. Routes are polled
    sequentially, and a run that overruns its minute is lost entirely. ``over_budget`` counts the
    runs that came close, i.e. whose last request was sent after ``budget``.
    """
    last_request = F.array_max(parse_iso_timestamps("lines.requested_at"))
    duration_micros = F.col("took")
    runs = (
        snapshots.withColumn(
            "took", evaluated_once(elapsed_micros("run_at", last_request))
        )
        .filter(duration_micros.isNotNull())
        .select(
            "collector",
            utc_date("run_at").alias("run_date"),
            floor_div(duration_micros, 1000).alias("ms"),
            (duration_micros > to_micros(budget)).alias("over_budget"),
        )
    )
    pcts = {"p50_ms": 50, "p99_ms": 99, "max_ms": 100}
    return integer_quantiles(
        runs, ["collector", "run_date"], "ms", pcts, "runs", ["over_budget"]
    )


def poll_errors(snapshots: DataFrame) -> DataFrame:
    """Count failed polls by feed, UTC date and error type, with their share of the day's polls."""
    day_keys = ["source", "run_date"]
    polls = explode_polls(snapshots, "error").withColumn("run_date", utc_date("run_at"))
    error_type = F.when(is_failure(F.col("error")), F.substring_index("error", ":", 1))
    counts = polls.groupBy(
        *day_keys, "collector", error_type.alias("error_type")
    ).count()
    failures = counts.groupBy(*day_keys, "error_type").agg(
        F.sum("count").alias("failed"), F.count("error_type").alias("collectors")
    )
    totals = counts.groupBy(*day_keys).agg(F.sum("count").alias("polls"))
    report = null_safe_join(failures.filter(F.col("collectors") > 0), totals, day_keys)
    return report.withColumn("failed_share", F.col("failed") / F.col("polls"))


def route_outages(snapshots: DataFrame, min_runs: int = 3) -> DataFrame:
    """Find ``min_runs`` or more consecutive runs where a collector failed every poll of a route."""
    route_keys = ["collector", "line", "direction"]
    states = (
        explode_polls(snapshots_with_run_time(snapshots), "line", "direction", "error")
        .groupBy(*route_keys, "run_at")
        .agg(F.bool_and(is_failure(F.col("error"))).alias("down"))
    )
    sessions = sessionize_events(states, route_keys, "run_at", "runs", ["down"])
    lead_cols = {"recovered_at": "started_at"}
    return (
        with_lag_lead(sessions, route_keys, "started_at", following=lead_cols, span=DAY)
        .filter(F.col("down") & (F.col("runs") >= min_runs))
        .withColumnRenamed("ended_at", "last_failed_at")
        .select(*route_keys, "started_at", "last_failed_at", "runs", "recovered_at")
    )


def collection_gaps(snapshots: DataFrame) -> DataFrame:
    """Find the ranges of minutes with no run between each collector's first and last run."""
    run_minutes = snapshots_with_run_time(snapshots).select(
        "collector", floor_to("run_at", MINUTE).alias("gap_end")
    )
    lagged = with_lag_lead(
        run_minutes.distinct(),
        ["collector"],
        "gap_end",
        {"last_covered": "gap_end"},
        span=DAY,
    )
    gap_start = add_interval("last_covered", MINUTE)
    missed_minutes = period_number("gap_end", MINUTE) - period_number(gap_start, MINUTE)
    return lagged.select(
        "collector",
        gap_start.alias("gap_start"),
        "gap_end",
        missed_minutes.alias("missed_minutes"),
    ).filter(F.col("missed_minutes") > 0)


def collection_coverage(snapshots: DataFrame) -> DataFrame:
    """Count expected, covered and usable minutes per collector and UTC date.

    A minute is covered if it has a run, and usable if at least one poll got a successful response.
    """
    succeeded = F.zip_with(
        "lines.error", "lines.response", lambda e, r: e.isNull() & r.isNotNull()
    )
    daily_counts = (
        snapshots_with_run_time(
            snapshots.withColumn("answered", F.array_contains(succeeded, True))
        )
        .groupBy("collector", period_number("run_at", MINUTE).alias("minute"))
        .agg(F.bool_or("answered").alias("usable"))
        .groupBy(
            "collector",
            floor_div(F.col("minute"), _MINUTES_PER_DAY).alias("active_day"),
        )
        .agg(
            F.count("*").alias("covered"),
            F.count_if("usable").alias("usable"),
            F.min("minute").alias("first"),
            F.max("minute").alias("last"),
        )
    )
    return _fill_inactive_days(daily_counts).withColumn(
        "coverage", F.col("covered_minutes") / F.col("expected_minutes")
    )


def late_files(
    snapshots: DataFrame, refresh_hour: int = 5, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Report the maximum delay and out-of-order and late file counts per collector and run date.

    A file is late if it landed after the start of the first daily refresh following its run.
    """
    run_keys = ["collector", "run_at"]
    files = snapshots_with_run_time(snapshots).select(*run_keys, "landed_at")
    runs = files.groupBy(*run_keys).agg(F.min("landed_at").alias("first_landed"))
    later_run_arrivals = with_running_aggregates(
        runs,
        ["collector"],
        "run_at",
        {"overtaken_at": (F.min, "first_landed")},
        inclusive=False,
        backwards=True,
    )
    refresh_at = next_local_hour("run_at", refresh_hour, time_zone)
    return (
        files.join(later_run_arrivals, run_keys)
        .groupBy("collector", utc_date("run_at").alias("run_date"))
        .agg(
            F.count("*").alias("snapshots"),
            F.max(elapsed_seconds("run_at", "landed_at")).alias("max_delay_s"),
            F.count_if(F.col("landed_at") > F.col("overtaken_at")).alias(
                "out_of_order"
            ),
            F.count_if(F.col("landed_at") > refresh_at).alias("missed_refresh"),
        )
    )


def _fill_inactive_days(daily_counts: DataFrame) -> DataFrame:
    """Add zero-coverage rows between each collector's active days and compute expected minutes."""
    window = Window.partitionBy("collector").orderBy("active_day")
    active_day = F.col("active_day")
    day = F.col("day")
    with_neighbours = daily_counts.withColumns(
        {
            "prev_day": F.lag(active_day).over(window),
            "next_day": F.lead(active_day).over(window),
        }
    )
    midnight = day * _MINUTES_PER_DAY
    next_midnight = midnight + _MINUTES_PER_DAY
    start = F.when(F.col("prev_day").isNull(), F.greatest("first", midnight)).otherwise(
        midnight
    )
    end = F.when(F.col("next_day").isNull(), F.col("last") + 1).otherwise(next_midnight)
    day_range = F.sequence(active_day, F.coalesce(F.col("next_day") - 1, active_day))
    return with_neighbours.withColumn("day", F.explode(day_range)).select(
        "collector",
        F.date_from_unix_date(day.cast("int")).alias("run_date"),
        (end - start).cast("int").alias("expected_minutes"),
        *[
            F.when(day == active_day, F.col(name))
            .otherwise(0)
            .cast("int")
            .alias(f"{name}_minutes")
            for name in ("covered", "usable")
        ],
    )
