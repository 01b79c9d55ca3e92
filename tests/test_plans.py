"""Tests for physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.operators import geofence, tracks, trips, visits
from ridetime.plans.catalog import named_queries
from ridetime.relations import broadcast_if_small
from ridetime.sources.scratch import lookup_table
from tests.builders import PLACES, ZONES

# Queries over raw snapshots that run as a single plan, with no intermediate materialization.
SINGLE_PLAN_QUERIES = """
    bad_days collection_coverage collection_gaps conflicting_reports estimate_backtest
    fleet_activity frozen_gps_units interpolated_trips line_ride_ranking lost_rides many_zone_labels
    outdated_code_polls poll_error_report polling_interval_sensitivity position_quality_report
    recent_ride_lookup report_age_quantiles ride_progress_profile ride_stats_confidence
    ride_stats_dashboard ride_time_stats ride_time_trend route_outages run_duration_report
    run_health slowest_rides smooth_gps_tracks snapshot_polls speed_grid trip_evidence trip_summary
    unfinished_ride_bias unfinished_rides valid_reports vehicle_assignments vehicle_clock_offsets
    vehicle_minute_positions visit_sightings weekly_ride_shifts zone_dwell_stats
    zone_pair_ride_stats zone_radius_sensitivity zone_sightings
""".split()


@pytest.fixture(scope="module")
def planner(spark) -> SparkSession:
    """Return a session with AQE and auto-broadcast disabled, for static, large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture
def plan(planner, data_root, capsys):
    def explain(query: str | DataFrame) -> str:
        if isinstance(query, str):
            query = named_queries()[query](planner, str(data_root / "sf0.001"))
        query.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_query_scans_snapshots_once_without_cross_joins_or_global_windows(plan, name):
    plan_text = plan(name)
    assert len(re.findall(r"FileScan.*raw_snapshots", plan_text)) == 1
    assert not re.search(r"FileScan.*sign_main", plan_text)
    assert not re.search(r"CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_text)
    assert not re.search(
        r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan_text
    )


@pytest.fixture
def executed(planner, data_root):
    """Provide a function that runs a query and returns the physical plan of each SQL execution."""
    status_store = planner._jsparkSession.sharedState().statusStore()

    def list_executions() -> list:
        planner.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().takeRight(100)
        return [executions.apply(i) for i in range(executions.size())]

    def run_query(name: str) -> str:
        previous_ids = {execution.executionId() for execution in list_executions()}
        named_queries()[name](planner, str(data_root / "sf0.001")).collect()
        new_executions = (
            execution
            for execution in list_executions()
            if execution.executionId() not in previous_ids
        )
        return "\n".join(
            execution.physicalPlanDescription() for execution in new_executions
        )

    return run_query


@pytest.mark.parametrize(
    ("name", "table", "scans", "shuffles"),
    [
        ("silver_positions", "raw_snapshots", 1, 1),
        ("zone_visits", "raw_snapshots", 1, 6),
        ("visit_pair_outcomes", "raw_snapshots", 1, 7),
        ("ride_time_lookup", "raw_snapshots", 1, 4),
        ("gps_spike_removal", "raw_snapshots", 1, 4),
        ("departure_headways", "raw_snapshots", 2, 13),
        ("watch_list_audit", "raw_snapshots", 2, 3),
        ("ride_time_model", "raw_snapshots", 1, 16),
        ("collect_snapshots", "poll_results", 1, 22),
    ],
)
def test_multi_step_job_has_expected_scan_and_shuffle_counts(
    executed, name, table, scans, shuffles
):
    plan_text = executed(name)
    patterns = rf"Location: .*{table}", r"\(\d+\) Exchange"
    assert [len(re.findall(pattern, plan_text)) for pattern in patterns] == [
        scans,
        shuffles,
    ]
    assert not re.search(r"CartesianProduct|NestedLoopJoin|BatchEvalPython", plan_text)


def test_ride_time_stats_uses_three_shuffles_and_map_side_deduplication(plan):
    plan_text = plan("ride_time_stats")
    *later_stages, first_stage = plan_text.split("Exchange ")
    assert len(later_stages) == 3
    assert re.search(r"WindowGroupLimit.*Partial", first_stage)
    assert not re.search(r"Python|Arrow", plan_text)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("ride_time_stats", ["sign_main", "requested_at", "source_file", "hr:"]),
        ("poll_error_report", ["response", "line:"]),
        ("route_outages", ["response", "sign_main"]),
        ("run_duration_report", ["response", "error"]),
        ("run_health", ["line:", "ta:", "py:"]),
        ("collection_coverage", ["ta:", "py:"]),
        ("collection_gaps", ["lines"]),
    ],
)
def test_unused_nested_fields_are_pruned(plan, name, unread):
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan(name))
    assert [field for field in unread if field in read_schema] == []


@pytest.mark.parametrize("measured", [broadcast_if_small, lookup_table])
def test_join_side_is_broadcast_only_below_size_threshold(planner, plan, measured):
    large_df = planner.range(10_000)
    small_df = planner.range(100)
    assert "BroadcastExchange" in plan(large_df.join(measured(small_df), "id"))
    assert "BroadcastExchange" not in plan(large_df.join(measured(small_df, 100), "id"))


@pytest.mark.parametrize(
    "operator",
    [
        lambda positions: trips.find_trips(positions, ZONES),
        lambda positions: trips.trip_evidence(positions, ZONES),
        lambda positions: visits.with_previous_sighting(
            geofence.sightings(positions, ZONES)
        ),
        lambda positions: visits.collapse_visits(geofence.sightings(positions, ZONES)),
        tracks.find_spikes,
    ],
    ids=["trips", "evidence", "sightings", "visits", "spikes"],
)
def test_skewed_track_is_distributed_across_partitions(planner, operator):
    row_id = F.col("id")
    coords = F.when(row_id % 2 == 0, F.lit(list(PLACES["H"]))).otherwise(
        F.lit(list(PLACES["P"]))
    )
    positions = planner.range(20_000).select(
        F.lit("L1-10").alias("line"),
        F.lit(1).alias("direction"),
        F.lit("bus").alias("vehicle"),
        F.timestamp_seconds(row_id * 10 + F.floor(row_id / 10) * 300).alias(
            "position_at"
        ),
        coords[0].alias("lat"),
        coords[1].alias("lon"),
    )
    partition_sizes = operator(positions).groupBy(F.spark_partition_id()).count()
    max_rows, total_rows = partition_sizes.agg(F.max("count"), F.sum("count")).first()
    assert max_rows < total_rows / 3
