"""Tests for streaming table state after each batch: late data, duplicates and failure recovery."""

import random
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from ridetime.operators.cleaning import clean_positions, parse_run_timestamps
from ridetime.operators.geofence import sightings
from ridetime.operators.ride_stats import ride_time_stats
from ridetime.operators.trips import find_trips
from ridetime.operators.visits import collapse_visits
from ridetime.plans.inputs import Inputs
from ridetime.sources.paths import HadoopPath
from ridetime.sources.tables import Table
from ridetime.streaming.health import LiveCollectorAlerts, LiveFeedHealth
from ridetime.streaming.live import (
    LiveTable,
    SettingsChangedError,
    snapshot_stream,
    stage_history,
)
from ridetime.streaming.positions import (
    AppendedPositions,
    LatestPositions,
    MergedPositions,
)
from ridetime.streaming.trips import LiveRideTimes, LiveTrips, LiveTripStats
from ridetime.streaming.zones import LiveVisits, LiveZoneTraffic
from tests import awkward
from tests.builders import (
    NOON,
    PLACES,
    ZONES,
    at,
    document,
    make_input_table,
    poll,
    raw_snapshots,
    read_tree,
    collect_sorted_rows,
    report,
    make_position_snapshot,
    snapshots,
)
from tests.compare import assert_same_rows
from tests.faults import InjectedFailure, fail_on_call

MIDNIGHT_OFFSET_SECONDS = 12 * 3600


@pytest.fixture
def name(database) -> str:
    return f"{database}.live"


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that writes snapshots, resumes from the checkpoint and returns the table."""
    input_dir = str(tmp_path / "inbox")
    checkpoint_dir = str(tmp_path / "checkpoint")

    def run_stream(live_table: LiveTable, *documents: dict):
        if documents:
            raw_snapshots(spark, *documents).coalesce(1).write.mode("append").parquet(
                input_dir
            )
        live_table.start(
            snapshot_stream(spark, input_dir), checkpoint_dir
        ).awaitTermination()
        return live_table.read()

    return run_stream


def _make_earlier_duplicate(offset_seconds: float, place: str) -> dict:
    """Build a duplicate position that takes precedence over one from ``make_position_snapshot``."""
    return document(at(offset_seconds), poll(report(at(offset_seconds), place)))


def test_late_duplicate_replaces_position_without_rewriting_other_dates(
    spark, name, deliver, tmp_path
):
    live_table = MergedPositions(spark, name)
    deliver(
        live_table, make_position_snapshot(0, "H"), make_position_snapshot(86_400, "H")
    )
    next_day_dir = tmp_path / "tables/live/utc_date=2019-02-06"
    files_before = read_tree(next_day_dir)

    result_df = deliver(
        live_table,
        _make_earlier_duplicate(0, "P"),
        make_position_snapshot(0, "O"),
        make_position_snapshot(60, "H"),
    )
    assert collect_sorted_rows(result_df, "run_at", "lat") == [
        (NOON, PLACES["P"][0]),
        (at(70), PLACES["H"][0]),
        (at(86_410), PLACES["H"][0]),
    ]
    assert files_before and read_tree(next_day_dir) == files_before


def test_latest_positions_ignores_older_and_invalid_positions(spark, name, deliver):
    live_table = LatestPositions(spark, name)
    deliver(live_table, make_position_snapshot(60, "H"))
    result_df = deliver(
        live_table,
        make_position_snapshot(0, "P"),
        make_position_snapshot(120, "P", px=0.0),
        make_position_snapshot(0, "P", p="other"),
    )
    assert collect_sorted_rows(result_df, "vehicle", "position_at") == [
        ("bus", at(60)),
        ("other", NOON),
    ]


def test_ride_is_inserted_updated_and_deleted(spark, name, deliver):
    live_table = LiveTripStats(spark, name, ZONES)

    def ingest_and_get_minutes(*documents: dict) -> list[float]:
        minutes = collect_sorted_rows(deliver(live_table, *documents), "ride_minutes")
        assert collect_sorted_rows(live_table.stats.read(), "p50_minutes") == minutes
        return minutes

    assert (
        ingest_and_get_minutes(
            make_position_snapshot(MIDNIGHT_OFFSET_SECONDS - 3600, "H")
        )
        == []
    )
    assert ingest_and_get_minutes(
        make_position_snapshot(MIDNIGHT_OFFSET_SECONDS + 3600, "P")
    ) == [120.0]
    assert ingest_and_get_minutes(
        make_position_snapshot(MIDNIGHT_OFFSET_SECONDS + 3000, "H")
    ) == [10.0]
    assert (
        ingest_and_get_minutes(
            _make_earlier_duplicate(MIDNIGHT_OFFSET_SECONDS + 3600, "O")
        )
        == []
    )


def test_recomputes_only_tracks_whose_sightings_may_have_changed(spark, name, deliver):
    live_table = LiveTrips(spark, name, ZONES)
    deliver(
        live_table,
        make_position_snapshot(0, "H"),
        make_position_snapshot(0, "H", p="departed"),
    )
    en_route_documents = make_position_snapshot(
        60, "O", p="departed"
    ), make_position_snapshot(60, "O", p="arriving")
    with mock.patch.object(live_table, "revise") as mock_revise:
        deliver(
            live_table,
            *en_route_documents,
            make_position_snapshot(120, "P", p="arriving"),
            _make_earlier_duplicate(0, "O"),
        )
    assert collect_sorted_rows(
        mock_revise.call_args.args[0], "vehicle", "first_at", "last_at"
    ) == [
        ("arriving", at(120), at(120)),
        ("bus", NOON, NOON),
    ]


def test_updated_ride_is_removed_from_previous_windows(spark, name, deliver):
    live_table = LiveRideTimes(spark, name, ZONES)
    deliver(
        live_table,
        make_position_snapshot(MIDNIGHT_OFFSET_SECONDS - 1200, "H"),
        make_position_snapshot(MIDNIGHT_OFFSET_SECONDS + 5400, "P"),
    )
    windows_df = deliver(
        live_table, make_position_snapshot(MIDNIGHT_OFFSET_SECONDS - 600, "P")
    )
    expected_starts = [at(MIDNIGHT_OFFSET_SECONDS - 900 * n) for n in (4, 3, 2, 1)]
    assert collect_sorted_rows(windows_df, "window_start", "p90_minutes") == [
        (start, 10.0) for start in expected_starts
    ]


def test_late_sightings_merge_and_split_visits(spark, name, deliver):
    live_table = LiveVisits(spark, name, ZONES)

    def ingest_and_get_sighting_counts(*documents: dict) -> list[int]:
        return [
            n
            for _, n in collect_sorted_rows(
                deliver(live_table, *documents), "entered_at", "sightings"
            )
        ]

    three_day_history = [make_position_snapshot(n * 1800, "H") for n in range(144)]
    assert ingest_and_get_sighting_counts(
        *three_day_history[:70], *three_day_history[71:]
    ) == [70, 73]
    assert ingest_and_get_sighting_counts(
        three_day_history[70], three_day_history[69]
    ) == [144]
    assert ingest_and_get_sighting_counts(
        make_position_snapshot(100 * 1800 + 1, "P")
    ) == [101, 1, 43]
    assert ingest_and_get_sighting_counts(
        _make_earlier_duplicate(100 * 1800 + 1, "O")
    ) == [144]


def test_alert_is_opened_closed_split_and_deleted(spark, name, deliver):
    live_table = LiveCollectorAlerts(spark, name)

    def ingest_and_get_alerts(*minutes: int, error: str | None = None) -> list[tuple]:
        documents = [document(at(60 * minute), poll(error=error)) for minute in minutes]
        return collect_sorted_rows(
            deliver(live_table, *documents), "last_ok_at", "recovered_at"
        )

    assert ingest_and_get_alerts(0) == []
    assert ingest_and_get_alerts(6, error="Boom") == [(NOON, None)]
    assert ingest_and_get_alerts(20) == [(NOON, at(1200))]
    assert ingest_and_get_alerts(10) == [(NOON, at(600)), (at(600), at(1200))]
    assert ingest_and_get_alerts(5, 15) == []


def test_batch_without_valid_reports_is_noop(spark, name, deliver):
    live_table = LiveTripStats(spark, name, ZONES)
    deliver(
        live_table, make_position_snapshot(0, "H"), make_position_snapshot(600, "P")
    )
    assert collect_sorted_rows(
        deliver(live_table, make_position_snapshot(300, "H", py=0.0)), "ride_minutes"
    ) == [10.0]


def test_live_table_rejects_restart_with_changed_zones(spark, name, deliver):
    deliver(LiveTrips(spark, name, ZONES), make_position_snapshot(0, "H"))
    home, park = ZONES
    with pytest.raises(SettingsChangedError):
        deliver(
            LiveTrips(spark, name, [replace(home, lat=-23.7), park]),
            make_position_snapshot(600, "P"),
        )
    assert collect_sorted_rows(
        deliver(LiveTrips(spark, name, ZONES)), "ride_minutes"
    ) == [10.0]


def test_compacts_small_files_after_date_rollover(spark, name, deliver, tmp_path):
    live_table = LiveTrips(spark, name, ZONES)
    partition_dir = tmp_path / "tables/live_reports/utc_date=2019-02-05"
    deliver(live_table, make_position_snapshot(MIDNIGHT_OFFSET_SECONDS - 300, "H"))
    (report_file,) = partition_dir.glob("*.parquet")
    for n in range(100):
        (partition_dir / f"copy-{n}.parquet").write_bytes(report_file.read_bytes())

    assert collect_sorted_rows(
        deliver(live_table, make_position_snapshot(MIDNIGHT_OFFSET_SECONDS + 300, "P")),
        "ride_minutes",
    ) == [10.0]
    assert len(list(partition_dir.glob("*.parquet"))) == 1
    assert live_table.reports.read().count() == 102


def test_backlog_can_be_split_into_micro_batches(spark, name, tmp_path):
    input_dir = str(tmp_path / "inbox")
    for offset_seconds in (0, 60, 900):
        raw_snapshots(spark, make_position_snapshot(offset_seconds, "H")).coalesce(
            1
        ).write.mode("append").parquet(input_dir)
    live_table = LiveFeedHealth(spark, name)
    query = live_table.start(
        snapshot_stream(spark, input_dir, 1), str(tmp_path / "checkpoint")
    )
    query.awaitTermination()
    assert [progress.stateOperators for progress in query.recentProgress] == [
        [],
        [],
        [],
    ]
    assert collect_sorted_rows(live_table.read(), "window_start", "snapshots") == [
        (NOON, 2),
        (at(900), 1),
    ]


@pytest.mark.parametrize("landings", ["sample", "outlier", "together"])
def test_stage_history_always_creates_requested_batch_count(
    spark, data_root, tmp_path, landings
):
    if landings == "sample":
        raw_df = Inputs(spark, str(data_root / "sf0.001")).table("raw_snapshots")
    else:
        offsets = [0, 1, 2, 10**9] if landings == "outlier" else [0, 0, 0]
        raw_df = raw_snapshots(
            spark, *[{"landed_at": at(offset_seconds)} for offset_seconds in offsets]
        )
    batch_dirs = stage_history(raw_df, HadoopPath(spark, str(tmp_path / "history")), 3)
    batches = [
        collect_sorted_rows(spark.read.parquet(str(batch_dir)), "landed_at")
        for batch_dir in batch_dirs
    ]
    assert len(batches) == 3
    assert sum(batches, []) == collect_sorted_rows(raw_df, "landed_at")


def _make_live_zone_traffic(
    spark, name: str, radius_m: float = 9000.0
) -> LiveZoneTraffic:
    zones_df = make_input_table(
        spark, "geo_zones", [("city", *PLACES["O"], radius_m, 1)]
    )
    return LiveZoneTraffic(spark, name, zones_df)


def test_zone_traffic_rejects_restart_with_changed_zone_table(spark, name, deliver):
    deliver(_make_live_zone_traffic(spark, name), make_position_snapshot(0, "H"))
    with pytest.raises(SettingsChangedError):
        deliver(_make_live_zone_traffic(spark, name, radius_m=10.0))


@pytest.mark.parametrize(
    ("create", "written"),
    [
        (MergedPositions, "2019-02-05/utc_hour=430380"),
        (
            lambda spark, name: LiveVisits(spark, name, ZONES),
            "2019-02-05/utc_hour=430380",
        ),
        (lambda spark, name: LiveRideTimes(spark, name, ZONES), "2019-02-05"),
        (LiveCollectorAlerts, "2019-02-05"),
        (LiveFeedHealth, "2019-02-05"),
        (LatestPositions, None),
        (_make_live_zone_traffic, None),
    ],
    ids=["merged", "visits", "rides", "alerts", "health", "latest", "traffic"],
)
def test_late_report_rewrites_only_affected_partitions(
    spark, name, deliver, tmp_path, create, written
):
    live_table = create(spark, name)
    start_offsets = [0, 20_000, 86_400, 3 * 86_400]
    deliver(
        live_table,
        *(
            make_position_snapshot(s + n * 600, place)
            for s in start_offsets
            for n, place in enumerate("HHP")
        ),
    )
    files_before = read_tree(tmp_path / "tables")
    deliver(live_table, _make_earlier_duplicate(600, "O"))
    changed_paths = {
        path
        for path, _ in files_before.items() ^ read_tree(tmp_path / "tables").items()
    }
    assert all("/utc_date=2019-02-05/" in path for path in changed_paths)
    changed_partitions = {
        path.rpartition("/")[0] for path in changed_paths if path.startswith("live/")
    }
    assert changed_partitions == ({f"live/utc_date={written}"} if written else set())


def test_report_log_appends_only_new_or_higher_precedence_records(spark, name):
    live_table = LiveTrips(spark, name, ZONES)

    def merge_and_count_reports(*documents: dict) -> int:
        live_table.merge(live_table.changes(snapshots(spark, *documents)))
        return live_table.reports.read().count()

    batch = (
        make_position_snapshot(0, "H"),
        make_position_snapshot(0, "H"),
        make_position_snapshot(600, "P"),
    )
    assert [merge_and_count_reports(*batch), merge_and_count_reports(*batch)] == [2, 2]
    assert merge_and_count_reports(_make_earlier_duplicate(0, "H"), *batch) == 3


@pytest.mark.parametrize(
    ("create", "column", "expected"),
    [
        (AppendedPositions, "position_at", [NOON, at(60), at(660)]),
        (MergedPositions, "position_at", [NOON, at(60), at(660)]),
        (LatestPositions, "position_at", [at(660)]),
        (LiveFeedHealth, "snapshots", [3]),
        (LiveCollectorAlerts, "recovered_at", [at(670)]),
        (lambda spark, name: LiveTrips(spark, name, ZONES), "ride_minutes", [10.0]),
        (lambda spark, name: LiveVisits(spark, name, ZONES), "sightings", [1, 2]),
        (_make_live_zone_traffic, "vehicles", [1]),
    ],
    ids=[
        "appended",
        "merged",
        "latest",
        "health",
        "alerts",
        "trips",
        "visits",
        "traffic",
    ],
)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, name, deliver, create, column, expected
):
    live_table = create(spark, name)
    deliver(live_table, make_position_snapshot(0, "H"))

    def merge_then_fail(batch_df):
        type(live_table).merge(live_table, batch_df)
        raise InjectedFailure("made-up crash")

    live_table.merge = merge_then_fail
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        deliver(
            live_table,
            make_position_snapshot(60, "H"),
            make_position_snapshot(660, "P"),
        )
    assert collect_sorted_rows(deliver(create(spark, name)), column) == expected


@pytest.mark.parametrize("write", [1, 2, 3], ids=["trips", "histograms", "statistics"])
def test_failure_between_batch_writes_loses_no_data(spark, name, deliver, write):
    deliver(
        LiveTripStats(spark, name, ZONES),
        make_position_snapshot(0, "H"),
        make_position_snapshot(1200, "P"),
    )
    live_table = LiveTripStats(spark, name, ZONES)
    with pytest.raises(StreamingQueryException, match="made-up"), fail_on_call(
        Table, "replace", write
    ):
        deliver(
            live_table,
            make_position_snapshot(600, "H"),
            make_position_snapshot(3000, "H"),
        )

    resumed_table = LiveTripStats(spark, name, ZONES)
    assert collect_sorted_rows(deliver(resumed_table), "ride_minutes") == [10.0, 30.0]
    assert collect_sorted_rows(resumed_table.stats.read(), "p50_minutes") == [
        10.0,
        30.0,
    ]


def test_restart_recovers_partitions_missing_from_catalog(spark, name, deliver):
    live_table = AppendedPositions(spark, name)

    def write_unregistered_files_then_fail(batch_df):
        AppendedPositions.apply(live_table, batch_df)
        spark.sql(f"ALTER TABLE {name} DROP PARTITION (utc_date = '2019-02-05')")
        raise InjectedFailure("made-up crash")

    with mock.patch.object(live_table, "apply", write_unregistered_files_then_fail):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            deliver(live_table, make_position_snapshot(0, "H"))
    assert collect_sorted_rows(deliver(live_table), "position_at") == [NOON]


def test_incremental_stats_match_full_rebuild_after_batched_replay(
    spark, name, tmp_path
):
    raw_df = make_input_table(
        spark, "raw_snapshots", awkward.tables(seed=2)["raw_snapshots"]
    )
    live_table = LiveTripStats(spark, name, ZONES)
    expected_df = find_trips(clean_positions(parse_run_timestamps(raw_df)), ZONES)
    assert_same_rows(
        live_table.replay(raw_df, str(tmp_path / "stream"), batches=6), expected_df
    )
    assert_same_rows(live_table.stats.read(), ride_time_stats(expected_df))


def test_trips_and_visits_match_full_rebuild_after_each_out_of_order_batch(spark, name):
    rng = random.Random(4)
    offset_seconds = 0
    documents = []
    for _ in range(150):
        offset_seconds += rng.choice(awkward.GAPS)
        documents.append(
            make_position_snapshot(
                offset_seconds, rng.choice("HPO"), p=rng.choice(["bus", None])
            )
        )
        documents.append(_make_earlier_duplicate(offset_seconds, rng.choice("HPO")))
    rng.shuffle(documents)

    live_trips = LiveTrips(spark, name, ZONES)
    live_visits = LiveVisits(spark, f"{name}_visits", ZONES)
    for start, end in [(0, 200), (200, 203), (203, 215), (215, 300)]:
        for live_table in (live_trips, live_visits):
            live_table.merge(
                live_table.changes(snapshots(spark, *documents[start:end]))
            )
        positions_df = clean_positions(snapshots(spark, *documents[:end]))
        assert_same_rows(live_trips.read(), find_trips(positions_df, ZONES))
        expected_df = collapse_visits(sightings(positions_df, ZONES))
        assert_same_rows(live_visits.read().select(expected_df.columns), expected_df)
