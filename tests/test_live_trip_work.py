"""Tests for the number of rows read and shuffled by the live trip and visit tables."""

from collections import Counter
from dataclasses import replace
from unittest import mock

from ridetime.operators.cleaning import valid_reports
from ridetime.relations import BROADCAST_LIMIT
from ridetime.sources.tables import Table
from ridetime.streaming.trips import (
    REPORT_LOG,
    LiveRideTimes,
    LiveTrips,
    LiveSightingTable,
)
from ridetime.streaming.zones import LiveVisits
from tests.builders import (
    ZONES,
    at,
    document,
    make_fleet_snapshot,
    poll,
    collect_sorted_rows,
    report,
    snapshots,
)
from tests.work import counted_work, setting


def test_logging_batch_shuffles_each_row_once(spark, database):
    live = LiveRideTimes(spark, f"{database}.live", ZONES)
    with mock.patch.object(live, "revise"):
        live.merge(live.changes(snapshots(spark, make_fleet_snapshot(0, "O"))))
        with counted_work(spark) as metrics:
            live.merge(
                live.changes(
                    snapshots(
                        spark,
                        make_fleet_snapshot(60, "O"),
                        make_fleet_snapshot(120, "H", buses=1),
                    )
                )
            )
    assert 1000 <= metrics["shuffled"] < 1100
    assert live.reports.read().count() == 1001


def test_positions_outside_zones_are_filtered_before_deriving_trips(spark, database):
    live = LiveTrips(spark, f"{database}.live", ZONES)
    transit_snapshots = [
        make_fleet_snapshot(second, "O", buses=1) for second in range(1, 501)
    ]
    snapshots_df = snapshots(
        spark,
        make_fleet_snapshot(0, "H", buses=1),
        *transit_snapshots,
        make_fleet_snapshot(600, "P", buses=1),
    )
    with setting(spark, BROADCAST_LIMIT, 50):
        with mock.patch.object(live, "revise") as mock_revise:
            live.merge(live.changes(snapshots_df))
        with counted_work(spark) as metrics:
            live.revise(*mock_revise.call_args.args)
    assert metrics["shuffled"] < 600
    assert collect_sorted_rows(live.read(), "ride_minutes") == [10.0]


def _measure_revision_work(live: LiveSightingTable, *documents: dict) -> Counter:
    with mock.patch.object(live, "revise") as mock_revise:
        live.merge(live.changes(snapshots(live.spark, *documents)))
    with counted_work(live.spark) as metrics:
        live.revise(*mock_revise.call_args.args)
    return metrics


def _make_snapshot_without_ids(second: int, place: str, delay: int) -> dict:
    """Build a snapshot with one report whose line, direction and vehicle are null."""
    null_id_report = report(at(second), place, p=None)
    return document(at(second + delay), poll(null_id_report, line=None, direction=None))


def test_ride_time_update_scans_report_log_once(spark, database):
    live = LiveRideTimes(spark, f"{database}.live", ZONES)
    metrics = _measure_revision_work(
        live,
        make_fleet_snapshot(0, "H", buses=1),
        make_fleet_snapshot(300, "O"),
        make_fleet_snapshot(600, "P", buses=1),
    )
    assert metrics["read"] < 600
    assert collect_sorted_rows(live.read(), "p50_minutes") == [10.0] * 4


def test_trip_update_skips_positions_outside_zones(spark, database):
    live = LiveTrips(spark, f"{database}.live", ZONES)
    home_snapshots = [
        make_fleet_snapshot(second, "H", buses=1) for second in range(0, 1201, 60)
    ]
    transit_snapshots = [
        make_fleet_snapshot(second, "O") for second in range(30, 1200, 60)
    ]
    metrics = _measure_revision_work(
        live,
        *home_snapshots,
        *transit_snapshots,
        make_fleet_snapshot(1800, "P", buses=1),
    )
    assert metrics["read"] < live.reports.read().count() / 4
    assert collect_sorted_rows(live.read(), "ride_minutes") == [10.0]


def test_superseding_duplicates_move_null_key_position_in_and_out_of_zone(
    spark, database
):
    live = LiveTrips(spark, f"{database}.live", ZONES)

    def merge_and_get_ride_minutes(*documents: dict) -> list[float]:
        live.merge(
            live.changes(
                snapshots(spark, *documents, *documents, document(None, poll(None)))
            )
        )
        return collect_sorted_rows(live.read(), "ride_minutes")

    assert merge_and_get_ride_minutes() == []
    assert (
        merge_and_get_ride_minutes(
            _make_snapshot_without_ids(0, "H", 0),
            _make_snapshot_without_ids(600, "O", 30),
        )
        == []
    )
    assert merge_and_get_ride_minutes(_make_snapshot_without_ids(600, "P", 20)) == [
        10.0
    ]
    assert merge_and_get_ride_minutes(_make_snapshot_without_ids(600, "O", 10)) == []


def test_resumes_from_legacy_log_without_sighted_column(spark, database):
    legacy_spec = replace(
        REPORT_LOG, columns=REPORT_LOG.columns.replace(", sighted boolean", "")
    )
    documents = (
        _make_snapshot_without_ids(0, "H", 0),
        _make_snapshot_without_ids(60, "H", 10),
        _make_snapshot_without_ids(60, "O", 0),
    )
    report_log = Table.open(spark, f"{database}.live_reports", legacy_spec)
    report_log.append(valid_reports(snapshots(spark, *documents)))

    live = LiveTrips(spark, f"{database}.live", ZONES)
    live.merge(live.changes(snapshots(spark, _make_snapshot_without_ids(600, "P", 0))))
    assert collect_sorted_rows(live.read(), "ride_minutes") == [10.0]


def test_visit_update_skips_positions_outside_zones(spark, database):
    live = LiveVisits(spark, f"{database}.live", ZONES)
    transit_snapshots = [
        make_fleet_snapshot(second, "O", buses=10) for second in range(1, 1001)
    ]
    documents = (
        make_fleet_snapshot(0, "H", buses=10),
        *transit_snapshots,
        make_fleet_snapshot(1200, "P", buses=10),
    )
    metrics = _measure_revision_work(live, *documents)
    assert metrics["read"] < live.reports.read().count() / 4
    assert metrics["shuffled"] < 200
    assert (
        collect_sorted_rows(live.read(), "zone", "sightings")
        == [("home", 1)] * 10 + [("park", 1)] * 10
    )


def test_superseding_duplicates_split_and_merge_null_key_visit(spark, database):
    live = LiveVisits(spark, f"{database}.live", ZONES)

    def merge_and_get_sighting_counts(*documents: dict) -> list[int]:
        live.merge(
            live.changes(
                snapshots(spark, *documents, *documents, document(None, poll(None)))
            )
        )
        return collect_sorted_rows(live.read(), "sightings")

    assert merge_and_get_sighting_counts() == []
    assert merge_and_get_sighting_counts(
        _make_snapshot_without_ids(0, "H", 0),
        _make_snapshot_without_ids(60, "O", 30),
        _make_snapshot_without_ids(120, "H", 0),
    ) == [2]
    assert merge_and_get_sighting_counts(_make_snapshot_without_ids(60, "P", 20)) == [
        1,
        1,
        1,
    ]
    assert merge_and_get_sighting_counts(_make_snapshot_without_ids(60, "O", 10)) == [2]
