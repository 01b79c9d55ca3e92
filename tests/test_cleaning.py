"""Boundary tests for the position cleaning rules."""

import math
from datetime import timedelta

from ridetime.config import CleaningRules
from ridetime.operators import quality
from ridetime.operators.cleaning import clean_positions, deduplicate
from tests.builders import (
    NOON,
    at,
    document,
    poll,
    collect_sorted_rows,
    report,
    snapshots,
)


def test_reports_are_accepted_or_rejected_by_first_failed_rule(spark):
    valid = [
        report(at(-300), p="oldest"),
        report(at(60), p="earliest"),
        report(NOON, p="south-west", py=-24.1, px=-47.0),
        report(NOON, p="north-east", py=-23.3, px=-46.3),
    ]
    # Each invalid report uses its expected rejection reason as the vehicle ID.
    invalid = [
        report(at(-300.000001), p="stale"),
        report(at(60.000001), p="future"),
        report("junk", p="no_time"),
        report(None, p="no_time"),
        *[
            report(None, p="outside_box", py=lat)
            for lat in (-24.1001, 0.0, None, math.nan)
        ],
        report(NOON, p="outside_box", py=-46.66, px=-23.66),
    ]
    failed_polls = [
        poll(report(NOON, p="failed_poll"), error=error) for error in ("", "Boom")
    ]
    no_run_time_poll = poll(report(NOON, p="no_run_time"))
    snapshots_df = snapshots(
        spark,
        document(NOON, poll(*valid, *invalid), *failed_polls),
        document("", no_run_time_poll),
    )

    assert collect_sorted_rows(clean_positions(snapshots_df), "vehicle") == sorted(
        entry["p"] for entry in valid
    )
    rejected = collect_sorted_rows(
        quality.rejected_reports(snapshots_df), "vehicle", "reason"
    )
    assert len(rejected) == len(invalid) + 3
    assert all(vehicle == reason for vehicle, reason in rejected)
    assert collect_sorted_rows(quality.cleaning_yield(snapshots_df)) == [
        (2, len(valid) + len(rejected), len(valid))
    ]


def test_empty_snapshots_are_counted_but_yield_no_positions(spark):
    empty_polls = [poll(), poll(response=None), poll(response={}), None]
    snapshots_df = snapshots(
        spark, document(NOON), document(NOON, lines=None), document(NOON, *empty_polls)
    )
    assert collect_sorted_rows(quality.cleaning_yield(snapshots_df)) == [(3, 0, 0)]


def test_deduplication_keeps_earliest_valid_report(spark):
    repeated_poll = poll(report(at(-30)), report(at(90)))
    snapshots_df = snapshots(
        spark, document(at(60), repeated_poll), document(NOON, repeated_poll)
    )
    deduplicated = collect_sorted_rows(
        clean_positions(snapshots_df), "position_at", "run_at"
    )
    assert deduplicated == [(at(-30), NOON), (at(90), at(60))]


def test_deduplication_breaks_ties_by_value_with_nulls_first(spark):
    duplicates = [
        report(NOON, py=-23.6),
        report(NOON, py=-23.7),
        report(NOON, py=-23.7, a=None),
    ]
    snapshots_df = snapshots(spark, *[document(NOON, poll(*duplicates))] * 2)
    deduplicated = collect_sorted_rows(
        clean_positions(snapshots_df), "lat", "accessible", "source_file"
    )
    assert deduplicated == [(-23.7, None, "file0")]
    assert collect_sorted_rows(
        quality.report_outcomes(snapshots_df), "outcome", "reports"
    ) == [
        ("duplicate", 5),
        ("kept", 1),
    ]


def test_deduplication_keys_use_exact_null_safe_equality(spark):
    reports = [report(NOON, p=vehicle) for vehicle in (None, None, "a", "A", "a ")]
    snapshots_df = snapshots(
        spark, document(NOON, poll(*reports), poll(*reports, direction=None))
    )
    positions_df = clean_positions(snapshots_df)
    assert collect_sorted_rows(positions_df, "direction", "vehicle") == [
        (direction, vehicle)
        for direction in (None, 1)
        for vehicle in (None, "A", "a", "a ")
    ]
    assert collect_sorted_rows(
        deduplicate(positions_df.union(positions_df))
    ) == collect_sorted_rows(positions_df)


def test_cleaning_thresholds_are_configurable(spark):
    snapshots_df = snapshots(
        spark, document(NOON, poll(report(at(-600), py=52.5, px=13.4)))
    )
    berlin_rules = CleaningRules(
        (52.3, 52.7), (13.0, 13.8), max_age=timedelta(minutes=10)
    )
    assert (
        clean_positions(snapshots_df).count(),
        clean_positions(snapshots_df, berlin_rules).count(),
    ) == (0, 1)


def test_gps_unit_is_frozen_when_repeated_fix_exceeds_max_age(spark):
    run_offsets = {"frozen": (0, 0, 300.5), "quiet": (0, 300)}
    documents = [
        document(at(second), poll(report(NOON, p=vehicle)))
        for vehicle, seconds in run_offsets.items()
        for second in seconds
    ]
    frozen_df = quality.frozen_units(snapshots(spark, *documents))
    assert collect_sorted_rows(frozen_df) == [("frozen", NOON, NOON, at(300.5), 2)]


def test_clock_skew_is_classified_by_median_offset(spark):
    offsets = {"ahead": (61, 62, -900), "behind": (-301, 0), "ok": (-300, 60, 5000)}
    reports = [
        report(at(s), p=vehicle)
        for vehicle, seconds in offsets.items()
        for s in seconds
    ]
    offsets_df = quality.clock_offsets(snapshots(spark, document(NOON, poll(*reports))))
    assert collect_sorted_rows(offsets_df) == [
        ("ahead", 3, 61, "ahead"),
        ("behind", 2, -301, "behind"),
        ("ok", 3, 60, "ok"),
    ]
