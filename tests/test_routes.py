"""Tests for route code resolution, code history and archiving of collector runs."""

import gzip
import json
import random

import pytest
from pyspark.sql import functions as F

from ridetime.jobs import code_history, collect
from ridetime.operators import routes
from ridetime.sources.archive import bundle_documents
from tests.builders import (
    NOON,
    at,
    make_dataframe,
    make_input_table,
    read_tree,
    collect_sorted_rows,
)


def _make_route_row(
    code, line_number="L0", suffix=10, direction=1, edition=NOON
) -> tuple:
    return code, line_number, suffix, direction, "Praça", None, edition


def test_every_watched_route_is_either_resolved_or_missing(spark):
    matching_rows = [_make_route_row(1), _make_route_row(1), _make_route_row(3, "A-B")]
    near_matches = [
        _make_route_row(2, suffix=21),
        _make_route_row(4, "l0"),
        _make_route_row(5, "L00"),
    ]
    registry = make_input_table(spark, "line_registry", matching_rows + near_matches)
    matched = [("A-B-10", 1), ("L0-10", 1)]
    missing = [(None, 1), ("L0-010", 1), ("L0-10", None), ("L0-10", 2), ("L010", 1)]
    watch_list = make_input_table(
        spark, "watched_routes", [("feed", *route) for route in matched + missing] * 2
    )

    resolved = routes.resolve_codes(watch_list, registry)
    assert collect_sorted_rows(resolved, "line", "code") == [
        ("A-B-10", 3),
        ("L0-10", 1),
        ("L0-10", 1),
    ]
    assert (
        collect_sorted_rows(
            routes.missing_routes(watch_list, registry), "line", "direction"
        )
        == missing
    )
    assert collect_sorted_rows(routes.route_names(watch_list).drop("source")) == [
        ("A-B-10", 1, "A-B", "10", 1),
        ("L0-010", 2, "L0", "010", 1),
        ("L0-10", 3, "L0", "10", 2),
        ("L010", 4, None, None, 1),
    ]


def test_run_uses_registry_edition_as_of_start_time(spark):
    editions = [NOON, at(60), at(5 * 86_400)]
    registry = make_input_table(
        spark, "line_registry", [_make_route_row(1, edition=e) for e in editions]
    )
    start_times = [
        at(-0.000001),
        NOON,
        at(59.9),
        at(60),
        at(3 * 86_400),
        at(400 * 86_400),
    ]
    runs = make_input_table(
        spark,
        "collector_runs",
        [(run_id, "c", "feed", ts) for run_id, ts in enumerate(start_times)],
    )
    assert collect_sorted_rows(
        routes.with_edition(runs, registry), "run_id", "published_at"
    ) == [
        (1, NOON),
        (2, NOON),
        (3, at(60)),
        (4, at(60)),
        (5, editions[2]),
    ]


@pytest.mark.parametrize(
    "order", [(0, 1, 2, 3, 3, 1), (1, 3, 2, 0)], ids=["in order", "late"]
)
def test_incremental_edition_merge_matches_full_rebuild(spark, database, order):
    rng = random.Random(8)
    editions = [NOON, at(60), at(120), at(86_400)]
    registry_rows = [
        _make_route_row(code, edition=e)
        for e in editions
        for code in rng.sample(range(8), 5)
    ]
    registry = make_input_table(spark, "line_registry", registry_rows)

    for edition_index in order:
        edition_df = registry.filter(F.col("published_at") == editions[edition_index])
        merged = collect_sorted_rows(
            code_history.merge_editions(edition_df, f"{database}.merged")
        )
    assert merged == collect_sorted_rows(
        code_history.rebuild(registry, f"{database}.rebuilt")
    )
    assert len(merged) > 8


def _archive_run(spark, bucket, run_id: int, body: str) -> collect.CollectReport:
    poll_results = [
        (run_id, 1, at(1), None, body),
        (run_id, 2, at(1.5), "Timeout: slow", body),
    ]
    watch_list = [("feed", line, 1) for line in ("L0-10", "A-10", "gone-10")]
    return collect.archive_runs(
        make_input_table(spark, "collector_runs", [(run_id, "c1", "feed", at(0.25))]),
        make_input_table(spark, "poll_results", poll_results),
        make_input_table(spark, "watched_routes", watch_list),
        make_input_table(
            spark, "line_registry", [_make_route_row(1), _make_route_row(2, "A")]
        ),
        str(bucket),
    )


def test_archived_run_includes_errors_and_explicit_nulls(spark, tmp_path):
    report = _archive_run(spark, tmp_path, 7, '{"vs": [{"p": 5}]}')

    ((path, content),) = read_tree(tmp_path).items()
    assert path.startswith(
        "raw/positions/c1/dt=2019-02-05/hour=12/positions_20190205T120000Z"
    )
    text = gzip.decompress(content).decode()
    assert "Praça" in text
    route = {"direction": 1, "sign_main": "Praça", "sign_secondary": None}
    vehicle_report = {"p": "5", "a": None, "ta": None, "py": None, "px": None}
    assert json.loads(text) == {
        "run_at": "2019-02-05T12:00:00.250000+00:00",
        "source": "feed",
        "lines": [
            route
            | {
                "line": "A-10",
                "code": 2,
                "requested_at": "2019-02-05T12:00:01.500000+00:00",
            }
            | {"error": "Timeout: slow", "response": None},
            route
            | {"line": "L0-10", "code": 1, "requested_at": "2019-02-05T12:00:01+00:00"}
            | {"error": None, "response": {"hr": None, "vs": [vehicle_report]}},
        ],
    }
    assert collect_sorted_rows(report.health.drop("object_key")) == [
        (7, 2, 1, 1, False)
    ]
    assert collect_sorted_rows(report.unresolved, "line") == ["gone-10"]


def test_archiving_is_idempotent_and_does_not_overwrite_other_runs(spark, tmp_path):
    _archive_run(spark, tmp_path, 1, "{}")
    initial_files = read_tree(tmp_path)
    _archive_run(spark, tmp_path, 1, "{}")
    assert read_tree(tmp_path) == initial_files
    _archive_run(spark, tmp_path, 2, '{"hr": "10:00"}')
    assert read_tree(tmp_path).items() > initial_files.items()


@pytest.mark.parametrize(
    "limit", [{"runs_per_file": 30}, {"bytes_per_file": 300}], ids=str
)
def test_large_folder_is_split_into_multiple_files(spark, limit):
    schema = (
        "run_id bigint, folder string, started_at timestamp, document string, bytes int"
    )
    runs = make_dataframe(
        spark, [(n, "busy", NOON, f'{{"n": {n:3}}}', 10) for n in range(90)], schema
    )
    files = collect_sorted_rows(bundle_documents(runs, **limit), "content")
    assert len(files) == 3
    assert (
        len({line for file in files for line in gzip.decompress(file).splitlines()})
        == 90
    )
