"""Test each named query against an independent reference on realistic, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ridetime.plans.catalog import named_queries
from ridetime.plans.statements import list_statements, build_statement
from tests import awkward, brute_force
from tests.builders import make_arrow_table, write_input_tables
from tests.compare import assert_same_rows, run_sql, run_reference_query

QUERIES = named_queries()
QUERIES_WITH_REFERENCE_SQL = sorted(set(QUERIES) & set(list_statements()))
CUTOFF_SQL = "TIMESTAMPTZ '2019-02-18 03:00:00+00'"


@pytest.fixture(scope="module", params=["sf0.01", "awkward", "empty"])
def folder(request, spark, data_root, tmp_path_factory) -> Path:
    if request.param.startswith("sf"):
        return data_root / request.param
    tables = awkward.tables() if request.param == "awkward" else {}
    return write_input_tables(tmp_path_factory.mktemp(request.param), tables)


@pytest.fixture(scope="module")
def result(spark, folder):
    """Yield a result lookup. Queries run concurrently, as one alone would leave most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(lambda query: query(spark, str(folder)).toArrow(), query)
            for name, query in reversed(QUERIES.items())
        }
        yield lambda name: futures[name].result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(result, folder, name):
    assert_same_rows(result(name), run_reference_query(folder, name))


def test_bronze_has_one_row_per_line_of_each_readable_file(result, folder):
    expected = brute_force.bronze_summary(brute_force.bucket_files(folder))
    schema = (
        "source_file string, run_at timestamp, source string, "
        "polls int, reports int, distinct_vehicles int"
    )
    assert_same_rows(result("bronze_ingest"), make_arrow_table(expected, schema))


def test_daily_refresh_matches_reference_stats_for_raw_files(result, folder, tmp_path):
    input_tables = {
        "raw_snapshots": brute_force.load_snapshots(brute_force.bucket_files(folder)),
        "geo_zones": pq.read_table(folder / "geo_zones.parquet").to_pylist(),
    }
    expected = run_reference_query(
        write_input_tables(tmp_path, input_tables), "ride_time_stats"
    )
    assert_same_rows(result("daily_refresh"), expected)


def test_quarantine_reports_status_of_every_raw_file(result, folder):
    expected = brute_force.file_statuses(brute_force.bucket_files(folder))
    schema = "relative_path string, status string, size_bytes bigint"
    assert_same_rows(result("raw_file_quarantine"), make_arrow_table(expected, schema))


def test_schema_drift_counts_every_json_field(result, folder):
    expected = brute_force.schema_drift(brute_force.bucket_files(folder))
    schema = (
        "level string, field string, json_type string, status string, "
        "occurrences bigint, files bigint, first_seen timestamp"
    )
    assert_same_rows(result("schema_drift_report"), make_arrow_table(expected, schema))


def test_streamed_positions_are_valid_and_deduplicated(result, folder):
    streamed = result("stream_clean_positions")
    key_columns = ["line", "direction", "vehicle", "position_at"]
    assert_same_rows(
        streamed.select(key_columns),
        run_reference_query(folder, "silver_positions").select(key_columns),
    )
    valid_rows = {
        tuple(row.values())
        for row in run_reference_query(folder, "valid_reports").to_pylist()
    }
    assert {tuple(row.values()) for row in streamed.to_pylist()} <= valid_rows


def test_report_age_quantiles_are_within_rank_error(result, folder):
    ages = run_sql(
        folder,
        f"""SELECT line, list(age ORDER BY age) AS ages
        FROM (SELECT *, (epoch_us(run_at) - epoch_us(position_at)) / 1e6 AS age
              FROM ({build_statement("reports")}))
        WHERE error IS NULL AND age IS NOT NULL GROUP BY line""",
    )
    ages_by_line = {row["line"]: row["ages"] for row in ages.to_pylist()}
    rows = result("report_age_quantiles").to_pylist()
    assert len(rows) == len(ages_by_line)
    for row in rows:
        sorted_ages = ages_by_line[row["line"]]
        assert (row["reports"], row["stale"]) == (
            len(sorted_ages),
            sum(age > 300 for age in sorted_ages),
        )
        for pct in (50, 90, 99):
            min_rank = max((pct * 10 - 1) * len(sorted_ages) // 1000, 1)
            max_rank = min(
                -(-(pct * 10 + 1) * len(sorted_ages) // 1000), len(sorted_ages)
            )
            assert (
                sorted_ages[min_rank - 1]
                <= row[f"p{pct}_age_s"]
                <= sorted_ages[max_rank - 1]
            )


def test_approx_vehicle_counts_are_within_tolerance_at_every_cube_level(result, folder):
    exact = run_sql(
        folder,
        f"""SELECT line, timezone('America/Sao_Paulo', position_at)::date AS local_date,
            count(*) AS positions, count(DISTINCT vehicle) AS vehicles
        FROM ({build_statement("silver_positions")}) WHERE line IS NOT NULL AND vehicle IS NOT NULL
        GROUP BY CUBE (1, 2) HAVING count(*) > 0""",
    )
    estimated = result("distinct_vehicles_approx")
    assert_same_rows(estimated.drop_columns("vehicles"), exact.drop_columns("vehicles"))
    exact_counts = {
        (row["line"], row["local_date"]): row["vehicles"] for row in exact.to_pylist()
    }
    for row in estimated.to_pylist():
        assert row["vehicles"] == pytest.approx(
            exact_counts[row["line"], row["local_date"]], rel=0.03
        )


def test_smoothing_preserves_every_position(result, folder):
    columns = ["line", "direction", "vehicle", "position_at", "lat", "lon"]
    smoothed = result("smooth_gps_tracks")
    expected = run_reference_query(folder, "silver_positions")
    assert_same_rows(smoothed.select(columns), expected.select(columns))
    assert all(-24.2 < lat < -23.2 for lat in smoothed["smooth_lat"].to_pylist())


def test_gap_filling_imputes_or_flags_exactly_the_missing_minutes(result, folder):
    expected_gaps = run_sql(
        folder,
        f"""SELECT line, direction, vehicle, position_at AS gap_end,
            to_timestamp(60 * (epoch_us(prev_at) // 60000000 + 1)) AS minute_at_min,
            epoch_us(position_at) // 60000000 - epoch_us(prev_at) // 60000000 - 1 AS minutes_sum
        FROM ({build_statement("track_steps")}) WHERE minutes_sum > 0""",
    )
    actual = result("route_gap_filling")
    grouped_by_gap = actual.group_by(expected_gaps.column_names[:4])
    assert_same_rows(
        grouped_by_gap.aggregate([("minute_at", "min"), ("minutes", "sum")]),
        expected_gaps,
    )
    assert len(actual.group_by(actual.column_names[:4]).aggregate([])) == len(actual)
    for row in actual.to_pylist():
        assert row["gap_start"] < row["minute_at"] < row["gap_end"]
        assert row["lat"] is None if row["reason"] else -24.2 < row["lat"] < -23.2


def test_ride_time_model_scores_every_holdout_ride(result, folder):
    holdout_rides = run_sql(
        folder,
        f"""SELECT trip, line, direction, vehicle, departed_at, ride_minutes
        FROM ({build_statement("gold_trips")}) WHERE departed_at >= {CUTOFF_SQL}""",
    )
    predictions = result("ride_time_model")
    assert_same_rows(predictions.drop_columns("predicted_minutes"), holdout_rides)
    assert all(
        5 <= minutes <= 120 for minutes in predictions["predicted_minutes"].to_pylist()
    )


def test_remaining_time_model_scores_every_position_within_holdout_rides(
    result, folder
):
    holdout_positions = run_sql(
        folder,
        f"""SELECT trip, t.line, t.direction, t.vehicle, position_at,
            (epoch_us(arrived_at) - epoch_us(position_at)) / 60e6 AS remaining_minutes
        FROM ({build_statement("gold_trips")}) t JOIN ({build_statement("silver_positions")}) p
            ON (t.line, t.direction, t.vehicle)
                IS NOT DISTINCT FROM (p.line, p.direction, p.vehicle)
        WHERE departed_at >= {CUTOFF_SQL}
            AND position_at > departed_at AND position_at < arrived_at""",
    )
    predictions = result("remaining_time_model")
    assert_same_rows(predictions.drop_columns("predicted_minutes"), holdout_positions)
    assert all(
        0 <= minutes <= 120 for minutes in predictions["predicted_minutes"].to_pylist()
    )


def test_bad_day_model_covers_every_hour(result, folder):
    training_counts = run_sql(
        folder,
        f"""SELECT trip, day_type, hour_local, count(*) FROM ({build_statement("dated_trips")})
        WHERE arrived_at < {CUTOFF_SQL} GROUP BY ALL""",
    )
    bucket_sizes = {
        tuple(bucket): n
        for *bucket, n in (row.values() for row in training_counts.to_pylist())
    }
    rows = [tuple(row.values()) for row in result("bad_day_model").to_pylist()]
    assert len({row[:3] for row in rows}) == len(rows) == 96
    for *bucket, training_trips, p50, p90 in rows:
        assert training_trips == bucket_sizes.get(tuple(bucket), 0)
        assert 5 <= p50 <= p90 <= 120 if bucket_sizes else p50 is p90 is None
