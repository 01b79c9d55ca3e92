"""Tests for the column expression helpers."""

import math
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from ridetime import schemas
from ridetime.config import LOCAL_TIME_ZONE
from ridetime.functions import documents, geo, instants, names
from ridetime.functions.fingerprints import fingerprint
from tests.builders import NOON, at, make_dataframe


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on column ``x`` and maps inputs to results."""

    def evaluate_expression(expression: Column, data_type: str, inputs) -> dict:
        df = make_dataframe(
            spark, list(enumerate(inputs)), f"n int, x {data_type}"
        ).sort("n")
        return dict(zip(inputs, df.select(expression).toArrow()[0].to_pylist()))

    return evaluate_expression


def test_parse_iso_timestamp_applies_offset_and_defaults_to_utc(evaluate):
    expected = {
        "2019-02-05T12:00:00Z": NOON,
        "2019-02-05T12:00:00": NOON,
        "2019-02-05 12:00:00": NOON,
        "2019-02-05T10:00:00-02:00": NOON,
        "2019-02-05T17:30:00+0530": NOON,
        "2019-02-05T09:00:00-03": NOON,
        "2019-02-05T12:00Z": NOON,
        "2019-02-05T12:00": NOON,
        "2019-02-05T12:00:00.25+00:00": at(0.25),
        "2019-02-05T12:00:00.0000019Z": at(0.000001),
        "2019-02-05": at(-12 * 3600),
        "20190205": at(-12 * 3600),
        "20190205T120000Z": NOON,
        "20190205T0900-0300": NOON,
        "2019-02-05T12:00:00,25Z": at(0.25),
        "2019-02-05T12": NOON,
        "2019-02-05T13+01:00": NOON,
    }
    assert evaluate(instants.parse_iso_timestamp("x"), "string", expected) == expected


def test_parse_iso_timestamp_returns_null_for_invalid_input(evaluate):
    invalid = [
        None,
        "",
        "n/a",
        "now",
        "2019",
        "12:30:00",
        "1549368000",
        "2019-02-30T12:00:00Z",
    ]
    invalid += [
        "2019-02-05T25:00:00Z",
        "2019-02-05T12:00:00 PST",
        "2019-02-05T12:00:00Zx",
    ]
    invalid += ["2019-2-5T12:00:00.0Z", " 019-02-05T12:00:00Z", "2019-02-05T12:00:0 Z"]
    assert evaluate(
        instants.parse_iso_timestamp("x"), "string", invalid
    ) == dict.fromkeys(invalid)


def test_format_iso_timestamp_matches_python_isoformat(evaluate):
    expected = {ts: ts.isoformat() for ts in (NOON, at(0.25), at(-0.000001))}
    assert (
        evaluate(instants.format_iso_timestamp("x"), "timestamp", expected) == expected
    )


def test_to_local_time_handles_dst_transition(evaluate):
    dst_end = datetime(2019, 2, 17, 2, tzinfo=UTC)
    expected = {
        at(-1, dst_end): datetime(2019, 2, 16, 23, 59, 59),
        dst_end: datetime(2019, 2, 16, 23),
        None: None,
    }
    assert (
        evaluate(instants.to_local_time("x", LOCAL_TIME_ZONE), "timestamp", expected)
        == expected
    )


def test_next_local_hour_is_strictly_later(evaluate):
    saturday = datetime(2019, 2, 16, 7, tzinfo=UTC)
    sunday = datetime(2019, 2, 17, 8, tzinfo=UTC)
    expected = {at(-0.000001, saturday): saturday, saturday: sunday}
    next_5am = instants.next_local_hour("x", 5, LOCAL_TIME_ZONE)
    assert evaluate(next_5am, "timestamp", expected) == expected


def test_utc_date_handles_midnight_and_pre_epoch_timestamps(evaluate):
    timestamps = [
        at(12 * 3600 - 0.5),
        at(12 * 3600),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    expected = {ts: ts.date() for ts in timestamps}
    assert evaluate(instants.utc_date("x"), "timestamp", timestamps) == expected


def test_weeks_start_on_monday(evaluate):
    expected = {
        date(2019, 2, 10): date(2019, 2, 4),
        date(2019, 2, 11): date(2019, 2, 11),
    }
    assert evaluate(instants.week_start("x"), "date", expected) == expected


def test_ride_minutes_matches_decimal_half_up_rounding(evaluate):
    expected = {
        seconds: float((Decimal(seconds) / 60).quantize(Decimal("0.1"), ROUND_HALF_UP))
        for seconds in range(7300)
    }
    assert evaluate(instants.ride_minutes(F.col("x")), "bigint", expected) == expected


def test_great_circle_distances(evaluate):
    expected = {
        0.0: 0.0,
        1.0: 111_194.93,
        180.0: math.pi * geo.EARTH_RADIUS_M,
        None: None,
    }
    equator_distance = geo.haversine_m(0.0, 0.0, 0.0, "x")
    assert evaluate(equator_distance, "double", expected) == pytest.approx(expected)


def test_equirectangular_approximates_haversine_at_city_scale(evaluate):
    coords = -23.5, -46.6, "x", -46.75
    relative_error = geo.equirectangular_m(*coords) / geo.haversine_m(*coords) - 1
    assert (
        max(
            map(
                abs, evaluate(relative_error, "double", [-23.35, -23.5, -23.7]).values()
            )
        )
        < 0.001
    )


def test_line_names_split_at_last_hyphen(evaluate):
    expected = {
        "L1-10": ["L1", "10"],
        "A-B-10": ["A-B", "10"],
        "Ç-": ["Ç", ""],
        "L110": [None, None],
        None: [None, None],
    }
    assert (
        evaluate(F.array(*names.split_line_name(F.col("x"))), "string", expected)
        == expected
    )


@pytest.mark.parametrize("folder", ["raw/é", "raw/é/", "raw/é//"])
def test_relative_path_requires_exact_directory_match(evaluate, folder):
    expected = {"raw/é/a/b": "a/b", "raw/é_old/a": None, "RAW/é/a": None}
    assert (
        evaluate(names.relative_path(F.col("x"), folder), "string", expected)
        == expected
    )


def test_snapshot_key_uses_utc_time_truncated_to_seconds(evaluate):
    expected = {
        at(1.9): "raw/c1/dt=2019-02-05/hour=12/positions_20190205T120001Z.json.gz"
    }
    assert (
        evaluate(names.snapshot_key("raw", F.lit("c1"), "x"), "timestamp", expected)
        == expected
    )


def test_json_validation_requires_single_complete_object(evaluate):
    valid = ["{}", ' {"a": [1, {"b": "}"}]}\r\n', '{"a": 1, "a": 2}', '{"_seal": [1]}']
    # Synthetic test data, intentionally malformed.
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '{"a": 1',
        "{} x",
        "{}{}",
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += [
        "{},{}] {}",
        '{"a": 1,}',
        '{}],"items":[{}',
        "{},{}]}",
        '{"vs": [{"py": NaN}]}',
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert (
        evaluate(documents.is_json_object(F.col("x")), "string", expected) == expected
    )
    parsed = documents.parse_json_object(F.col("x"), schemas.RESPONSE_SCHEMA)
    assert evaluate(parsed.isNotNull(), "string", expected) == expected


def test_unknown_or_mistyped_json_field_does_not_affect_other_fields(evaluate):
    payloads = [
        '{"_seal": 1, "hr": "1"}',
        '{"vs": 7, "hr": "1"}',
        '{"flaw": "x", "hr": 1}',
    ]
    parsed = evaluate(
        documents.parse_json_object(F.col("x"), schemas.RESPONSE_SCHEMA),
        "string",
        payloads,
    )
    assert parsed == dict.fromkeys(payloads, {"hr": "1", "vs": None})


def test_parsed_json_conforms_to_schema(evaluate):
    payload = '{"more": 1, "vs": [{"p": 12, "py": -23, "speed": 3}, null]}'
    expected_report = {"p": "12", "a": None, "ta": None, "py": -23.0, "px": None}
    parsed = evaluate(
        documents.parse_json_object(F.col("x"), schemas.RESPONSE_SCHEMA),
        "string",
        [payload],
    )
    assert parsed[payload] == {"hr": None, "vs": [expected_report, None]}


def test_fingerprint_distinguishes_nulls_and_array_boundaries(spark):
    schema = "x array<struct<a array<int>, b array<int>>>"
    arrays = [None, [], [None], [1], [1, None], [None, 1], [1, 1]]
    values = [None, [], [None], *[[{"a": a, "b": b}] for a in arrays for b in arrays]]
    df = make_dataframe(spark, [(value,) for value in values * 2], schema)
    assert df.select(fingerprint(schema)).distinct().count() == len(values)
