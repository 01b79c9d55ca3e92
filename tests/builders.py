"""Builders for small synthetic test inputs."""

import gzip
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from ridetime import schemas
from ridetime.config import LOCAL_TIME_ZONE, PARK, Zone
from ridetime.operators.cleaning import parse_run_timestamps

# A Tuesday.
NOON = datetime(2019, 2, 5, 12, tzinfo=UTC)
HOME = Zone("home", -23.66, -46.66, 1000.0)
ZONES = [HOME, PARK]
# Coordinates in the home zone (H), in the park zone (P) and outside both (O).
PLACES = {"H": (HOME.lat, HOME.lon), "P": (PARK.lat, PARK.lon), "O": (-23.62, -46.66)}
POINT_SCHEMA = "line string, direction int, vehicle string, position_at timestamp, lat double, lon double"


def at(seconds: float, start: datetime = NOON) -> datetime:
    return start + timedelta(seconds=seconds)


def report(time: datetime | str | None, place: str = "H", **fields) -> dict:
    lat, lon = PLACES[place]
    return {
        "p": "bus",
        "a": True,
        "ta": _format_timestamp(time),
        "py": lat,
        "px": lon,
    } | fields


def poll(*reports: dict | None, **fields) -> dict:
    route = {"line": "L1-10", "direction": 1, "code": 7}
    return (
        route
        | {"error": None, "response": {"hr": "10:00", "vs": list(reports)}}
        | fields
    )


def document(run_at: datetime | str | None, *polls: dict | None, **fields) -> dict:
    return {
        "run_at": _format_timestamp(run_at),
        "source": "feed",
        "lines": list(polls),
    } | fields


def make_position_snapshot(seconds: float, place: str, **fields) -> dict:
    """Build a snapshot with one position, collected ten seconds after the GPS fix."""
    return document(at(seconds + 10), poll(report(at(seconds), place, **fields)))


def make_fleet_snapshot(
    seconds: float, place: str, buses: int = 500, delay: float = 0
) -> dict:
    """Build a snapshot of many buses at one place, collected ``delay`` seconds after the fix."""
    reports = (report(at(seconds), place, p=f"bus {n}") for n in range(buses))
    return document(at(seconds + delay), poll(*reports))


def gzip_json_lines(*lines: dict | str) -> bytes:
    serialized = (
        line if isinstance(line, str) else json.dumps(line, ensure_ascii=False)
        for line in lines
    )
    return gzip.compress("\n".join(serialized).encode(), mtime=0)


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from dict or tuple rows and a DDL schema."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_input_table(spark: SparkSession, name: str, rows: list) -> DataFrame:
    return make_dataframe(spark, rows, schemas.INPUT_SCHEMAS[name])


def raw_snapshots(spark: SparkSession, *documents: dict) -> DataFrame:
    rows = [
        {"source_file": f"file{n}", "collector": "c1", "landed_at": at(n)} | fields
        for n, fields in enumerate(documents)
    ]
    return make_input_table(spark, "raw_snapshots", rows)


def snapshots(spark: SparkSession, *documents: dict) -> DataFrame:
    return parse_run_timestamps(raw_snapshots(spark, *documents))


def make_tracks(spark: SparkSession, *specs: str) -> DataFrame:
    """Build one track per spec, such as ``"H0 O300 P600"`` (place code, then offset in seconds).

    The spec is also used as the vehicle ID.
    """
    rows = [
        ("L1-10", 1, spec, at(float(point[1:])), *PLACES[point[0]])
        for spec in specs
        for point in spec.split()
    ]
    return make_dataframe(spark, rows, POINT_SCHEMA)


def make_trips(spark: SparkSession, *departures: tuple[datetime, float]) -> DataFrame:
    """Build home-to-park trips from (departure time, duration in minutes) pairs."""
    local_tz = ZoneInfo(LOCAL_TIME_ZONE)
    rows = [
        (
            "home_to_park",
            "L1-10",
            1,
            f"bus {n}",
            start,
            at(minutes * 60, start),
            float(minutes),
        )
        + (start.astimezone(local_tz).replace(tzinfo=None),)
        for n, (start, minutes) in enumerate(departures)
    ]
    return make_dataframe(spark, rows, schemas.TRIP_SCHEMA)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows, optionally selecting only ``columns``.

    A single column is returned as a flat list of values. Timestamps are returned in UTC.
    """
    selected = df.select(*columns) if columns else df
    values = list(
        zip(
            *(c.to_pylist() for c in selected.sort(*selected.columns).toArrow().columns)
        )
    )
    return [value for (value,) in values] if len(selected.columns) == 1 else values


def write_input_tables(data_dir: Path, tables: dict[str, list]) -> Path:
    """Write all input tables to ``data_dir`` as Parquet; those not in ``tables`` are empty."""
    for name, schema in schemas.INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return data_dir


def write_tree(root: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def read_tree(root: Path) -> dict[str, bytes]:
    return {
        str(p.relative_to(root)): p.read_bytes() for p in root.rglob("*") if p.is_file()
    }


def _format_timestamp(time: datetime | str | None) -> str | None:
    return time.isoformat() if isinstance(time, datetime) else time
