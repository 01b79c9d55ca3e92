"""Readers for zones and watch lists, which are configured externally and loaded at runtime."""

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime import schemas
from ridetime.config import HOME, PARK, Zone

log = logging.getLogger(__name__)


def read_zones(spark: SparkSession, source: str) -> DataFrame:
    """Read zone definitions from a ``.json`` or ``.parquet`` file, or otherwise a named table.

    A JSON file may contain a single zone, an array of zones, one zone per line, or an object keyed
    by zone name.
    """
    reader = spark.read.schema(schemas.ZONE_SCHEMA)
    if source.endswith(".parquet"):
        return reader.parquet(source)
    if not source.endswith(".json"):
        return spark.table(source)
    # The file is JSON Lines only if every non-blank line parses on its own.
    lines_df = spark.read.text(source).filter(F.trim("value") != "")
    is_multiline = not lines_df.filter(F.try_parse_json("value").isNull()).isEmpty()
    zones_df = reader.json(source, multiLine=is_multiline, mode="FAILFAST")
    return (
        _zones_by_name(spark, source) if zones_df.dropna("all").isEmpty() else zones_df
    )


def ride_zones(zones_df: DataFrame, park: Zone = PARK) -> list[Zone]:
    """Return the ride endpoint zones in precedence order: home (if defined), then the park."""
    home = (
        zones_df.filter(F.col("zone") == HOME).select("lat", "lon", "radius_m").first()
    )
    if home is not None and None in tuple(home):
        raise ValueError(f"The zone {HOME!r} needs lat, lon and radius_m.")
    if home is None or any(map(math.isnan, home)):
        log.warning("There is no zone %r, so no ride can be found.", HOME)
        return [park]
    return [Zone(HOME, *home), park]


def read_watch_list(
    spark: SparkSession, path: str, source: str | None = None
) -> DataFrame:
    """Read watched routes from a JSON document with a ``lines`` array, or a directory of them.

    Routes are assigned to the feed ``source``, which defaults to each document's ``source`` field.
    """
    schema = "source string, lines array<struct<line string, direction int>>"
    documents_df = spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")
    return documents_df.select(
        F.coalesce(F.lit(source), "source").alias("source"), F.inline("lines")
    )


def _zones_by_name(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON object keyed by zone name, skipping entries without a center and radius."""
    return (
        spark.read.text(path, wholetext=True)
        .select(F.explode(F.from_json("value", "map<string, string>")))
        .select(
            F.from_json("value", schemas.ZONE_SCHEMA)
            .withField("zone", F.col("key"))
            .alias("member")
        )
        .select("member.*")
        .dropna(subset=["lat", "lon", "radius_m"])
    )
