"""Input table readers and the preprocessing steps shared by most queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ridetime import schemas
from ridetime.config import RAW_PREFIX, Zone
from ridetime.jobs.daily import Storage
from ridetime.operators import cleaning, geofence, manifests
from ridetime.operators.trips import find_trips
from ridetime.sources.scratch import new_scratch_path
from ridetime.sources.settings import read_zones, ride_zones
from ridetime.sources.tables import create_scratch_database

# Root folder of the file listing in the landed_files table.
LISTED_LANDING = "/landing/positions"


class Inputs:
    """Reader for ``<folder>/<name>.parquet`` tables. Each call builds a new, uncached plan."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def table(self, name: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema or schemas.INPUT_SCHEMAS[name])
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def bucket_files(self) -> DataFrame:
        return manifests.bucket_manifest(self.table("bucket_objects"), RAW_PREFIX)

    def landed_files(self) -> DataFrame:
        return manifests.filter_under_folder(
            self.table("landed_files"), "file_path", LISTED_LANDING
        )

    def fetched_runs(self, routes: DataFrame | None = None) -> tuple[DataFrame, ...]:
        """Return unarchived runs, their poll results, the watched ``routes`` and the registry."""
        routes = self.table("watched_routes") if routes is None else routes
        runs = self.table("collector_runs")
        results = self.table("poll_results")
        return runs, results, routes, self.table("line_registry")

    def all_zones(self) -> DataFrame:
        return read_zones(self.spark, f"{self.folder}/geo_zones.parquet")

    @cached_property
    def zones(self) -> list[Zone]:
        """The home and park zones."""
        return ride_zones(self.all_zones())

    def snapshots(self) -> DataFrame:
        return cleaning.parse_run_timestamps(self.table("raw_snapshots"))

    def outlines(self) -> DataFrame:
        """Read snapshots with the minimal schema needed to count their reports."""
        return cleaning.parse_run_timestamps(
            self.table("raw_snapshots", schemas.MINIMAL_SNAPSHOT_SCHEMA)
        )

    def reports(self) -> DataFrame:
        return cleaning.valid_reports(self.snapshots())

    def positions(self) -> DataFrame:
        return cleaning.clean_positions(self.snapshots())

    def points(self) -> DataFrame:
        return cleaning.track_points(self.snapshots())

    def sightings(self) -> DataFrame:
        return geofence.sightings(self.points(), self.zones)

    def trips(self) -> DataFrame:
        return find_trips(self.points(), self.zones)


def scratch_table(spark: SparkSession, name: str) -> str:
    """Create a scratch database and return the qualified name for table ``name`` in it."""
    return f"{create_scratch_database(spark, name)}.{name}"


def scratch_storage(spark: SparkSession) -> Storage:
    """Return empty scratch storage for the daily refresh."""
    root = new_scratch_path(spark, "daily")
    return Storage(root, database=root.rpartition("/")[2])
