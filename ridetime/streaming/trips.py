"""Live tables of trips and the statistics derived from them."""

import math
from abc import abstractmethod
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.config import CleaningRules, RideRules, Zone
from ridetime.functions.instants import (
    HOUR,
    floor_to,
    period_number,
    add_interval,
    time_of_week,
    to_local_time,
)
from ridetime.jobs.gold import STATS, TRIPS
from ridetime.operators.cleaning import POINT_COLUMNS, deduplicate
from ridetime.operators.copies import IS_STORED
from ridetime.operators.geofence import zone_of
from ridetime.operators.quantiles import merge_histogram_quantiles, ride_histogram
from ridetime.operators.ride_stats import sliding_ride_times, with_calendar
from ridetime.operators.trips import find_trips
from ridetime.relations import cached, isin_integers, null_safe_join, create_small_df
from ridetime.schemas import BUCKET_KEY, TRACK_KEY
from ridetime.sources.changes import apply_changes
from ridetime.sources.scratch import lookup_table
from ridetime.sources.tables import UTC_DATE, UTC_HOUR, TableSpec, Table
from ridetime.streaming.merges import (
    deduplicate_incoming,
    compact_past_dates,
    count_rows_by_hour,
    expand_hours,
)
from ridetime.streaming.positions import LiveReportTable

REPORT_LOG = TableSpec(
    "Working table: each position so far, and the later copies that take precedence over it.",
    "line string, direction int, vehicle string, position_at timestamp, "
    "lat double, lon double, run_at timestamp, sighted boolean",
    timed_by="position_at",
)
HOURLY_HISTOGRAMS = TableSpec(
    "Working table: the number of rides per UTC hour, bucket and ride time.",
    "hour timestamp, trip string, day_type string, hour_local int, "
    "ride_minutes double, trips bigint",
    timed_by="hour",
)
SLIDING_WINDOWS = TableSpec(
    "Ride times by arrival, over the hour that starts at window_start.",
    "window_start timestamp, trip string, trips bigint, p50_minutes double, p90_minutes double",
    timed_by="window_start",
)

# Keep pages small so scans can skip them. Task size is bounded, so a log file holds a few thousand
# rows per hour of its date, and Parquet's default of 20,000 would put many hours in one page.
_ROWS_PER_PAGE = 2000


class ReportLog(Table):
    """The report log backing a :class:`LiveSightingTable`.

    ``sighted`` is true if the report, or any duplicate known when it was logged, is inside a zone.
    It is null in rows written before the column was added, any of which may be a sighting.

    Sighted rows are sorted first in each file, so scans that filter on them skip the other pages.
    """

    def _register(self) -> None:
        super()._register()
        if "sighted" not in self.spark.table(self.name).columns:
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS (sighted boolean)")

    def _in_order(self, df: DataFrame, grouped: bool) -> DataFrame:
        sort_keys = UTC_DATE, F.desc("sighted"), UTC_HOUR
        return super()._in_order(df, grouped).sortWithinPartitions(*sort_keys)

    def _insert(self, mode: str, option: str, df: DataFrame) -> None:
        page_limit_option = f"'parquet.page.row.count.limit' = '{_ROWS_PER_PAGE}'"
        super()._insert(mode, f"{option}, {page_limit_option}", df)


class LiveSightingTable(LiveReportTable):
    """Base class for live tables derived from zone sightings, which late data may revise.

    Reports outside the zones are logged too, because a position's top-ranked report may be outside
    a zone while a duplicate is inside. A report is logged only if it outranks the ones already
    logged, which are then ignored on read. The log is therefore append-only and idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        zones: Sequence[Zone],
        cleaning: CleaningRules = CleaningRules(),
        ride_rules: RideRules = RideRules(),
    ):
        super().__init__(spark, name, cleaning)
        self.zones, self.riding = zones, ride_rules

    def settings(self) -> tuple:
        geofences = [
            (zone.name, zone.lat, zone.lon, float(zone.radius_m)) for zone in self.zones
        ]
        return *super().settings(), geofences, self.riding

    def _open_working_tables(self, name: str) -> None:
        self.reports = ReportLog.open(self.spark, f"{name}_reports", REPORT_LOG)
        self._tables.append(self.reports)

    def changes(self, snapshots: DataFrame) -> DataFrame:
        return super().changes(snapshots).select(*POINT_COLUMNS, "run_at")

    def apply(self, batch: DataFrame) -> None:
        with cached(batch):
            if not (hourly_counts := count_rows_by_hour(batch)):
                return
            track_ranges = self._log(batch, hourly_counts)
        hours = sorted(hourly_counts)
        self.revise(track_ranges, hours)
        compact_past_dates(self.reports, hours)

    @abstractmethod
    def revise(self, track_ranges: DataFrame, hours: list[int]) -> None:
        """Recompute the rows that a batch may have changed.

        The batch's positions fall in ``hours``. ``track_ranges`` holds, per track, the time range
        (``first_at`` to ``last_at``) of the positions that may have changed a sighting.
        """

    def deciding_copies(self, hours: list[int]) -> DataFrame:
        """Read the logged in-zone reports in ``hours`` and any duplicates that may outrank them.

        A position whose reports are all outside the zones cannot affect a sighting.
        """
        return (
            self.reports.read_hours(hours)
            .filter("sighted OR sighted IS NULL")
            .drop("sighted")
        )

    def _log(self, batch: DataFrame, hourly_counts: Counter[int]) -> DataFrame:
        """Log a batch and return, per track, the time range of positions with an in-zone report.

        The log retains superseded reports, so the ranges cover newly retracted sightings and are
        the same when a batch is replayed. Buses between zones need no further processing.
        """
        rank = F.struct("run_at", "lat", "lon")
        aggs = {
            "logged": F.min(F.when(F.col(IS_STORED), rank)),
            "sighted": F.max(zone_of(self.zones).isNotNull()),
        }
        incoming = deduplicate_incoming(
            self.reports, batch, hourly_counts, batch.columns, **aggs
        )
        is_new = F.isnull("logged") | (rank < F.col("logged"))
        bounds = F.min("position_at").alias("first_at"), F.max("position_at").alias(
            "last_at"
        )
        with cached(incoming.withColumn("is_new", is_new).drop("logged")) as flagged:
            # Materialize first: writing to the log invalidates cached data derived from it.
            track_ranges = lookup_table(
                flagged.filter("sighted").groupBy(*TRACK_KEY).agg(*bounds)
            )
            self.reports.append(flagged.filter("is_new"), grouped=True)
        return track_ranges


class LiveTrips(LiveSightingTable):
    """The trips table, with rows inserted, updated and deleted as positions arrive.

    A position can only affect trips on its own track that departed at most the maximum ride
    duration before it. Only that time range is recomputed for each track.
    """

    layout = TRIPS

    @property
    def reach_hours(self) -> int:
        """The maximum number of hour boundaries between a ride's departure and arrival."""
        return math.ceil(self.riding.max_ride / HOUR)

    def revise(self, track_ranges: DataFrame, hours: list[int]) -> None:
        departure_hours = expand_hours(hours, before=self.reach_hours)
        since = add_interval("first_at", -self.riding.reach)
        is_needed = F.col("position_at").between(
            since, add_interval("last_at", self.riding.reach)
        )
        is_affected = F.col("departed_at").between(since, F.col("last_at"))

        logged = self.deciding_copies(
            expand_hours(departure_hours, after=self.reach_hours)
        )
        positions = deduplicate(
            null_safe_join(logged, track_ranges, TRACK_KEY, "semi", is_needed)
        )
        recomputed = _filter_to_hours(
            find_trips(positions, self.zones, self.riding),
            "departed_at",
            departure_hours,
        )
        stored, updated = (
            null_safe_join(trips, track_ranges, TRACK_KEY, "semi", is_affected)
            for trips in (self.table.read_hours(departure_hours), recomputed)
        )
        apply_changes(self.table, stored, updated)
        compact_past_dates(self.table, departure_hours)
        self.trips_changed(departure_hours)

    def trips_changed(self, departure_hours: list[int]) -> None:
        """Hook called after each batch with the departure hours whose trips may have changed."""


class LiveTripStats(LiveTrips):
    """:class:`LiveTrips` that also maintains ride-time statistics, by default in ``<name>_stats``.

    Percentiles are computed by merging hourly histograms, so historical trips are never rescanned.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        zones: Sequence[Zone],
        cleaning: CleaningRules = CleaningRules(),
        ride_rules: RideRules = RideRules(),
        stats: str | None = None,
    ):
        super().__init__(spark, name, zones, cleaning, ride_rules)
        self.histograms = self._open(f"{name}_histograms", HOURLY_HISTOGRAMS)
        self.stats = self._open(stats or f"{name}_stats", STATS)

    def trips_changed(self, departure_hours: list[int]) -> None:
        rides = with_calendar(self.table.read_hours(departure_hours))
        counts = ride_histogram(
            rides, [floor_to("departed_at", HOUR).alias("hour"), *BUCKET_KEY]
        )
        apply_changes(
            self.histograms, self.histograms.read_hours(departure_hours), counts
        )
        compact_past_dates(self.histograms, departure_hours)

        is_affected = self._overlaps(departure_hours)
        updated = merge_histogram_quantiles(
            self.histograms.read().filter(is_affected), BUCKET_KEY, [50, 90]
        )
        apply_changes(self.stats, self.stats.read().filter(is_affected), updated)

    def _overlaps(self, hours: list[int]) -> Column:
        """Build a predicate for the local-time buckets that overlap any of the UTC ``hours``.

        Both ends of each hour are checked because some time zones have fractional-hour offsets.
        """
        bounds = [(hour * 3600 + second,) for hour in hours for second in (0, 3599)]
        local_time = to_local_time(F.timestamp_seconds("second"), self.riding.time_zone)
        times = create_small_df(self.spark, bounds, "second bigint").withColumns(
            time_of_week(local_time)
        )
        bucket = F.concat_ws(" ", "day_type", "hour_local")
        return bucket.isin({name for (name,) in times.select(bucket).collect()})


class LiveRideTimes(LiveTrips):
    """:class:`LiveTrips` plus ride times over one-hour sliding windows, in ``<name>_windows``."""

    def _open_working_tables(self, name: str) -> None:
        super()._open_working_tables(name)
        self.windows = self._open(f"{name}_windows", SLIDING_WINDOWS)

    def trips_changed(self, departure_hours: list[int]) -> None:
        # A ride belongs to every window that starts in the hour leading up to its arrival.
        start_hours = expand_hours(departure_hours, 1, self.reach_hours)
        rides = self.table.read_hours(expand_hours(start_hours, self.reach_hours, 1))
        windows = _filter_to_hours(
            sliding_ride_times(rides), "window_start", start_hours
        )
        apply_changes(self.windows, self.windows.read_hours(start_hours), windows)

    def read(self) -> DataFrame:
        return self.windows.read()


def _filter_to_hours(df: DataFrame, time_col: str, hours: list[int]) -> DataFrame:
    return df.withColumn("hour", period_number(time_col, HOUR)).filter(
        isin_integers("hour", hours)
    )
