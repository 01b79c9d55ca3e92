"""Live tables of zone visits and zone traffic."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.config import CleaningRules
from ridetime.functions.fingerprints import fingerprint
from ridetime.functions.instants import HOUR, QUARTER_HOUR, floor_to, period_number
from ridetime.operators.cleaning import deduplicate, drop_missing_vehicle_ids
from ridetime.operators.geofence import containing_zones, sightings
from ridetime.operators.sequences import sessionize_events, sessionize
from ridetime.relations import cached, isin_integers, null_safe_join
from ridetime.schemas import TRACK_KEY, ZONE_SCHEMA
from ridetime.sources.changes import apply_changes
from ridetime.sources.scratch import lookup_table
from ridetime.sources.tables import TableSpec, date_partitions_for_hours
from ridetime.streaming.merges import insert_new, touched_hours
from ridetime.streaming.positions import LiveReportTable
from ridetime.streaming.trips import LiveSightingTable

PRESENCE = TableSpec(
    "Working table: which vehicles were in which zone in each quarter of an hour.",
    "zone string, window_start timestamp, vehicle string",
    timed_by="window_start",
)

_WINDOW_KEY = ["zone", "window_start"]
_PART_FIELDS = ("hour", "started_at", "ended_at", "sightings")


class LiveVisits(LiveSightingTable):
    """Sessionized zone visits that are extended, merged and split as sightings arrive.

    Visit duration is unbounded, so each row also stores ``parts``, one partial session per UTC
    hour. A batch recomputes the parts for the affected hours and merges them with the stored parts
    for the other hours. The earlier sightings of a long visit are never rescanned.
    """

    layout = TableSpec(
        "Consecutive sightings of a track in one zone.",
        "line string, direction int, vehicle string, zone string, entered_at timestamp, "
        "left_at timestamp, sightings bigint, parts array<struct<"
        "hour bigint, started_at timestamp, ended_at timestamp, sightings bigint>>",
        timed_by="left_at",
        hourly=True,
    )

    def revise(self, track_ranges: DataFrame, hours: list[int]) -> None:
        first_hour = period_number("first_at", HOUR)
        last_hour = period_number("last_at", HOUR)
        is_affected = F.col("hour").between(first_hour, last_hour) & isin_integers(
            "hour", hours
        )
        logged = self.deciding_copies(hours).withColumn(
            "hour", period_number("position_at", HOUR)
        )
        new_parts = self._parts(
            null_safe_join(logged, track_ranges, TRACK_KEY, "semi", is_affected)
        )

        # Visits more than the visit gap away from their track's affected hours cannot change.
        gap_hours = math.ceil(self.riding.visit_gap / HOUR)
        entry_hour = period_number("entered_at", HOUR)
        exit_hour = period_number("left_at", HOUR)
        candidates = self.table.read(
            self.table.partitions(
                since=date_partitions_for_hours([hours[0] - gap_hours])[0]
            )
        )
        is_near = (exit_hour >= first_hour - gap_hours) & (
            entry_hour <= last_hour + gap_hours
        )
        stored = null_safe_join(candidates, track_ranges, TRACK_KEY, "inner", is_near)
        old_parts = (
            stored.drop("sightings").select("*", F.inline("parts")).filter(~is_affected)
        )
        parts = old_parts.select(*new_parts.columns).union(new_parts)
        apply_changes(self.table, stored, self._join_up(parts))

    def read(self) -> DataFrame:
        return super().read().drop("parts")

    def _parts(self, reports: DataFrame) -> DataFrame:
        events = sightings(deduplicate(reports), self.zones)
        gap = self.riding.visit_gap
        return sessionize_events(
            events, ["hour", *TRACK_KEY], "position_at", "sightings", ["zone"], gap
        )

    def _join_up(self, parts: DataFrame) -> DataFrame:
        aggs = [
            F.sum("sightings").alias("sightings"),
            F.sort_array(F.flatten(F.collect_list("parts"))).alias("parts"),
        ]
        intervals = parts.withColumn("parts", F.array(F.struct(*_PART_FIELDS)))
        visits = sessionize(intervals, TRACK_KEY, ["zone"], self.riding.visit_gap, aggs)
        return visits.withColumnsRenamed(
            {"started_at": "entered_at", "ended_at": "left_at"}
        )


class LiveZoneTraffic(LiveReportTable):
    """Exact distinct bus counts per 15-minute window for each zone in a zones table."""

    layout = TableSpec(
        "Distinct vehicles per zone and quarter of an hour.",
        "zone string, window_start timestamp, vehicles bigint",
        timed_by="window_start",
        hourly=True,
    )

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        zones: DataFrame,
        cleaning: CleaningRules = CleaningRules(),
    ):
        super().__init__(spark, name, cleaning)
        self.zones = zones

    def settings(self) -> tuple:
        return (
            *super().settings(),
            self.zones.agg(F.sum(fingerprint(ZONE_SCHEMA))).first()[0],
        )

    def _open_working_tables(self, name: str) -> None:
        self.presence = self._open(f"{name}_presence", PRESENCE)

    def changes(self, snapshots: DataFrame) -> DataFrame:
        zone_matches = containing_zones(
            drop_missing_vehicle_ids(super().changes(snapshots)), self.zones
        )
        window_start = floor_to("position_at", QUARTER_HOUR)
        return zone_matches.select(
            "zone", window_start.alias("window_start"), "vehicle"
        )

    def apply(self, batch: DataFrame) -> None:
        with cached(batch.distinct()) as incoming:
            if not (hours := touched_hours(incoming, "window_start")):
                return
            insert_new(self.presence, incoming, self.presence.columns, hours)
            affected_windows = lookup_table(incoming.select(*_WINDOW_KEY).distinct())
        presence = self.presence.read_hours(hours).join(
            affected_windows, _WINDOW_KEY, "semi"
        )
        counts = presence.groupBy(*_WINDOW_KEY).agg(F.count("*").alias("vehicles"))
        stored = self.table.read_hours(hours).join(
            affected_windows, _WINDOW_KEY, "semi"
        )
        apply_changes(self.table, stored, counts)
