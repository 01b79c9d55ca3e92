"""Explicit DDL schemas. Schema inference is never used, so feed drift cannot alter a table."""

# Source feed fields: p is the vehicle ID, a the accessibility flag, ta the GPS fix timestamp,
# py the latitude and px the longitude; hr is the feed's clock time and vs its list of vehicles.
REPORT_SCHEMA = "p string, a boolean, ta string, py double, px double"
RESPONSE_SCHEMA = f"hr string, vs array<struct<{REPORT_SCHEMA}>>"
POLL_SCHEMA = (
    "line string, direction int, code bigint, sign_main string, sign_secondary string, "
    f"requested_at string, error string, response struct<{RESPONSE_SCHEMA}>"
)
DOCUMENT_SCHEMA = f"run_at string, source string, lines array<struct<{POLL_SCHEMA}>>"

RAW_SNAPSHOT_SCHEMA = (
    f"source_file string, collector string, landed_at timestamp, {DOCUMENT_SCHEMA}"
)
# Read schema for cleaning reports: omits headsigns, request times and feed clock times.
PRUNED_SNAPSHOT_SCHEMA = RAW_SNAPSHOT_SCHEMA.replace(
    POLL_SCHEMA,
    "line string, direction int, code bigint, error string, "
    f"response struct<vs array<struct<{REPORT_SCHEMA}>>>",
)
# Read schema for counting reports. Spark can't automatically prune fields in nested arrays, so
# readers that don't need the report contents request only the smallest field.
MINIMAL_SNAPSHOT_SCHEMA = PRUNED_SNAPSHOT_SCHEMA.replace(REPORT_SCHEMA, "a boolean")
ZONE_SCHEMA = "zone string, lat double, lon double, radius_m double, priority int"

BRONZE_SCHEMA = (
    f"run_at timestamp, source string, lines array<struct<{POLL_SCHEMA}>>, "
    "source_file string, ingested_at timestamp"
)
POSITION_SCHEMA = (
    "line string, direction int, line_code bigint, vehicle string, accessible boolean, "
    "position_at timestamp, lat double, lon double, run_at timestamp, source_file string"
)
TRIP_SCHEMA = (
    "trip string, line string, direction int, vehicle string, departed_at timestamp, "
    "arrived_at timestamp, ride_minutes double, departed_local timestamp_ntz"
)
RIDE_TIME_STATS_SCHEMA = (
    "trip string, day_type string, hour_local int, "
    "trips bigint, p50_minutes double, p90_minutes double"
)

INPUT_SCHEMAS = {
    "raw_snapshots": RAW_SNAPSHOT_SCHEMA,
    "bucket_objects": "object_key string, modified_at timestamp, content binary",
    "landed_files": "file_path string, size_bytes bigint, copied_at timestamp",
    "collector_runs": "run_id bigint, collector string, source string, run_at timestamp",
    "poll_results": "run_id bigint, code bigint, requested_at timestamp, error string, body string",
    "ride_requests": "request_id bigint, asked_at timestamp, trip string",
    "line_registry": (
        "cl bigint, lt string, tl int, sl int, tp string, ts string, published_at timestamp"
    ),
    "watched_routes": "source string, line string, direction int",
    "geo_zones": ZONE_SCHEMA,
}

# A track is all reports from one vehicle for one line and direction. Key equality is null-safe.
TRACK_KEY = ("line", "direction", "vehicle")
POSITION_KEY = (*TRACK_KEY, "position_at")
# Grouping key for the published ride-time statistics.
BUCKET_KEY = ("trip", "day_type", "hour_local")
