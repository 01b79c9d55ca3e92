"""Measurement configuration, passed to jobs as arguments. Defaults are tuned for Sao Paulo."""

from dataclasses import dataclass, field
from datetime import timedelta

LOCAL_TIME_ZONE = "America/Sao_Paulo"

# Bucket prefix under which collectors write snapshots.
RAW_PREFIX = "raw/positions"

# Spark session settings used by the CLI. They never affect results.
SESSION_SETTINGS = {
    # Capturing the Python call site of every column operation doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch of a live table generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Clean up unreferenced checkpoints, since live tables create new ones in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


@dataclass(frozen=True)
class CleaningRules:
    """Validation thresholds for vehicle reports. All bounds are inclusive."""

    lat_range: tuple[float, float] = (-24.1, -23.3)
    lon_range: tuple[float, float] = (-47.0, -46.3)
    # How far a GPS fix's timestamp may lag or lead the run that collected it.
    max_age: timedelta = timedelta(minutes=5)
    max_lead: timedelta = timedelta(minutes=1)


@dataclass(frozen=True)
class RideRules:
    """Thresholds for detecting rides between two zones and sessionizing zone visits."""

    min_ride: timedelta = timedelta(minutes=5)
    max_ride: timedelta = timedelta(minutes=120)
    visit_gap: timedelta = timedelta(minutes=30)
    time_zone: str = LOCAL_TIME_ZONE

    @property
    def reach(self) -> timedelta:
        """Upper bound on a ride's exact duration, allowing for timestamps truncated to seconds."""
        return self.max_ride + timedelta(seconds=1)


@dataclass(frozen=True)
class MotionRules:
    """Thresholds for plausible bus movement between consecutive positions."""

    max_speed_kmh: float = 120.0
    # Movement can't be inferred across a time gap longer than this.
    max_step: timedelta = timedelta(minutes=5)
    # Movement up to this distance is treated as GPS jitter from a stationary bus.
    standing_m: float = 30.0
    # Minimum average speed over a full route, including stops.
    min_route_kmh: float = 10.0


@dataclass(frozen=True)
class Zone:
    """A circular geofence. The centre may be private, so it is omitted from ``repr`` and logs."""

    name: str
    lat: float = field(repr=False)
    lon: float = field(repr=False)
    radius_m: float


# The home zone is personal and is looked up by this name at run time; the park is public.
HOME = "home"
PARK = Zone("park", -23.5874, -46.6576, 1500.0)
