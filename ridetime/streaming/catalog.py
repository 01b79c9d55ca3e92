"""Registry of live table classes, keyed by CLI name."""

from ridetime.streaming.health import LiveCollectorAlerts, LiveFeedHealth
from ridetime.streaming.live import LiveTable
from ridetime.streaming.positions import (
    AppendedPositions,
    LatestPositions,
    MergedPositions,
)
from ridetime.streaming.trips import LiveRideTimes, LiveTrips, LiveTripStats
from ridetime.streaming.zones import LiveVisits, LiveZoneTraffic

LIVE_TABLES: dict[str, type[LiveTable]] = {
    "positions": AppendedPositions,
    "silver": MergedPositions,
    "latest-positions": LatestPositions,
    "visits": LiveVisits,
    "trips": LiveTrips,
    "gold": LiveTripStats,
    "ride-times": LiveRideTimes,
    "zone-traffic": LiveZoneTraffic,
    "feed-health": LiveFeedHealth,
    "alerts": LiveCollectorAlerts,
}
