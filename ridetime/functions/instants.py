"""Timestamp arithmetic that is independent of the session time zone.

Spark's calendar functions interpret timestamps in the session time zone. These helpers work in
epoch microseconds instead, and always represent local times as ``timestamp_ntz``.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE = r"\d{4}-\d\d-\d\d"
_DATETIME_TO_MINUTE = rf"{_DATE}[T ]\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
# Accepted timestamp patterns, most common first, mapped to the SQL template that normalizes each.
_ISO_FORMATS = {
    rf"{_DATETIME_TO_MINUTE}:\d\dZ": "{}",
    _DATETIME_TO_MINUTE + _SECONDS + _OFFSET: "{}",
    _DATETIME_TO_MINUTE + _SECONDS: "concat({}, 'Z')",
    _DATETIME_TO_MINUTE + _OFFSET: "overlay({}, ':00', 17, 0)",
    _DATETIME_TO_MINUTE: "concat({}, ':00Z')",
    _DATE: "concat({}, 'T00:00:00Z')",
}
# Less common formats: no separators, a decimal comma, or hours only. Replacements apply in order.
_FALLBACK_TIME_PATTERN = r"(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?"
_FALLBACK_ISO_PATTERN = (
    rf"(\d{{4}})-?(\d\d)-?(\d\d)(?:[T ]{_FALLBACK_TIME_PATTERN}({_OFFSET})?)?"
)
_FALLBACK_REPLACEMENTS = {
    _FALLBACK_ISO_PATTERN: "$1-$2-$3T$4:$5:$6.$7\\0$8",
    r"(?<=[T:])(?=[:.])": "00",
    r"(\.\d+)\z": "$1Z",
}


def parse_iso_timestamp(text: str) -> Column:
    """Parse an ISO-8601 string column, assuming UTC if it has no offset. Invalid input yields null.

    A plain cast would use the session time zone and accept values like ``2019`` or ``12:30``.
    """
    return F.expr(_parse_timestamp_sql(text))


def parse_iso_timestamps(texts: str) -> Column:
    """Apply :func:`parse_iso_timestamp` to each element of an array."""
    return F.expr(f"transform({texts}, text -> {_parse_timestamp_sql('text')})")


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format ``ts`` as ISO-8601 with a ``+00:00`` offset, omitting microseconds if they are zero."""
    datetime_str = F.translate(to_local_time(ts).cast("string").substr(1, 19), " ", "T")
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction_str = F.when(micros == 0, "").otherwise(F.format_string(".%06d", micros))
    return F.concat(datetime_str, fraction_str, F.lit("+00:00"))


def to_micros(interval: timedelta) -> int:
    """Convert ``interval`` to microseconds."""
    return interval // timedelta(microseconds=1)


def add_interval(ts: Column | str, interval: timedelta) -> Column:
    """Add ``interval`` to the timestamp ``ts``."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(interval))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Return the fractional minutes from ``start`` to ``end``."""
    return elapsed_micros(start, end) / to_micros(MINUTE)


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating both to whole seconds first."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for every bigint."""
    divisor_col = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor_col), divisor_col)


def period_number(ts: Column | str, interval: timedelta) -> Column:
    """Return the number of whole periods of length ``interval`` between the epoch and ``ts``."""
    return floor_div(F.unix_micros(ts), to_micros(interval))


def period_start(number: Column, interval: timedelta) -> Column:
    """Return the start timestamp for a period number."""
    return F.timestamp_micros(number.cast("bigint") * to_micros(interval))


def floor_to(ts: Column | str, interval: timedelta) -> Column:
    """Truncate ``ts`` to a UTC ``interval`` boundary, such as a minute, quarter hour or hour."""
    return period_start(period_number(ts, interval), interval)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def to_local_time(ts: Column | str, time_zone: str = "UTC") -> Column:
    """Convert ``ts`` to a local ``timestamp_ntz`` in ``time_zone``."""
    utc_ts = F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch())
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_ts)


def from_local_time(local_ts: Column, time_zone: str) -> Column:
    """Convert a local ``timestamp_ntz`` in ``time_zone`` to an absolute timestamp."""
    utc_ts = F.convert_timezone(F.lit(time_zone), F.lit("UTC"), local_ts)
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), utc_ts))


def next_local_hour(ts: Column | str, hour: int, time_zone: str) -> Column:
    """Return the next occurrence of ``hour``:00 in ``time_zone``, strictly after ``ts``."""
    local_ts = to_local_time(ts, time_zone)
    date = F.date_add(local_ts.cast("date"), (F.hour(local_ts) >= hour).cast("int"))
    return from_local_time(
        F.timestamp_add("HOUR", F.lit(hour), date.cast("timestamp_ntz")), time_zone
    )


def day_type(local_ts: Column | str) -> Column:
    """Classify a local timestamp as ``weekend`` or ``weekday``, ignoring holidays."""
    days_since_monday = F.weekday(local_ts)
    return F.when(days_since_monday >= 5, "weekend").when(
        days_since_monday < 5, "weekday"
    )


def time_of_week(local_ts: Column | str) -> dict[str, Column]:
    """Derive ``day_type`` and ``hour_local`` from a local timestamp, for ``withColumns``."""
    return {"day_type": day_type(local_ts), "hour_local": F.hour(local_ts)}


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before ``date``."""
    return F.date_sub(date, F.weekday(date))


def ride_minutes(seconds: Column) -> Column:
    """Convert whole seconds to minutes, rounded half up to one decimal with exact integer math."""
    return floor_div(seconds + 3, 6) / 10


def to_tenths(minutes: Column | str) -> Column:
    """Convert one-decimal minutes to integer tenths, so that sums don't depend on row order."""
    value = F.col(minutes) if isinstance(minutes, str) else minutes
    return F.rint(value * 10).cast("bigint")


def _parse_timestamp_sql(text: str) -> str:
    cases = " ".join(
        rf"WHEN {text} RLIKE r'^{iso_pattern}\z' THEN {template.format(text)}"
        for iso_pattern, template in _ISO_FORMATS.items()
    )
    normalized = text
    for pattern, replacement in _FALLBACK_REPLACEMENTS.items():
        normalized = f"regexp_replace({normalized}, r'{pattern}', r'{replacement}')"
    cases += rf" WHEN {text} RLIKE r'^{_FALLBACK_ISO_PATTERN}\z' THEN {normalized}"
    return f"try_cast(CASE {cases} END AS timestamp_ltz)"


def _epoch() -> Column:
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'")
