"""Map public line names to the provider's route codes, which change between registry editions.

In the registry, ``lt`` is the line number, ``tl`` its suffix, ``sl`` the direction, ``cl`` the
code, and ``tp`` and ``ts`` the headsigns. Rows sharing a ``published_at`` form a complete edition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridetime.functions.documents import count_entries
from ridetime.functions.instants import DAY, period_number
from ridetime.functions.names import split_line_name
from ridetime.operators.cleaning import explode_polls
from ridetime.relations import broadcast_if_small

ROUTE_KEY = ("source", "line", "direction")
CODED_ROUTE_KEY = ("line_number", "suffix", "direction", "code")
_JOIN_KEYS = ["line_number", "suffix_text", "direction"]


def route_names(routes: DataFrame) -> DataFrame:
    """Return each feed's distinct watched lines, numbered in the order a collector requests them.

    Each row includes the line number, the suffix and the count of watched ``directions``.
    """
    number, suffix = split_line_name(F.col("line"))
    by_line = routes.dropna(subset="line").groupBy("source", "line")
    return by_line.agg(
        F.count_distinct("direction").cast("int").alias("directions")
    ).select(
        "source",
        "line",
        F.row_number()
        .over(Window.partitionBy("source").orderBy("line"))
        .alias("lookup_order"),
        number.alias("line_number"),
        suffix.alias("suffix"),
        "directions",
    )


def editions(registry: DataFrame) -> DataFrame:
    """Return each edition's zero-based ``edition_no``, ``published_at`` and ``superseded_at``."""
    numbered = _edition_times(registry).select(
        "times", F.posexplode("times").alias("edition_no", "published_at")
    )
    next_published_at = F.get("times", F.col("edition_no") + 1)
    return numbered.withColumn("superseded_at", next_published_at).drop("times")


def resolve_codes(routes: DataFrame, registry: DataFrame) -> DataFrame:
    """Join each watched route to the code and headsigns of every matching registry row."""
    matched = _watched_routes(routes).join(_registry_routes(registry), _JOIN_KEYS)
    return matched.select(
        "published_at", *ROUTE_KEY, "code", "sign_main", "sign_secondary"
    )


def missing_routes(routes: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per watched route and registry edition that doesn't list it."""
    route_editions = (
        _watched_routes(routes)
        .join(_registry_routes(registry), _JOIN_KEYS, "left")
        .groupBy(*ROUTE_KEY)
        .agg(F.collect_set("published_at").alias("listed_in"))
    )
    missing_editions = F.array_except(_edition_times(registry).scalar(), "listed_in")
    missing_by_route = route_editions.select(
        *ROUTE_KEY, missing_editions.alias("missing")
    )
    return missing_by_route.select(
        F.explode("missing").alias("published_at"), *ROUTE_KEY
    )


def with_edition(runs: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``published_at`` of the edition in effect at ``run_at``, dropping unmatched runs.

    This as-of join is implemented as an equi-join with a calendar of each day's editions. Runs
    after the end of the calendar are joined to its last day.
    """
    first_day = period_number("published_at", DAY)
    last_day = F.coalesce(period_number("superseded_at", DAY), first_day)
    calendar = editions(registry).select(
        "published_at",
        "superseded_at",
        F.explode(F.sequence(first_day, last_day)).alias("day"),
    )
    max_calendar_day = registry.agg(F.max(first_day)).scalar()
    run_at = F.col("run_at")
    return (
        runs.select(
            "*", F.least(period_number(run_at, DAY), max_calendar_day).alias("day")
        )
        .join(broadcast_if_small(calendar), "day")
        .filter(run_at >= F.col("published_at"))
        .filter(F.col("superseded_at").isNull() | (run_at < F.col("superseded_at")))
        .drop("day", "superseded_at")
    )


def outdated_code_polls(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Summarise polls of codes not in the registry at run time, per collector, route and code."""
    poll_keys = ["line", "direction", "code"]
    polls = with_edition(explode_polls(snapshots, *poll_keys, "response.vs"), registry)
    aggs = [
        F.sum("polls").alias("polls"),
        F.sum("reports").alias("reports"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
    poll_metrics = {
        "polls": F.lit(1),
        "reports": count_entries("vs"),
        "first_at": F.col("run_at"),
        "last_at": F.col("run_at"),
    }
    per_edition = (
        polls.dropna(subset=poll_keys)
        .withColumns(poll_metrics)
        .groupBy("collector", *poll_keys, "published_at")
        .agg(*aggs)
    )
    outdated = _split_line_names(per_edition).join(
        _registry_routes(registry), [*_JOIN_KEYS, "code", "published_at"], "left_anti"
    )
    return outdated.groupBy("collector", *poll_keys).agg(*aggs)


def code_periods(registry: DataFrame, still_open: DataFrame | None = None) -> DataFrame:
    """Merge consecutive editions that list the same route and code into validity periods.

    ``still_open`` holds the open periods from earlier editions. Each is extended or closed by
    treating it as a row of an extra edition just before the first one in ``registry``.
    """
    numbered_editions = editions(registry)
    listings = (
        _registry_routes(registry)
        .select(*CODED_ROUTE_KEY, "published_at")
        .dropna()
        .distinct()
        .join(numbered_editions, "published_at")
        .select(
            *CODED_ROUTE_KEY, "edition_no", F.col("published_at").alias("valid_from")
        )
    )
    if still_open is not None:
        open_listings = still_open.select(
            *CODED_ROUTE_KEY, F.lit(-1).alias("edition_no"), "valid_from"
        )
        listings = listings.unionByName(open_listings)

    # Gaps and islands: edition_no minus the row number is constant across consecutive editions.
    window = Window.partitionBy(*CODED_ROUTE_KEY).orderBy("edition_no")
    return (
        listings.withColumn("run", F.col("edition_no") - F.row_number().over(window))
        .groupBy(*CODED_ROUTE_KEY, "run")
        .agg(
            F.min("valid_from").alias("valid_from"),
            (F.max("edition_no") + 1).alias("edition_no"),
        )
        .join(numbered_editions, "edition_no", "left")
        .select(*CODED_ROUTE_KEY, "valid_from", F.col("published_at").alias("valid_to"))
    )


def _edition_times(registry: DataFrame) -> DataFrame:
    return registry.agg(F.sort_array(F.collect_set("published_at")).alias("times"))


def _split_line_names(df: DataFrame) -> DataFrame:
    number, suffix = split_line_name(F.col("line"))
    return df.withColumns({"line_number": number, "suffix_text": suffix})


def _watched_routes(routes: DataFrame) -> DataFrame:
    return _split_line_names(routes.select(*ROUTE_KEY).distinct())


def _registry_routes(registry: DataFrame) -> DataFrame:
    renames = {
        "lt": "line_number",
        "tl": "suffix",
        "sl": "direction",
        "cl": "code",
        "tp": "sign_main",
        "ts": "sign_secondary",
    }
    # Suffixes are compared as strings, so a watched "010" does not match the registry's 10.
    return registry.withColumn(
        "suffix_text", F.col("tl").cast("string")
    ).withColumnsRenamed(renames)
