"""Maintain the validity periods (SCD Type 2 history) of the provider's route codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.operators.routes import code_periods
from ridetime.schemas import INPUT_SCHEMAS
from ridetime.sources.changes import apply_changes
from ridetime.sources.scratch import checkpoint_df
from ridetime.sources.tables import TableSpec, Table

HISTORY = TableSpec(
    "Validity periods of route codes; valid_to is null while a code is current.",
    "line_number string, suffix int, direction int, code bigint, "
    "valid_from timestamp, valid_to timestamp",
    timed_by="valid_to",
)
EDITIONS = TableSpec(
    "Working table: the registry editions that the history has taken in.",
    INPUT_SCHEMAS["line_registry"],
    timed_by="published_at",
)


def rebuild(registry: DataFrame, table: str) -> DataFrame:
    """Rebuild the history table from all editions in ``registry`` and return it."""
    history_table = Table.redefine(registry.sparkSession, table, HISTORY)
    history_table.replace(code_periods(registry))
    Table.redefine(registry.sparkSession, f"{table}_editions", EDITIONS).replace(
        registry
    )
    return history_table.read()


def merge_editions(registry: DataFrame, table: str) -> DataFrame:
    """Close and open validity periods for new editions in ``registry``, and return the history.

    Applied editions are tracked in ``<table>_editions``, which makes the merge idempotent. If an
    edition arrives out of order, periods are recomputed from its publication time onwards.
    """
    history_table = Table.open(registry.sparkSession, table, HISTORY)
    editions_table = Table.open(registry.sparkSession, f"{table}_editions", EDITIONS)
    applied_editions = editions_table.read().select("published_at").distinct()
    new_editions = checkpoint_df(
        registry.select(*editions_table.columns).join(
            applied_editions, "published_at", "anti"
        )
    )
    earliest_micros = new_editions.agg(F.min(F.unix_micros("published_at"))).first()[0]
    if earliest_micros is not None:
        since = F.timestamp_micros(F.lit(earliest_micros))
        affected_periods = history_table.read().filter(
            F.coalesce("valid_to", since) >= since
        )
        editions = (
            editions_table.read()
            .filter(F.col("published_at") >= since)
            .unionByName(new_editions)
        )
        new_periods = code_periods(
            editions, still_open=affected_periods.filter(F.col("valid_from") < since)
        )
        apply_changes(history_table, affected_periods, new_periods)
        # Mark the editions as applied last, so that a run that fails earlier can be retried.
        editions_table.append(new_editions)
    return history_table.read()
