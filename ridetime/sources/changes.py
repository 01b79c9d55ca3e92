"""Incremental table updates that minimize the amount of data written."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ridetime.relations import null_safe_join
from ridetime.sources.scratch import working_copies
from ridetime.sources.tables import Table


def apply_changes(table: Table, existing_df: DataFrame, new_df: DataFrame) -> None:
    """Replace ``existing_df``, a subset of the table's rows, with ``new_df``.

    Rows present in both inputs trigger no writes. Insert-only changes are appended; otherwise only
    the affected partitions are rewritten. Neither input may contain duplicate rows.
    """
    columns, change = table.columns, F.col("change")
    signed_rows = existing_df.select(*columns, F.lit(-1).alias("change")).union(
        new_df.select(*columns, F.lit(1))
    )
    net_changes = (
        signed_rows.groupBy(*columns)
        .agg(F.sum(change).alias("change"))
        .filter(change != 0)
    )
    observation = Observation()
    metrics = F.collect_set("partition").alias("partitions"), F.count_if(
        change < 0
    ).alias("removed")
    with working_copies(table.spark, "changes") as materialize:
        changes = materialize(
            table.with_partition(net_changes).observe(observation, *metrics)
        )
        partitions = observation.get["partitions"]
        inserts = changes.filter(change > 0).select(*columns)
        if observation.get["removed"]:
            unchanged_rows = null_safe_join(
                table.read(partitions), changes, columns, "anti"
            )
            table.rewrite(unchanged_rows.union(inserts), partitions)
        elif partitions:
            table.append(inserts)
