"""Multiplicative effects model for durations, with factors such as line and hour.

Effects are fitted sequentially, each to the residuals of the previous stages, as in Tukey's median
polish. Medians minimise the absolute error and are robust to spurious rides in the data. Durations
are represented as scaled integer logarithms, so each median is computed exactly from mergeable
counts of a few thousand values and the fit is independent of row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetime.relations import broadcast_by_size, null_safe_join, total_bytes
from ridetime.sources.scratch import lookup_table
from ridetime.sources.tables import Table

Factors = Sequence[Sequence[str]]

# One log unit is 0.001 on the natural log scale, or 0.1% of a duration.
_LOG_SCALE = 1000
# Shrinkage pseudo-count: each level is treated as having this many extra examples with no effect.
_PRIOR_EXAMPLES = 4


def to_log_units(duration: Column) -> Column:
    return F.rint(F.log(duration) * _LOG_SCALE).cast("bigint")


def from_log_units(log_units: Column) -> Column:
    return F.exp(log_units / _LOG_SCALE)


def clamp_and_round(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]`` and round to two decimals, preserving nulls."""
    return F.round(
        F.when(value < low, low).when(value > high, high).otherwise(value), 2
    )


@dataclass(frozen=True)
class Effects:
    """An intercept ``base`` (null without examples) and each factor's ``effect`` per level."""

    base: int | None
    stages: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(cls, examples: DataFrame, target: Column, factors: Factors) -> Effects:
        """Fit ``target``, in log units. Each factor is a list of columns and requires one pass."""
        median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY residual)")
        base = (
            examples.select(target.alias("residual"))
            .agg(median.cast("bigint"))
            .first()[0]
        )
        model = cls(base)
        for columns in factors:
            shrunk_median = median * F.count("*") / (F.count("*") + _PRIOR_EXAMPLES)
            residuals = model.apply(examples).withColumn(
                "residual", target - F.col("expected")
            )
            stage = residuals.groupBy(*columns).agg(
                F.rint(shrunk_median).cast("bigint").alias("effect")
            )
            model = cls(base, (*model.stages, lookup_table(stage)))
        return model

    @classmethod
    def load(cls, table: Table, factors: Factors) -> Effects:
        """Load the model that :meth:`store` wrote to ``table``."""
        stored = table.read()
        base_effect = F.max(F.when(F.col("stage") == 0, F.col("effect")))
        base, size_bytes = stored.agg(base_effect, total_bytes()).first()
        stages = (
            stored.filter(F.col("stage") == stage_index).select(*columns, "effect")
            for stage_index, columns in enumerate(factors, start=1)
        )
        return cls(
            base, tuple(broadcast_by_size(stage, size_bytes) for stage in stages)
        )

    def store(self, table: Table) -> None:
        """Overwrite ``table``, whose schema has ``stage``, ``effect`` and all factor columns."""
        base = F.lit(self.base).cast("bigint").alias("effect")
        stages = [table.spark.range(1, numPartitions=1).select(base), *self.stages]
        indexed_stages = (
            df.withColumn("stage", F.lit(i)) for i, df in enumerate(stages)
        )
        table.replace(
            reduce(
                lambda a, b: a.unionByName(b, allowMissingColumns=True), indexed_stages
            )
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``expected``, in log units. Levels not seen in training have no effect."""
        df = df.withColumn("expected", F.lit(self.base).cast("bigint"))
        with_effect = F.col("expected") + F.coalesce("effect", F.lit(0))
        for stage in self.stages:
            joined = null_safe_join(df, stage, stage.drop("effect").columns, "left")
            df = joined.withColumn("expected", with_effect).drop("effect")
        return df
