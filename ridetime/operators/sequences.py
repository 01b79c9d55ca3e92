"""Ordered computations over keyed time series that stay parallel under key skew.

A window partitioned by key alone sends all rows of a key to one task, and some keys are hot: the
reports without a vehicle id form a single track, and one collector may write most of the files.
Every window here is therefore partitioned by key *and time slice*, and results are kept exact
across slice boundaries in one of two ways:

* when the lookback or lookahead is bounded, rows near a boundary are replicated to the adjacent
  slice (:func:`slice_with_overlap`);
* otherwise at most two rows per slice go through a second window, whose size is bounded by the
  time range instead of the row count (:func:`with_lag_lead`, :func:`with_running_aggregates`,
  :func:`sessionize`).
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridetime.functions.instants import (
    HOUR,
    elapsed_micros,
    to_micros,
    period_number,
    add_interval,
)

SLICE = "_slice"
IS_OWN_ROW = "_own"
_IS_FIRST_IN_SLICE = "_opens_slice"
_IS_LAST_IN_SLICE = "_closes_slice"


def slice_with_overlap(
    df: DataFrame,
    time_col: str,
    before: timedelta = timedelta(),
    after: timedelta = timedelta(),
) -> DataFrame:
    """Assign rows to time slices, replicating those up to ``before`` or ``after`` each slice.

    Adds ``SLICE`` to partition by, and ``IS_OWN_ROW``, which is true for exactly one copy of each
    row. Slices are sized so that replication increases the row count by at most a third.
    """
    span = max(HOUR, 3 * (before + after))
    first_slice, last_slice = (
        period_number(add_interval(time_col, offset), span)
        for offset in (-after, before)
    )
    sliced_df = df.withColumn(SLICE, F.explode(F.sequence(first_slice, last_slice)))
    return sliced_df.withColumn(
        IS_OWN_ROW, F.col(SLICE) == period_number(time_col, span)
    )


def slice_with_previous_row(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str] = ()
) -> DataFrame:
    """Assign rows to time slices, replicating each key's last preceding row regardless of its age.

    Adds ``SLICE`` and ``IS_OWN_ROW``. The replicated row keeps only ``keys``, ``time_col`` and
    ``value_cols``.
    """
    sliced_df = df.withColumn(SLICE, period_number(time_col, HOUR))
    latest_aggs = [
        F.max(time_col).alias(time_col),
        *(F.max_by(name, time_col).alias(name) for name in value_cols),
    ]
    next_slice = F.lead(SLICE).over(Window.partitionBy(*keys).orderBy(SLICE))
    replicated_df = (
        sliced_df.groupBy(*keys, SLICE).agg(*latest_aggs).withColumn(SLICE, next_slice)
    )
    replicated_df = replicated_df.filter(F.isnotnull(SLICE)).withColumn(
        IS_OWN_ROW, F.lit(False)
    )
    return sliced_df.withColumn(IS_OWN_ROW, F.lit(True)).unionByName(
        replicated_df, allowMissingColumns=True
    )


def with_bounded_lag(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: timedelta,
    previous: Mapping[str, str],
) -> DataFrame:
    """Add lag columns per key, null where the previous row is more than ``max_gap`` earlier.

    ``previous`` maps output columns to source columns. ``time_col`` must be unique within a key.
    """
    slice_window = Window.partitionBy(SLICE, *keys).orderBy(time_col)
    within_max_gap = elapsed_micros(
        F.lag(time_col).over(slice_window), time_col
    ) <= to_micros(max_gap)
    lag_cols = {
        name: F.when(within_max_gap, F.lag(source).over(slice_window))
        for name, source in previous.items()
    }
    sliced_df = slice_with_overlap(df, time_col, before=max_gap)
    return sliced_df.withColumns(lag_cols).filter(IS_OWN_ROW).drop(SLICE, IS_OWN_ROW)


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
    span: timedelta = HOUR,
) -> DataFrame:
    """Add lag and lead columns per key, with no limit on the time gap.

    ``previous`` and ``following`` map output columns to source columns. ``time_col`` must be
    unique within a key.
    """
    offset_specs = [
        (name, F.lag(source), _IS_FIRST_IN_SLICE)
        for name, source in (previous or {}).items()
    ]
    offset_specs += [
        (name, F.lead(source), _IS_LAST_IN_SLICE)
        for name, source in (following or {}).items()
    ]

    slice_window = Window.partitionBy(SLICE, *keys).orderBy(time_col)
    windowed_df = df.withColumn(SLICE, period_number(time_col, span)).withColumns(
        {
            **{name: expr.over(slice_window) for name, expr, _ in offset_specs},
            _IS_FIRST_IN_SLICE: F.lag(time_col).over(slice_window).isNull(),
            _IS_LAST_IN_SLICE: F.lead(time_col).over(slice_window).isNull(),
        }
    )

    cross_slice_window = Window.partitionBy(*keys).orderBy(time_col)
    is_boundary = F.col(_IS_FIRST_IN_SLICE) | F.col(_IS_LAST_IN_SLICE)
    boundary_df = windowed_df.filter(is_boundary).withColumns(
        {
            name: F.when(F.col(boundary_flag), expr.over(cross_slice_window)).otherwise(
                F.col(name)
            )
            for name, expr, boundary_flag in offset_specs
        }
    )
    return (
        windowed_df.filter(~is_boundary)
        .unionByName(boundary_df)
        .drop(SLICE, _IS_FIRST_IN_SLICE, _IS_LAST_IN_SLICE)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, tuple[Callable[[str], Column], str]],
    inclusive: bool = True,
    backwards: bool = False,
    span: timedelta = HOUR,
) -> DataFrame:
    """Add running aggregates per key, in time order or in reverse if ``backwards``.

    ``aggregates`` maps each output column to ``F.sum``, ``F.min`` or ``F.max`` and a source column.
    Each slice is seeded with one extra row holding the aggregate of the preceding slices.
    ``time_col`` must be unique within a key.
    """
    sort_order = F.desc_nulls_first if backwards else F.asc_nulls_first
    sliced_df = df.withColumns(
        {
            SLICE: period_number(time_col, span),
            **{name: F.col(source) for name, (_, source) in aggregates.items()},
        }
    )
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}

    preceding_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(sort_order(SLICE))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_df = (
        sliced_df.groupBy(*keys, SLICE)
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .withColumns(
            {
                name: expr.over(preceding_slices_window)
                for name, expr in agg_exprs.items()
            }
        )
    )

    running_window = (
        Window.partitionBy(SLICE, *keys)
        .orderBy(sort_order(time_col))
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        sliced_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(running_window) for name, expr in agg_exprs.items()}
        )
        .filter(F.col(time_col).isNotNull())
        .drop(SLICE)
    )


def sessionize(
    intervals: DataFrame,
    keys: Sequence[str],
    state_cols: Sequence[str] = (),
    max_gap: timedelta | None = None,
    aggregates: Sequence[Column] = (),
    span: timedelta = HOUR,
) -> DataFrame:
    """Merge a key's consecutive intervals with equal ``state_cols`` and no gap over ``max_gap``.

    Intervals have ``started_at`` and ``ended_at`` and must not overlap within a key. The result has
    the same shape. ``aggregates`` run in two stages, so they must be applicable to their own
    output, such as ``F.sum("n").alias("n")``.
    """
    slice_window = Window.partitionBy(SLICE, *keys).orderBy("started_at")
    gap = elapsed_micros(F.lag("ended_at").over(slice_window), "started_at")
    same_session = gap.isNotNull() if max_gap is None else gap <= to_micros(max_gap)
    for name in state_cols:
        same_session &= F.lag(name).over(slice_window).eqNullSafe(F.col(name))
    session_id = F.sum("_starts").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    bounds = F.min("started_at").alias("started_at"), F.max("ended_at").alias(
        "ended_at"
    )

    def merge_intervals(
        df: DataFrame, extends_previous: Column, flags: Mapping[str, Column]
    ) -> DataFrame:
        return (
            df.withColumns(
                {"_starts": F.when(extends_previous, 0).otherwise(1), **flags}
            )
            .withColumn("_session", session_id)
            .groupBy(SLICE, *keys, "_session", *state_cols)
            .agg(*bounds, *aggregates, *[F.max(flag).alias(flag) for flag in flags])
            .drop("_session")
        )

    boundary_flags = {
        _IS_FIRST_IN_SLICE: gap.isNull(),
        _IS_LAST_IN_SLICE: F.lead("started_at").over(slice_window).isNull(),
    }
    partial_sessions = merge_intervals(
        intervals.withColumn(SLICE, period_number("started_at", span)),
        same_session,
        boundary_flags,
    )

    # Only boundary sessions can continue in another slice, so only they move to the null slice.
    interior_slice = F.when(
        ~F.col(_IS_FIRST_IN_SLICE) & ~F.col(_IS_LAST_IN_SLICE), F.col(SLICE)
    )
    return merge_intervals(
        partial_sessions.withColumn(SLICE, interior_slice),
        same_session & F.col(_IS_FIRST_IN_SLICE),
        {},
    ).drop(SLICE)


def sessionize_events(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    count: str,
    state_cols: Sequence[str] = (),
    max_gap: timedelta | None = None,
) -> DataFrame:
    """Apply :func:`sessionize` to point-in-time events. ``count`` names the event count column."""
    intervals = events.select(
        *keys,
        *state_cols,
        F.col(time_col).alias("started_at"),
        F.col(time_col).alias("ended_at"),
        F.lit(1).alias(count),
    )
    return sessionize(intervals, keys, state_cols, max_gap, [F.sum(count).alias(count)])
