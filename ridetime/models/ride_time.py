"""Predict a ride's duration at departure time.

The baseline duration depends on the line and the time of week. It is then adjusted by the delay of
recent rides relative to their baseline, on the same trip and on the same line.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridetime.config import RideRules
from ridetime.functions.instants import HOUR, MINUTE, add_interval
from ridetime.models.effects import (
    Effects,
    from_log_units,
    clamp_and_round,
    to_log_units,
)
from ridetime.operators.lookups import recent_totals
from ridetime.operators.ride_stats import with_calendar
from ridetime.relations import create_small_df
from ridetime.schemas import BUCKET_KEY
from ridetime.sources.scratch import checkpoint_df, lookup_table
from ridetime.sources.tables import TableSpec, Table

# The first factor captures trips against the headsign direction, which are usually long detours.
FACTORS = (("trip", "direction"), ("line",), BUCKET_KEY, ("trip", "line", "direction"))

EFFECTS = TableSpec(
    "Ride-time model: the effect of each level of each factor, in thousandths of a logarithm.",
    "stage int, trip string, line string, direction int, day_type string, hour_local int, "
    "effect bigint",
    split_by="stage",
)
WEIGHTS = TableSpec(
    "Ride-time model: how much of the latest rides' delay carries over to the next.",
    "condition string, weight double",
    split_by="condition",
)

# For each feature: the join key and lookback window that match completed rides to a departure.
_DELAY_FEATURES = {"trip_delay": ("trip", HOUR), "line_delay": ("line", 3 * HOUR)}
# Maximum time between a ride's arrival and a departure whose prediction it can affect.
MAX_LOOKBACK = max(window for _, window in _DELAY_FEATURES.values())
# In log units; larger deviations indicate a spurious ride rather than traffic.
_MAX_DELAY = 400
# Small samples are noisy, so the mean delay is shrunk by adding this many zero-delay rides.
_PRIOR_RIDES = 3


def train(trips: DataFrame, table: str) -> None:
    """Fit the model to ``trips`` and store it. The input is scanned several times.

    Effects are written to ``table``, and the delay feature weights to ``<table>_weights``.
    """
    spark = trips.sparkSession
    effects = Effects.fit(
        with_calendar(trips), to_log_units(F.col("ride_minutes")), FACTORS
    )
    weights = [0.0] * len(_DELAY_FEATURES)
    if effects.base is not None:
        rides = _with_delay(trips, effects)
        weights = _fit_weights(checkpoint_df(_with_delay_features(rides, rides)))
    effects.store(Table.open(spark, table, EFFECTS))
    weights_df = create_small_df(spark, zip(_DELAY_FEATURES, weights), WEIGHTS.columns)
    Table.open(spark, f"{table}_weights", WEIGHTS).replace(weights_df)


def predict(
    departures: DataFrame,
    history: DataFrame,
    table: str,
    rules: RideRules = RideRules(),
) -> DataFrame:
    """Add ``predicted_minutes`` to ``departures`` using the model stored in ``table``.

    A departure needs ``trip``, ``line``, ``direction``, ``departed_at`` and ``departed_local``.
    Each prediction uses only the trips in ``history`` that had arrived by its departure time.
    """
    spark = departures.sparkSession
    effects = Effects.load(Table.existing(spark, table, EFFECTS), FACTORS)
    weights = sorted(
        Table.existing(spark, f"{table}_weights", WEIGHTS).read().collect()
    )

    features = _with_delay_features(departures, _with_delay(history, effects))
    log_units = F.col("expected") + sum(
        F.col(feature) * weight for feature, weight in weights
    )
    minutes = clamp_and_round(
        from_log_units(log_units), rules.min_ride / MINUTE, rules.max_ride / MINUTE
    )
    scored = effects.apply(with_calendar(features))
    return scored.select(*departures.columns, minutes.alias("predicted_minutes"))


def _with_delay(trips: DataFrame, effects: Effects) -> DataFrame:
    residual = to_log_units(F.col("ride_minutes")) - F.col("expected")
    delay = clamp_and_round(residual, -_MAX_DELAY, _MAX_DELAY).alias("delay")
    scored = effects.apply(with_calendar(trips))
    return checkpoint_df(
        scored.select("trip", "line", "departed_at", "arrived_at", delay)
    )


def _with_delay_features(departures: DataFrame, rides: DataFrame) -> DataFrame:
    """Add the mean recent delay for each feature, computing all of them in one lookup."""

    def explode_features(time_column: str) -> Column:
        entries = (
            F.struct(
                F.lit(name).alias("condition"),
                F.col(join_key).alias("shared"),
                add_interval(time_column, window).alias("stale_at"),
            )
            for name, (join_key, window) in _DELAY_FEATURES.items()
        )
        return F.inline(F.array(*entries))

    probes = departures.select("departed_at", explode_features("departed_at"))
    arrivals = rides.select(
        "*", F.lit(1).alias("finished"), explode_features("arrived_at")
    )
    keys = ["condition", "shared"]
    sum_columns = ["delay", "finished"]
    mean_delay = (F.col("delay") / (F.col("finished") + _PRIOR_RIDES)).alias(
        "mean_delay"
    )
    totals = recent_totals(probes, "departed_at", arrivals, keys, sum_columns)
    means = lookup_table(totals.select(*keys, "departed_at", mean_delay))
    for name, (join_key, _) in _DELAY_FEATURES.items():
        feature_means = means.filter(F.col("condition") == name).drop("condition")
        feature_means = feature_means.toDF(join_key, "departed_at", name)
        departures = departures.join(feature_means, [join_key, "departed_at"], "left")
    return departures.fillna(0, list(_DELAY_FEATURES))


def _fit_weights(rides: DataFrame) -> list[float]:
    features = VectorAssembler(
        inputCols=list(_DELAY_FEATURES), outputCol="features"
    ).transform(rides)
    regression = LinearRegression(labelCol="delay", solver="normal", fitIntercept=False)
    # Round to remove floating-point differences caused by summation order.
    return [round(float(weight), 4) for weight in regression.fit(features).coefficients]
