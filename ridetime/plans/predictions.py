"""Model queries that train on rides completed before a cutoff and test on later rides."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetime.models import hourly_quantiles, remaining_time, ride_time
from ridetime.plans.inputs import Inputs, scratch_table
from ridetime.schemas import POSITION_KEY, TRACK_KEY
from ridetime.sources.scratch import checkpoint_df, working_copies

CUT_OFF = datetime(2019, 2, 18, 3, tzinfo=UTC)


def ride_time_model(
    spark: SparkSession, folder: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Train and save the ride-time model, and return a prediction for each test ride."""
    table = scratch_table(spark, "ride_time_model")
    trips = checkpoint_df(Inputs(spark, folder).trips())
    train_df, test_df = _split(trips, cut_off)
    ride_time.train(train_df, table)
    predictions = ride_time.predict(test_df, trips, table)
    return predictions.select(
        "trip", *TRACK_KEY, "departed_at", "ride_minutes", "predicted_minutes"
    )


def bad_day_model(
    spark: SparkSession, folder: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Estimate p50 and p90 ride times for every hour, including hours with sparse data."""
    train_df, _ = _split(Inputs(spark, folder).trips(), cut_off)
    return hourly_quantiles.estimate_quantiles(train_df)


def remaining_time_model(
    spark: SparkSession, folder: str, cut_off: datetime = CUT_OFF
) -> DataFrame:
    """Train and save the remaining-time model, and return predictions along each test ride."""
    inputs = Inputs(spark, folder)
    table = scratch_table(spark, "remaining_time_model")
    with working_copies(spark, "examples") as materialize:
        train_df, test_df = _split(
            materialize(
                remaining_time.build_training_examples(inputs.points(), inputs.zones)
            ),
            cut_off,
        )
        remaining_time.train(train_df, inputs.zones, table)
        predictions = remaining_time.predict(test_df, inputs.zones, table)
        duration_cols = "remaining_minutes", "predicted_minutes"
        return checkpoint_df(predictions.select("trip", *POSITION_KEY, *duration_cols))


def _split(rides: DataFrame, cut_off: datetime) -> tuple[DataFrame, DataFrame]:
    """Split rides into train and test sets, excluding rides in progress at the cutoff."""
    return rides.filter(F.col("arrived_at") < cut_off), rides.filter(
        F.col("departed_at") >= cut_off
    )
