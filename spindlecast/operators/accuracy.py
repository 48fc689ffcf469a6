"""Evaluate logged predictions against subsequent failures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlecast.functions.horizons import days_to_quarter
from spindlecast.functions.missing import is_finite
from spindlecast.operators.forecast import of_known_product
from spindlecast.operators.skew import look_up
from spindlecast.schema import PREDICTION, RUN_KEY, SERIAL


def mean_absolute(error: Column) -> Column:
    """Return an aggregate expression for the mean absolute error (MAE)."""
    return F.avg(F.abs(error))


def root_mean_square(error: Column) -> Column:
    """Return an aggregate expression for the root mean squared error (RMSE)."""
    return F.sqrt(F.avg(error * error))


def with_outcomes(predictions_df: DataFrame, spells_df: DataFrame) -> DataFrame:
    """Add ``actual_days``: days from ``scored_on`` to the drive's next failure on or after it, if any.

    This as-of join avoids matching each prediction to all of a drive's failures. It unions both
    inputs and runs a window over at most one row per drive and date.
    """
    scored_df = predictions_df.select(
        SERIAL, "scored_on", F.lit(True).alias("is_scored")
    )
    failures_df = spells_df.select(
        SERIAL, F.col("failure_date").alias("scored_on"), "failure_date"
    )
    lookahead_window = Window.partitionBy(SERIAL).orderBy(F.desc("scored_on"))
    outcomes_df = (
        scored_df.unionByName(failures_df, allowMissingColumns=True)
        .groupBy(SERIAL, "scored_on")
        .agg(
            F.max("is_scored").alias("is_scored"),
            F.max("failure_date").alias("failure_date"),
        )
        .withColumn("next_failure", F.min("failure_date").over(lookahead_window))
        .withColumn("actual_days", F.datediff("next_failure", "scored_on"))
        .filter(F.col("is_scored") & F.col("actual_days").isNotNull())
        .select(SERIAL, "scored_on", "actual_days")
    )
    return look_up(predictions_df, outcomes_df, SERIAL, "scored_on")


def filter_evaluable_predictions(
    predictions_df: DataFrame, spells_df: DataFrame
) -> DataFrame:
    """Keep the finite predictions whose outcome is known."""
    return with_outcomes(
        predictions_df.filter(is_finite(PREDICTION)), spells_df
    ).filter(F.col("actual_days").isNotNull())


def leaderboard(predictions_df: DataFrame, spells_df: DataFrame) -> DataFrame:
    """Rank the predictors by MAE over their evaluable predictions."""
    error = F.col(PREDICTION) - F.col("actual_days")
    has_variance = F.min("actual_days") < F.max("actual_days")
    metrics_df = (
        filter_evaluable_predictions(predictions_df, spells_df)
        .groupBy("predictor")
        .agg(
            F.count("*").alias("cases"),
            mean_absolute(error).alias("mae"),
            root_mean_square(error).alias("rmse"),
            F.when(
                has_variance, 1 - F.avg(error * error) / F.var_pop("actual_days")
            ).alias("r2"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per predictor.
    position = F.row_number().over(Window.orderBy("mae", "predictor"))
    return metrics_df.withColumn("position", position).withColumn(
        "is_best", F.col("position") == 1
    )


def compute_accuracy_by_run(
    predictions_df: DataFrame, spells_df: DataFrame
) -> DataFrame:
    """Compute error metrics per scoring run. They are null for runs with no evaluable predictions."""
    error = F.when(is_finite(PREDICTION), F.col(PREDICTION) - F.col("actual_days"))
    return (
        with_outcomes(predictions_df, spells_df)
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("predictions"),
            F.count(error).alias("cases"),
            mean_absolute(error).alias("mae"),
            root_mean_square(error).alias("rmse"),
            F.avg(error).alias("bias"),
        )
    )


def with_previous_mae(runs_df: DataFrame) -> DataFrame:
    """Add ``previous_mae``, the MAE of the same predictor's previous run."""
    predictor_window = Window.partitionBy("predictor").orderBy("scored_on")
    return runs_df.withColumn("previous_mae", F.lag("mae").over(predictor_window))


def count_invalid_predictions(predictions_df: DataFrame) -> DataFrame:
    """Count each run's negative and missing predictions."""
    prediction = F.nanvl(PREDICTION, F.lit(None))
    return predictions_df.groupBy(*RUN_KEY).agg(
        F.count("*").alias("predictions"),
        F.count_if(prediction < 0).alias("negative_count"),
        F.count_if(prediction.isNull()).alias("missing_count"),
        F.min(prediction).alias("min_prediction"),
    )


def backtest(predictions_df: DataFrame, spells_df: DataFrame) -> DataFrame:
    """Compare predicted and actual replacement counts by run, model and forecast quarter."""
    quarters_df = with_outcomes(of_known_product(predictions_df), spells_df).select(
        *RUN_KEY,
        "model",
        days_to_quarter(PREDICTION).alias("predicted"),
        days_to_quarter("actual_days").alias("actual"),
    )
    distinct_quarters = F.array("predicted", F.nullif("actual", "predicted"))
    is_predicted = F.col("predicted") == F.col("quarter_ahead")
    is_actual = F.col("actual") == F.col("quarter_ahead")
    return (
        quarters_df.withColumn("quarter_ahead", F.explode(distinct_quarters))
        .filter(F.col("quarter_ahead").isNotNull())
        .groupBy(*RUN_KEY, "model", "quarter_ahead")
        .agg(
            F.count_if(is_predicted).alias("predicted_count"),
            F.count_if(is_actual).alias("actual_count"),
            F.count_if(is_predicted & is_actual).alias("hits"),
        )
    )
