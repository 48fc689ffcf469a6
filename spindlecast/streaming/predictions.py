"""Incrementally update per-drive predictions and replacement forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spindlecast.functions.horizons import RUSSIAN_LABELS
from spindlecast.ml.model import LifetimeModel
from spindlecast.operators import forecast
from spindlecast.operators.drive_days import drop_null_keys
from spindlecast.schema import (
    FORECAST_COLUMNS,
    PREDICTION,
    PREDICTION_LOG_COLUMNS,
    SERIAL,
    build_schema_ddl,
)
from spindlecast.sources.commit_table import RETAINED_VERSIONS, MicroBatch, CommitTable
from spindlecast.streaming.batches import for_each_batch

_SCORES_SCHEMA = (
    f"{SERIAL} string, rows_scored bigint, last_date date, {PREDICTION} double, "
    "min_prediction double, first_alert_date date"
)


class ScoringStream:
    """Scores incoming telemetry, tracking each drive's latest prediction and first alert date."""

    def __init__(
        self,
        spark: SparkSession,
        model_path: str,
        output: str,
        alert_days: int = forecast.ALERT_DAYS,
    ):
        self._model = LifetimeModel.load(spark, model_path)
        self._output = output
        self._alert_days = alert_days
        self._scores = CommitTable(
            spark, f"{output}/scores", _SCORES_SCHEMA, RETAINED_VERSIONS
        )

    def start(
        self, telemetry_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a trigger ``interval``, stop once caught up."""
        return for_each_batch(telemetry_df, self._output, self._upsert, interval)

    def scores(self) -> DataFrame:
        """Read one row per drive. The current prediction is the minimum on its latest date."""
        return _aggregate_scores_by_drive(self._scores.read())

    def _upsert(self, telemetry_df: DataFrame, batch: MicroBatch) -> None:
        scores_df = self._model.predict(drop_null_keys(telemetry_df)).select(
            SERIAL,
            F.lit(1).alias("rows_scored"),
            F.col("date").alias("last_date"),
            PREDICTION,
            F.col(PREDICTION).alias("min_prediction"),
            F.when(F.col(PREDICTION) <= self._alert_days, F.col("date")).alias(
                "first_alert_date"
            ),
        )
        self._scores.fold(
            _aggregate_scores_by_drive(scores_df), _aggregate_scores_by_drive, batch
        )


class ForecastStream:
    """Maintains each predictor's forecast from its latest prediction for each drive."""

    def __init__(
        self, spark: SparkSession, output: str, labels: Sequence[str] = RUSSIAN_LABELS
    ):
        self._output = output
        self._labels = labels
        self._standing = CommitTable(
            spark,
            f"{output}/standing",
            build_schema_ddl(PREDICTION_LOG_COLUMNS),
            RETAINED_VERSIONS,
        )
        self._forecast = CommitTable(
            spark,
            f"{output}/forecast",
            build_schema_ddl(["predictor", *FORECAST_COLUMNS]),
            RETAINED_VERSIONS,
        )

    def start(
        self, predictions_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a trigger ``interval``, stop once caught up."""
        return for_each_batch(predictions_df, self._output, self._update, interval)

    def forecast(self) -> DataFrame:
        """Read the forecast as of the last committed batch."""
        return self._forecast.read()

    def _update(self, predictions_df: DataFrame, batch: MicroBatch) -> None:
        get_latest = forecast.standing_predictions
        self._standing.fold(get_latest(predictions_df), get_latest, batch)
        demand_df = forecast.demand(
            get_latest(self._standing.read()), ["predictor"], self._labels
        )
        self._forecast.replace(demand_df.select("predictor", *FORECAST_COLUMNS), batch)


def _aggregate_scores_by_drive(scores: DataFrame) -> DataFrame:
    latest = F.max(F.struct("last_date", (-F.col(PREDICTION)).alias("urgency")))
    return scores.groupBy(SERIAL).agg(
        F.sum("rows_scored").alias("rows_scored"),
        latest.last_date.alias("last_date"),
        (-latest.urgency).alias(PREDICTION),
        F.min("min_prediction").alias("min_prediction"),
        F.min("first_alert_date").alias("first_alert_date"),
    )
