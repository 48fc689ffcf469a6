"""Queries that backfill a streaming job from historical data and read its output tables."""

from pyspark.sql import DataFrame, SparkSession

from spindlecast.jobs.training import fit_default
from spindlecast.operators.spells import spell_days
from spindlecast.plans.sql_parts import (
    KEYS_NOT_NULL,
    order_desc_sql,
    interval_label_sql,
    telemetry_spells_sql,
)
from spindlecast.schema import BASE_COLUMNS
from spindlecast.sources.tables import load, table_path
from spindlecast.sources.workspace import new_run_folder
from spindlecast.streaming.backfill import backfill
from spindlecast.streaming.predictions import ForecastStream, ScoringStream
from spindlecast.streaming.telemetry import (
    DailyCountStream,
    DriveStateStream,
    SpellStream,
)


def _load_without_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load(spark, sf_dir, "drive_days").select(*BASE_COLUMNS, "file_date")


def stream_drive_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update labels and latest readings to reproduce the batch training table."""
    job = DriveStateStream(spark, new_run_folder(spark, "drive-state-stream"))
    backfill(load(spark, sf_dir, "drive_days"), "file_date", job.start)
    return job.training_table()


def stream_failure_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit each spell when its failure arrives, persisting open spell state across restarts."""
    job = SpellStream(spark, new_run_folder(spark, "spell-stream"))
    backfill(_load_without_readings(spark, sf_dir), "file_date", job.start)
    return job.spells().withColumn("days", spell_days())


ON_TIME_SPELLS_SQL = f"""
SELECT *, (failure_date - start_date)::INT AS days FROM {telemetry_spells_sql("date = file_date")}
"""


def stream_daily_failure_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count reporting and failed drives per day and model, accepting rows up to a week late."""
    job = DailyCountStream(spark, new_run_folder(spark, "daily-count-stream"))
    backfill(_load_without_readings(spark, sf_dir), "file_date", job.start)
    return job.counts()


DAILY_FAILURE_COUNTS_SQL = f"""
SELECT date, model, count(DISTINCT serial_number) AS drives,
    count(DISTINCT serial_number) FILTER (failure = 1) AS failed_drives
FROM drive_days WHERE {KEYS_NOT_NULL} AND file_date - date BETWEEN 0 AND 7 GROUP BY 1, 2
"""


def stream_score_drives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score incoming telemetry, tracking each drive's latest prediction and first 90-day alert."""
    output_dir = new_run_folder(spark, "scoring-stream")
    fit_default(spark, table_path(sf_dir, "drive_state"), f"{output_dir}/model")
    job = ScoringStream(spark, f"{output_dir}/model", output_dir)
    backfill(load(spark, sf_dir, "drive_days"), "file_date", job.start)
    return job.scores()


def stream_demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update each predictor's forecast from its latest prediction per drive."""
    job = ForecastStream(spark, new_run_folder(spark, "forecast-stream"))
    backfill(load(spark, sf_dir, "prediction_log"), "scored_on", job.start)
    return job.forecast()


STANDING_FORECAST_SQL = f"""
WITH standing AS (
    SELECT *, if(isnan(predicted_days_to_failure), NULL, predicted_days_to_failure) AS days
    FROM prediction_log WHERE serial_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY predictor, serial_number
        ORDER BY {order_desc_sql("scored_on", "days", "model", "capacity_bytes")}) = 1
)
SELECT predictor, capacity_bytes, model, {interval_label_sql("days")} AS time_interval,
    count(*) AS disk_count
FROM standing WHERE model IS NOT NULL AND capacity_bytes IS NOT NULL AND days <= 360
GROUP BY 1, 2, 3, 4
"""
