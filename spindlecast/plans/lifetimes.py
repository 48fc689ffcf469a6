"""Queries that extract failure spells and compute lifetime statistics per drive model."""

from pyspark.sql import DataFrame, SparkSession

from spindlecast.jobs import statistics
from spindlecast.operators import lifetimes, spells
from spindlecast.plans.sql_parts import (
    KEYS_NOT_NULL,
    telemetry_spells_sql,
    trimmed_means_sql,
)
from spindlecast.schema import ATTRIBUTES, POWER_ON_HOURS, SERIAL
from spindlecast.sources.tables import load
from spindlecast.sources.workspace import checkpointed, new_run_folder


def failure_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair each drive's first healthy day with its next failure, resetting after each failure."""
    closed_spells = spells.find_closed_spells(
        spells.to_status_log(load(spark, sf_dir, "drive_days"))
    )
    return closed_spells.withColumn("days", spells.spell_days())


FAILURE_SPELLS_SQL = (
    f"SELECT *, (failure_date - start_date)::INT AS days FROM {telemetry_spells_sql()}"
)


def failure_table_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append new spells to a copy of the spell archive, then rerun to exercise idempotency."""
    path = new_run_folder(spark, "spells")
    statistics.spell_table(spark, path).append(load(spark, sf_dir, "failure_info"))
    closed_spells = checkpointed(
        spells.find_closed_spells(
            spells.to_status_log(load(spark, sf_dir, "drive_days"))
        )
    )
    statistics.append_spells(closed_spells, path)
    return statistics.append_spells(closed_spells, path)


FAILURE_TABLE_APPEND_SQL = f"""
SELECT serial_number, model, start_date, failure_date FROM failure_info
UNION ALL
SELECT * FROM {telemetry_spells_sql()} ANTI JOIN failure_info USING (serial_number, failure_date)
"""


def repair_late_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write spells from on-time telemetry, reconcile late-arriving rows and return the changes."""
    telemetry = load(spark, sf_dir, "drive_days")
    path = new_run_folder(spark, "spells")
    on_time_log = spells.to_status_log(telemetry.filter(spells.is_delivered_on_time()))
    statistics.spell_table(spark, path).append(spells.find_closed_spells(on_time_log))
    return statistics.repair_spells(telemetry, path)


REPAIR_LATE_SPELLS_SQL = f"""
SELECT serial_number, failure_date,
    CASE WHEN o.start_date IS NULL THEN 'insert' WHEN n.start_date IS NULL THEN 'delete'
        ELSE 'update' END AS change,
    o.start_date AS old_start_date, o.model AS old_model,
    n.start_date AS new_start_date, n.model AS new_model
FROM {telemetry_spells_sql("date = file_date")} o
FULL JOIN {telemetry_spells_sql()} n USING (serial_number, failure_date)
WHERE o.start_date IS DISTINCT FROM n.start_date OR o.model IS DISTINCT FROM n.model
"""


def trimmed_mean_by_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's mean lifetime over the shortest 90% of all archived spells."""
    means = lifetimes.compute_trimmed_means(load(spark, sf_dir, "failure_info"))
    return means.withColumnRenamed("mean_days", "percentile_90")


TRIMMED_MEAN_BY_MODEL_SQL = f"""
SELECT model, mean_days AS percentile_90 FROM {trimmed_means_sql("failure_info")}
"""


def global_lifetime_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all archived spells by duration and flag the shortest 90%."""
    return lifetimes.rank_by_duration(load(spark, sf_dir, "failure_info"))


GLOBAL_LIFETIME_RANK_SQL = """
SELECT row_number() OVER (ORDER BY days, model NULLS FIRST, serial_number, failure_date) AS row_num,
    *, count(*) OVER () AS total_rows, row_num <= total_rows * 0.9 AS kept
FROM (SELECT *, (failure_date - start_date)::INT AS days FROM failure_info)
"""


def lifetime_percentile_by_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact 90th percentile of days to failure for each model."""
    return lifetimes.compute_percentiles(load(spark, sf_dir, "failure_info"))


LIFETIME_PERCENTILE_BY_MODEL_SQL = """
SELECT model, count(*) AS spells, quantile_cont(failure_date - start_date, 0.9) AS percentile
FROM failure_info GROUP BY model
"""


def approx_lifetime_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of days to failure for each model."""
    return lifetimes.estimate_percentiles(load(spark, sf_dir, "failure_info"))


def approx_trimmed_mean_by_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate trimmed mean lifetime by model, using an approximate cutoff instead of ranking."""
    return lifetimes.estimate_trimmed_means(load(spark, sf_dir, "failure_info"))


def survival_curve_by_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's Kaplan-Meier survival curve, including right-censored spells."""
    observed_spells = spells.find_observed_spells(
        spells.to_status_log(load(spark, sf_dir, "drive_days"))
    )
    return lifetimes.compute_survival_curves(observed_spells)


SURVIVAL_CURVE_BY_MODEL_SQL = f"""
WITH days AS (
    SELECT serial_number, date, count(*) FILTER (failure = 1) > 0 AS failed, max(model) AS model
    FROM drive_days WHERE {KEYS_NOT_NULL} GROUP BY 1, 2
), spells AS (
    SELECT model, min(date) FILTER (failed) OVER onward AS closed_on,
        (coalesce(closed_on, max(date) OVER onward) - date)::INT AS length
    FROM days
    WINDOW onward AS (PARTITION BY serial_number ORDER BY date DESC)
    QUALIFY NOT failed AND lead(failed, 1, true) OVER onward
), steps AS (
    SELECT model, length AS days, count(*) AS failures, (
        SELECT count(*) FROM spells r WHERE r.model IS NOT DISTINCT FROM s.model
            AND r.length >= s.length) AS at_risk
    FROM spells s WHERE closed_on IS NOT NULL GROUP BY model, length
)
SELECT model, days, at_risk, failures,
    product(1 - failures / at_risk) OVER (PARTITION BY model ORDER BY days) AS survival
FROM steps
"""


def weibull_lifetime_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a Weibull distribution per model to distinguish early failures from wear-out."""
    return lifetimes.fit_weibull(load(spark, sf_dir, "failure_info"))


def statistic_based_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each drive's remaining life from its model's trimmed mean, without a regressor."""
    scoring_df = load(spark, sf_dir, "scoring_day").select(
        "row_id", SERIAL, *ATTRIBUTES, POWER_ON_HOURS
    )
    predictions = lifetimes.predict_baseline_remaining_life(
        scoring_df, load(spark, sf_dir, "failure_info")
    )
    return predictions.drop(POWER_ON_HOURS)


STATISTIC_BASED_FORECAST_SQL = f"""
SELECT row_id, serial_number, model, capacity_bytes, mean_days AS expected_life_days,
    smart_9_raw / 24 AS age_days, mean_days - smart_9_raw / 24 AS predicted_days_to_failure
FROM scoring_day LEFT JOIN {trimmed_means_sql("failure_info")} USING (model)
"""
