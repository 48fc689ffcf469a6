"""Queries that build purchasing plans from ``prediction_log`` and evaluate its accuracy."""

from pyspark.sql import DataFrame, SparkSession

from spindlecast.jobs.forecasting import write_forecast
from spindlecast.jobs.monitoring import record_accuracy
from spindlecast.ml.blending import weigh_predictors
from spindlecast.operators import accuracy, forecast
from spindlecast.operators.concordance import compute_concordance_by_run
from spindlecast.plans.sql_parts import interval_label_sql, quarter_sql
from spindlecast.schema import RUN_KEY
from spindlecast.sources.tables import load
from spindlecast.sources.workspace import new_run_folder

# CTE ``log``: the prediction log, with the prediction aliased as ``days``.
_LOG_CTE = "log AS (SELECT *, predicted_days_to_failure AS days FROM prediction_log)"

# CTE ``outcomes``: each log row with its ``actual`` days to failure and, if evaluable, its ``error``.
_OUTCOMES_CTE = f"""{_LOG_CTE}, followed AS (
    SELECT *, (
        SELECT min(failure_date) FROM failure_info f
        WHERE f.serial_number = log.serial_number AND failure_date >= scored_on
    ) - scored_on AS actual
    FROM log
), outcomes AS (
    SELECT *, if(isfinite(days), days - actual, NULL) AS error FROM followed
)"""


def _load_log_and_failures(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, sf_dir, "prediction_log"), load(spark, sf_dir, "failure_info")


def demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each run's replacement counts by capacity, model and forecast quarter."""
    demand = forecast.demand(load(spark, sf_dir, "prediction_log"), RUN_KEY)
    ranked_demand = forecast.with_positions(demand, RUN_KEY)
    return write_forecast(
        ranked_demand, new_run_folder(spark, "forecast"), RUN_KEY
    ).drop("quarter_ahead")


DEMAND_FORECAST_SQL = f"""
WITH {_LOG_CTE}
SELECT predictor, scored_on, capacity_bytes, model, {interval_label_sql("days")} AS time_interval,
    count(*) AS disk_count,
    (row_number() OVER (
        PARTITION BY predictor, scored_on
        ORDER BY min({quarter_sql("days")}), capacity_bytes, model))::INT AS position
FROM log WHERE model IS NOT NULL AND capacity_bytes IS NOT NULL AND days <= 360
GROUP BY 1, 2, 3, 4, 5
"""


def demand_by_terabytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the spares needed within 3, 6, 9 and 12 months by capacity in whole terabytes."""
    return forecast.demand_by_size(load(spark, sf_dir, "prediction_log"), RUN_KEY)


DEMAND_BY_TERABYTES_SQL = f"""
WITH {_LOG_CTE}
SELECT predictor, scored_on, capacity_bytes // 1000000000000 AS capacity_tbytes, within_months,
    count(*) AS fleet_count, count(*) FILTER (days <= 30 * within_months) AS disk_count
FROM (SELECT *, unnest([3, 6, 9, 12]) AS within_months FROM log WHERE capacity_bytes >= 0)
GROUP BY 1, 2, 3, 4
"""


def replacement_worklist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the ten drives to replace first, for each run and drive model."""
    return forecast.worklist(load(spark, sf_dir, "prediction_log"), RUN_KEY)


REPLACEMENT_WORKLIST_SQL = f"""
WITH {_LOG_CTE}
SELECT predictor, scored_on, model,
    (row_number() OVER (
        PARTITION BY predictor, scored_on, model
        ORDER BY min(days), serial_number))::INT AS position,
    serial_number, min(days) AS predicted_days_to_failure
FROM log WHERE serial_number IS NOT NULL AND model IS NOT NULL AND isfinite(days) AND days <= 90
GROUP BY predictor, scored_on, model, serial_number
QUALIFY position <= 10
"""


def attach_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill the submission template with each drive's latest logged prediction."""
    return forecast.fill_from_log(
        load(spark, sf_dir, "submission_template"),
        load(spark, sf_dir, "prediction_log"),
    )


ATTACH_PREDICTIONS_SQL = f"""
WITH {_LOG_CTE}, newest AS (
    SELECT * FROM log WHERE isfinite(days)
    QUALIFY row_number() OVER (
        PARTITION BY serial_number ORDER BY scored_on DESC, predictor DESC, days) = 1
)
SELECT row_id, serial_number, days AS hard_live_cost, predictor, scored_on
FROM submission_template LEFT JOIN newest USING (serial_number)
"""


def negative_prediction_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each run's invalid predictions: negative or missing days to failure."""
    return accuracy.count_invalid_predictions(load(spark, sf_dir, "prediction_log"))


NEGATIVE_PREDICTION_COUNT_SQL = f"""
WITH {_LOG_CTE}
SELECT predictor, scored_on, count(*) AS predictions, count(*) FILTER (days < 0) AS negative_count,
    count(*) FILTER (days IS NULL OR isnan(days)) AS missing_count,
    min(days) FILTER (NOT isnan(days)) AS min_prediction
FROM log GROUP BY 1, 2
"""


def predictor_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank predictors by mean absolute error against observed failures and flag the best."""
    return accuracy.leaderboard(*_load_log_and_failures(spark, sf_dir))


PREDICTOR_LEADERBOARD_SQL = f"""
WITH {_OUTCOMES_CTE}
SELECT predictor, count(*) AS cases, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
    1 - avg(error * error) / nullif(var_pop(actual), 0) AS r2,
    (row_number() OVER (ORDER BY avg(abs(error)), predictor))::INT AS position,
    position = 1 AS is_best
FROM outcomes WHERE error IS NOT NULL GROUP BY predictor
"""


def accuracy_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log each run's accuracy metrics to track them over time and across model updates."""
    return record_accuracy(
        *_load_log_and_failures(spark, sf_dir), new_run_folder(spark, "accuracy")
    )


ACCURACY_HISTORY_SQL = f"""
WITH {_OUTCOMES_CTE}
SELECT predictor, scored_on, count(*) AS predictions, count(error) AS cases,
    avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, avg(error) AS bias,
    lag(avg(abs(error))) OVER (PARTITION BY predictor ORDER BY scored_on) AS previous_mae
FROM outcomes GROUP BY 1, 2
"""


def forecast_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest each forecast against observed failures, by model and quarter."""
    return accuracy.backtest(*_load_log_and_failures(spark, sf_dir))


FORECAST_BACKTEST_SQL = f"""
WITH {_OUTCOMES_CTE}, quarters AS (
    SELECT predictor, scored_on, model, unnest([1, 2, 3, 4]) AS quarter_ahead,
        {quarter_sql("days")} AS foreseen, {quarter_sql("actual")} AS happened
    FROM outcomes WHERE model IS NOT NULL AND capacity_bytes IS NOT NULL
)
SELECT predictor, scored_on, model, quarter_ahead,
    count(*) FILTER (foreseen = quarter_ahead) AS predicted_count,
    count(*) FILTER (happened = quarter_ahead) AS actual_count,
    count(*) FILTER (foreseen = happened) AS hits
FROM quarters WHERE quarter_ahead IN (foreseen, happened) GROUP BY 1, 2, 3, 4
"""


def greedy_ensemble_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute predictor weights with 20 rounds of greedy ensemble selection."""
    return weigh_predictors(*_load_log_and_failures(spark, sf_dir))


def predictor_concordance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each run's concordance index for time to failure, including censored drives."""
    return compute_concordance_by_run(*_load_log_and_failures(spark, sf_dir))


PREDICTOR_CONCORDANCE_SQL = f"""
WITH {_OUTCOMES_CTE}, drives AS (
    SELECT predictor, scored_on, min(days) AS days, min(actual) AS actual
    FROM outcomes WHERE serial_number IS NOT NULL AND isfinite(days)
    GROUP BY predictor, scored_on, serial_number
), sizes AS (
    SELECT predictor, scored_on, count(days) AS drives, count(actual) AS failed_drives
    FROM (SELECT DISTINCT predictor, scored_on FROM log)
    LEFT JOIN drives USING (predictor, scored_on) GROUP BY ALL
), ordered AS (
    SELECT predictor, scored_on, sign(b.days - a.days) AS agreement
    FROM drives a JOIN drives b USING (predictor, scored_on)
    WHERE a.actual < coalesce(b.actual, a.actual + 1)
)
SELECT sizes.*, count(agreement) AS pairs, count(*) FILTER (agreement > 0) AS concordant_pairs,
    count(*) FILTER (agreement = 0) AS tied_pairs, (avg(agreement) + 1) / 2 AS concordance
FROM sizes LEFT JOIN ordered USING (predictor, scored_on) GROUP BY ALL
"""
