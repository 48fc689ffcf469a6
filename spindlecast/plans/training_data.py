"""Queries that profile and prepare the regressors' training data."""

from pyspark.sql import DataFrame, SparkSession

from spindlecast.jobs import training
from spindlecast.ml import diagnostics
from spindlecast.ml.codebook import Codebook
from spindlecast.operators import features, preparation, profiling
from spindlecast.plans.sql_parts import DEDUPED_DAYS_CTE, format_each, nan_to_null_sql
from spindlecast.schema import (
    ALL_READINGS,
    ATTRIBUTES,
    LABEL,
    SERIAL,
    STATE_COLUMNS,
    COMMON_READINGS,
)
from spindlecast.sources.tables import load
from spindlecast.sources.workspace import new_run_folder

_STATE_SUBQUERY = nan_to_null_sql("drive_state", ALL_READINGS)


def _completeness_profile_sql(condition: str) -> str:
    return f"""(
    SELECT unnest({list(STATE_COLUMNS)}) AS column_name,
        generate_subscripts(filled, 1)::INT AS position, row_count, unnest(filled) AS filled_rows
    FROM (
        SELECT count(*) AS row_count, [{format_each("count({0})", STATE_COLUMNS)}] AS filled
        FROM {_STATE_SUBQUERY} WHERE {condition})
)"""


def null_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the missing values in every column of the training table."""
    return profiling.profile_nulls(load(spark, sf_dir, "drive_state"))


NULL_PROFILE_SQL = f"""
SELECT column_name, position, row_count - filled_rows AS null_count,
    (row_count - filled_rows) / nullif(row_count, 0) AS null_fraction
FROM {_completeness_profile_sql("true")}
"""


def prune_sparse_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and profile the training table without the serial number or columns >= 50% null."""
    pruned_df = training.write_pruned(
        load(spark, sf_dir, "drive_state"), new_run_folder(spark, "pruned")
    )
    return profiling.profile_completeness(pruned_df)


PRUNE_SPARSE_COLUMNS_SQL = f"""
SELECT column_name, (row_number() OVER (ORDER BY whole.position))::INT AS position,
    labelled.row_count, labelled.filled_rows
FROM {_completeness_profile_sql("true")} whole
JOIN {_completeness_profile_sql("hard_live_cost IS NOT NULL")} labelled USING (column_name)
WHERE column_name = 'hard_live_cost'
    OR column_name != 'serial_number' AND 2 * whole.filled_rows > whole.row_count
"""


def distinct_training_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop the serial number, fill missing categories and deduplicate the resulting rows."""
    deduped_df = preparation.deduplicate_training_rows(
        load(spark, sf_dir, "drive_state")
    )
    return deduped_df.selectExpr(*ATTRIBUTES, LABEL, *COMMON_READINGS, "copies")


DISTINCT_TRAINING_ROWS_SQL = f"""
WITH cleaned AS (
    SELECT * EXCLUDE (serial_number) REPLACE (
        coalesce(model, 'missing') AS model,
        coalesce(capacity_bytes::VARCHAR, 'missing') AS capacity_bytes)
    FROM {_STATE_SUBQUERY}
)
SELECT model, capacity_bytes, hard_live_cost, {format_each("{0}")}, copies
FROM (SELECT *, count(*) AS copies FROM cleaned GROUP BY ALL)
"""


def label_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how often each lifetime label occurs, most frequent first."""
    return profiling.value_counts(load(spark, sf_dir, "drive_state"), LABEL)


LABEL_DISTRIBUTION_SQL = """
SELECT hard_live_cost, count(*) AS row_count,
    row_number() OVER (ORDER BY count(*) DESC, hard_live_cost) AS position
FROM drive_state WHERE hard_live_cost IS NOT NULL GROUP BY 1
"""


def train_test_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a deterministic 80/20 train/test split, with no drive in both sets."""
    split_df = training.write_split(
        load(spark, sf_dir, "drive_state"), new_run_folder(spark, "split")
    )
    return split_df.select(SERIAL, "model", LABEL, "split")


def encode_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save category codes and imputation values from training data, then encode ``scoring_day``."""
    path = new_run_folder(spark, "codebook")
    Codebook.fit(load(spark, sf_dir, "drive_state")).save(path)
    return Codebook.load(spark, path).encode(
        load(spark, sf_dir, "scoring_day"), "row_id"
    )


def reading_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure drift in each SMART feature's coverage and mean between training and scoring data."""
    return diagnostics.compute_feature_drift(
        load(spark, sf_dir, "drive_state"), load(spark, sf_dir, "scoring_day")
    )


READING_DRIFT_SQL = f"""
WITH cells AS (
    SELECT row_id IS NULL AS saved, unnest({list(ALL_READINGS)}) AS column_name,
        unnest([{format_each("if(isnan({0}), NULL, {0}::DOUBLE)", ALL_READINGS)}]) AS cell
    FROM (FROM drive_state UNION ALL BY NAME FROM scoring_day)
)
SELECT column_name, avg((value IS NOT NULL)::INT) FILTER (saved) AS training_coverage,
    avg((value IS NOT NULL)::INT) FILTER (NOT saved) AS day_coverage,
    avg(value) FILTER (saved) AS training_mean, avg(value) FILTER (NOT saved) AS day_mean,
    (day_mean - training_mean) / nullif(stddev_pop(value) FILTER (saved), 0) AS shift
FROM (SELECT *, if(isfinite(cell), cell, NULL) AS value FROM cells)
GROUP BY column_name HAVING avg((cell IS NULL)::INT) FILTER (saved) < 0.5
"""


def sample_long_lived_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Randomly sample 50% of the drives that ran for over two years without failing."""
    return features.long_lived_negatives(load(spark, sf_dir, "drive_days"))


def drive_history_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each drive's full history into uptime, error, temperature and workload features."""
    return features.history_features(load(spark, sf_dir, "drive_days"))


DRIVE_HISTORY_FEATURES_SQL = f"""
WITH {DEDUPED_DAYS_CTE}
SELECT serial_number, count(*) AS observed_days, count(*) FILTER (failure = 1) AS failure_days,
    max(smart_9_raw) AS power_on_hours, max(smart_5_raw) AS max_reallocated,
    max(smart_187_raw) AS max_uncorrectable, max(smart_197_raw) AS max_pending,
    avg(smart_194_raw) AS mean_temperature, stddev_samp(smart_194_raw) AS sd_temperature,
    (arg_max(smart_241_raw, date) - arg_min(smart_241_raw, date)) / nullif(
        max(date) FILTER (smart_241_raw IS NOT NULL) - min(date) FILTER (smart_241_raw IS NOT NULL),
        0) AS writes_per_day
FROM kept GROUP BY serial_number
"""


def rolling_error_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 30-day rolling error growth, pending sectors and temperature for each drive-day."""
    return features.rolling_features(load(spark, sf_dir, "drive_days"))


ROLLING_ERROR_FEATURES_SQL = f"""
WITH {DEDUPED_DAYS_CTE}
SELECT serial_number, date, count(*) OVER period AS days_observed,
    smart_5_raw - min(smart_5_raw) OVER period AS reallocated_growth,
    max(smart_197_raw) OVER period AS max_pending,
    avg(smart_194_raw) OVER period AS mean_temperature
FROM kept
WINDOW period AS (PARTITION BY serial_number ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
"""
