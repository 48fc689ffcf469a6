"""Queries that validate, sequence and profile the telemetry in ``drive_days``."""

from pyspark.sql import DataFrame, SparkSession

from spindlecast.jobs.ingestion import quarantine_telemetry
from spindlecast.operators import drive_days, profiling, validation
from spindlecast.plans.sql_parts import (
    KEYS_NOT_NULL,
    DEDUPED_DAYS_CTE,
    format_each,
    order_desc_sql,
    nan_to_null_sql,
)
from spindlecast.schema import (
    ATTRIBUTES,
    BASE_COLUMNS,
    PENDING_SECTORS,
    POWER_ON_HOURS,
    REALLOCATED_SECTORS,
    TEMPERATURE,
    COMMON_READINGS,
    COMMON_SMART_IDS,
    smart_columns,
)
from spindlecast.sources.tables import load
from spindlecast.sources.workspace import new_run_folder

_KEY_READINGS = (REALLOCATED_SECTORS, POWER_ON_HOURS, TEMPERATURE)
_PREVIEW_COLUMNS = (*BASE_COLUMNS, *_KEY_READINGS)
_COMPARISON_COLUMNS = (*ATTRIBUTES, "failure", *_KEY_READINGS, PENDING_SECTORS)
_PROFILED_TABLES = ("drive_days", "drive_state", "scoring_day")


def validate_telemetry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split telemetry into clean and quarantine tables; count validation results per file date."""
    validated_df = quarantine_telemetry(
        load(spark, sf_dir, "drive_days"), new_run_folder(spark, "validated")
    )
    return validation.build_delivery_report(validated_df)


VALIDATE_TELEMETRY_SQL = f"""
WITH checked AS (
    SELECT *, CASE WHEN coalesce(trim(serial_number, ' '), '') = '' THEN 'no_serial'
        WHEN date IS NULL THEN 'no_date'
        WHEN failure IS NULL OR failure NOT IN (0, 1) THEN 'bad_flag' END AS fault
    FROM {nan_to_null_sql("drive_days")}
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY serial_number, date, fault
        ORDER BY {order_desc_sql("failure", *ATTRIBUTES, *COMMON_READINGS, "file_date")}) AS place
    FROM checked
)
SELECT file_date, coalesce(fault, if(place = 1, 'valid', 'repeated')) AS verdict,
    count(*) AS row_count, count(*) FILTER (date < file_date) AS late_rows
FROM ranked GROUP BY 1, 2
"""


def chronological_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number each drive's days by event date, regardless of arrival order, and compute the gaps."""
    return drive_days.sequence_drive_days(load(spark, sf_dir, "drive_days"))


CHRONOLOGICAL_ORDER_SQL = f"""
SELECT serial_number, date, (row_number() OVER history)::INT AS day_number,
    (date - lag(date) OVER history)::INT AS gap_days,
    count(*) AS row_count, min(file_date) AS first_file_date
FROM drive_days WHERE {KEYS_NOT_NULL} GROUP BY 1, 2
WINDOW history AS (PARTITION BY serial_number ORDER BY date)
"""


def outer_join_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full outer join each day's telemetry to the next observed day's on serial number."""
    return drive_days.join_next_day(
        load(spark, sf_dir, "drive_days"), _COMPARISON_COLUMNS
    )


OUTER_JOIN_DAYS_SQL = f"""
WITH {DEDUPED_DAYS_CTE}, pairs AS (
    SELECT date AS day, lead(date) OVER (ORDER BY date) AS next_day FROM kept GROUP BY date
    QUALIFY next_day IS NOT NULL
), a AS (
    SELECT * FROM pairs JOIN kept ON date = day
), b AS (
    SELECT * FROM pairs JOIN kept ON date = next_day
)
SELECT day AS date, next_day AS date_dup, serial_number,
    CASE WHEN a.date IS NULL THEN 'later' WHEN b.date IS NULL THEN 'earlier' ELSE 'both' END
        AS side,
    {format_each("a.{0}, b.{0} AS {0}_dup", _COMPARISON_COLUMNS)}
FROM a FULL JOIN b USING (day, next_day, serial_number)
"""


def union_drifting_schemas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the telemetry history and the scoring day by name, allowing for SMART schema drift."""
    return drive_days.union_telemetry(
        {name: load(spark, sf_dir, name) for name in ("drive_days", "scoring_day")}
    )


UNION_DRIFTING_SCHEMAS_SQL = f"""
SELECT source, {format_each("{0}", BASE_COLUMNS + smart_columns([*COMMON_SMART_IDS, 240]))} FROM (
    SELECT 'drive_days' AS source, * FROM drive_days
    UNION ALL BY NAME
    SELECT 'scoring_day' AS source, * FROM scoring_day
)
"""


def table_shape(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the row counts and columns of the telemetry, training and scoring tables."""
    return profiling.get_table_shapes(
        {name: load(spark, sf_dir, name) for name in _PROFILED_TABLES}
    )


TABLE_SHAPE_SQL = format_each(
    """
SELECT '{0}' AS table_name, (SELECT count(*) FROM {0}) AS row_count, count(*)::INT AS column_count,
    string_agg(column_name, ',') AS column_names
FROM (DESCRIBE {0})
""",
    _PROFILED_TABLES,
    "UNION ALL",
)


def preview_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five telemetry rows in a deterministic order."""
    return profiling.preview(load(spark, sf_dir, "drive_days"), _PREVIEW_COLUMNS)


PREVIEW_ROWS_SQL = f"""
SELECT (row_number() OVER (ORDER BY {format_each("{0} NULLS LAST", _PREVIEW_COLUMNS)}))::INT AS position,
    {format_each("{0}", _PREVIEW_COLUMNS)}
FROM drive_days QUALIFY position <= 5
"""


def reading_coverage_by_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each reading's coverage by model and whether fleet-wide pruning would drop it."""
    return profiling.compute_coverage_by_model(load(spark, sf_dir, "drive_days"))


READING_COVERAGE_BY_MODEL_SQL = f"""
WITH cells AS (
    SELECT model, unnest({list(COMMON_READINGS)}) AS column_name,
        unnest([{format_each("{0} IS NULL")}]) AS missing
    FROM {nan_to_null_sql("drive_days")}
), counted AS (
    SELECT model, column_name, count(*) AS row_count, count(*) FILTER (missing) AS gaps
    FROM cells GROUP BY 1, 2
)
SELECT model, column_name, row_count, gaps / row_count AS null_fraction,
    gaps / row_count < 0.5 AS kept_for_model,
    sum(gaps) OVER fleet / sum(row_count) OVER fleet < 0.5 AS kept_for_fleet
FROM counted WINDOW fleet AS (PARTITION BY column_name)
"""


def approx_reading_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of each raw SMART counter by model to show normal ranges and outliers."""
    return profiling.estimate_counter_quantiles(load(spark, sf_dir, "drive_days"))
