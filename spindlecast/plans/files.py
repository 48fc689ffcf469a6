"""Queries over raw daily files, which are archived line by line in ``csv_lines``."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.jobs import ingestion, preprocessing, statistics
from spindlecast.operators import file_audit
from spindlecast.operators.drive_days import is_failure
from spindlecast.operators.profiling import drop_empty_smart_columns
from spindlecast.operators.state import deduplicate_state
from spindlecast.plans import sql_parts
from spindlecast.plans.sql_parts import format_each
from spindlecast.schema import (
    BASE_COLUMNS,
    COLUMN_TYPES,
    POWER_ON_HOURS,
    SERIAL,
    SMART_PATTERN,
    COMMON_READINGS,
    COMMON_STATE_COLUMNS,
    conform_to_schema,
    get_reading_columns,
)
from spindlecast.sources.daily_files import DailyFiles, read_status_log
from spindlecast.sources.line_archive import unpacked
from spindlecast.sources.tables import (
    load,
    save_state,
    replace_blanks_with_null,
    write_parquet,
)
from spindlecast.sources.workspace import new_run_folder
from spindlecast.streaming.ingestion import FileIngestion, ObservationCounts


def _unpack_daily_files(
    spark: SparkSession, sf_dir: str
) -> AbstractContextManager[str]:
    return unpacked(load(spark, sf_dir, "csv_lines"))


def _control_totals(stored: DataFrame) -> dict[str, Column]:
    """Build the named aggregates used to reconcile stored rows with their source."""
    reading_columns = get_reading_columns(stored)
    not_null_sql = "".join(f", {name} IS NOT NULL" for name in reading_columns)
    hours = (
        F.col(POWER_ON_HOURS)
        if POWER_ON_HOURS in reading_columns
        else F.lit(None).cast("bigint")
    )
    totals = {
        "row_count": F.count("*"),
        "drive_count": F.count_distinct(SERIAL),
        "failure_rows": F.count_if(is_failure()),
        "reading_cells": F.expr(
            f"sum(size(array_remove(array(false{not_null_sql}), false)))"
        ),
        "max_capacity_bytes": F.max("capacity_bytes"),
        f"max_{POWER_ON_HOURS}": F.max(hours),
    }
    return {name: total.alias(name) for name, total in totals.items()}


def _typed_cell_sql(name: str) -> str:
    cell = f"nullif(fields[list_position(header, '{name}')], '')"
    sql_type = COLUMN_TYPES[name]
    if sql_type in ("int", "bigint"):
        cell = f"if(try_cast({cell} AS DOUBLE) % 1 = 0, {cell}, NULL)"
    return f"try_cast({cell} AS {sql_type}) AS {name}"


# CTEs ``headers`` (one row per file) and ``lines`` (data lines split into fields).
_LINES_CTE = r"""split AS (
    SELECT file_path, line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
        try_cast(regexp_extract(file_path, '(?:^|/)(\d{4}-\d\d-\d\d)\.csv$', 1) AS DATE)
            AS file_day,
        list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM csv_lines
), headers AS (
    SELECT file_path, file_day, fields AS header FROM split WHERE is_header
), lines AS (
    SELECT headers.*, fields FROM split JOIN headers USING (file_path) WHERE NOT is_header
)"""

# CTE ``typed``: well-formed lines from valid daily files, cast to their column types.
_TYPED_CTE = f"""{_LINES_CTE}, typed AS (
    SELECT file_path, file_day, header,
        {", ".join(map(_typed_cell_sql, BASE_COLUMNS + COMMON_READINGS))},
        len(list_filter(list_zip(header, fields), lambda cell:
            regexp_matches(cell[1], '{SMART_PATTERN}') AND NOT isnan(try_cast(cell[2] AS DOUBLE))
            AND (cell[1] LIKE '%normalized' OR try_cast(cell[2] AS DOUBLE) % 1 = 0))) AS cells
    FROM lines
    WHERE file_day IS NOT NULL AND list_has_all(header, ['serial_number', 'failure'])
        AND len(fields) = len(header)
)"""


def daily_folder_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the daily files as one typed table, matching columns by name to handle schema drift."""
    with _unpack_daily_files(spark, sf_dir) as folder:
        rows = DailyFiles(spark, folder).rows(BASE_COLUMNS + COMMON_READINGS)
        return write_parquet(rows, new_run_folder(spark, "daily-rows"))


DAILY_FOLDER_SCAN_SQL = f"WITH {_TYPED_CTE} SELECT * EXCLUDE (header, cells) FROM typed"


def status_log_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read only the date, serial, model and failure flag from daily files, by field position."""
    with _unpack_daily_files(spark, sf_dir) as folder:
        return write_parquet(
            read_status_log(spark, folder), new_run_folder(spark, "status-log")
        )


STATUS_LOG_SCAN_SQL = f"""
WITH {_LINES_CTE}
SELECT file_day AS date, nullif(fields[2], '') AS serial_number, nullif(fields[3], '') AS model,
    fields[5] = '1' AS failed
FROM lines WHERE file_day IS NOT NULL AND len(fields) >= 5
"""


def daily_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit each delivered file's name, required columns, line count and malformed lines."""
    return file_audit.audit_files(load(spark, sf_dir, "csv_lines"))


DAILY_FILE_AUDIT_SQL = f"""
WITH {_LINES_CTE}
SELECT h.file_path, h.file_day, len(h.header)::INT AS column_count, count(fields) AS data_lines,
    count(*) FILTER (len(fields) != len(h.header)) AS malformed_lines,
    CASE WHEN NOT ends_with(h.file_path, '.csv') THEN 'not_csv'
        WHEN h.file_day IS NULL THEN 'bad_name'
        WHEN NOT list_has_all(h.header, ['serial_number', 'failure']) THEN 'missing_columns'
        WHEN count(fields) = 0 THEN 'empty' ELSE 'ok' END AS status
FROM headers h LEFT JOIN lines USING (file_path)
GROUP BY h.file_path, h.file_day, h.header
"""


def header_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report schema drift: each column's file counts, first and last dates, and position range."""
    return file_audit.detect_header_drift(load(spark, sf_dir, "csv_lines"))


HEADER_DRIFT_REPORT_SQL = f"""
WITH {_LINES_CTE}, names AS (
    SELECT file_path, file_day, unnest(header) AS column_name,
        generate_subscripts(header, 1)::INT AS position
    FROM headers WHERE file_day IS NOT NULL
)
SELECT column_name,
    CASE WHEN column_name IN {BASE_COLUMNS} THEN 'base'
        WHEN regexp_matches(column_name, '{SMART_PATTERN}') THEN 'smart' ELSE 'other' END AS kind,
    count(DISTINCT file_path) AS files_with,
    (SELECT count(file_day) FROM headers) - count(DISTINCT file_path) AS files_without,
    min(file_day) AS first_day, max(file_day) AS last_day,
    min(position) AS min_position, max(position) AS max_position
FROM names WHERE column_name != '' GROUP BY column_name
"""


def compact_daily_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the daily files into one typed dataset and return control totals per written day."""
    with _unpack_daily_files(spark, sf_dir) as folder:
        stored = ingestion.compact_daily_files(
            spark, folder, new_run_folder(spark, "compacted")
        )
    return stored.groupBy("file_day").agg(*_control_totals(stored).values())


COMPACT_DAILY_FILES_SQL = f"""
WITH {_TYPED_CTE}
SELECT file_day, count(*) AS row_count, count(DISTINCT serial_number) AS drive_count,
    count(*) FILTER (failure = 1) AS failure_rows, sum(cells)::BIGINT AS reading_cells,
    max(capacity_bytes) AS max_capacity_bytes, max(smart_9_raw) AS max_smart_9_raw
FROM typed GROUP BY file_day
"""


def stream_daily_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the daily files as a stream and return control totals per ingested file."""
    job = FileIngestion(spark, new_run_folder(spark, "ingested"))
    with _unpack_daily_files(spark, sf_dir) as folder:
        job.start(folder).awaitTermination()
    stored = drop_empty_smart_columns(job.rows())
    totals = stored.groupBy("file_path", "file_day").agg(
        *_control_totals(stored).values()
    )
    return totals.drop("drive_count", "max_capacity_bytes")


STREAM_DAILY_FILES_SQL = f"""
WITH {_TYPED_CTE}
SELECT file_path, file_day, count(*) AS row_count, count(*) FILTER (failure = 1) AS failure_rows,
    sum(cells)::BIGINT AS reading_cells, max(smart_9_raw) AS max_smart_9_raw
FROM typed GROUP BY file_path, file_day
"""


def observation_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Persist a row count per drive. Despite its name, ``cost_failure`` ignores failure flags."""
    job = ObservationCounts(spark, new_run_folder(spark, "observations"))
    with _unpack_daily_files(spark, sf_dir) as folder:
        job.start(folder).awaitTermination()
    return job.counts().withColumnRenamed("observations", "cost_failure")


OBSERVATION_COUNT_SQL = f"""
WITH {_TYPED_CTE}
SELECT serial_number, count(*) AS cost_failure FROM typed
WHERE serial_number IS NOT NULL GROUP BY serial_number
"""


def build_training_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training table of lifetime labels and latest readings from the daily files."""
    output_dir = new_run_folder(spark, "preprocessing")
    with _unpack_daily_files(spark, sf_dir) as folder:
        table = preprocessing.build_training_table(
            spark, folder, f"{output_dir}/training_table"
        )
    return conform_to_schema(table, COMMON_STATE_COLUMNS)


# CTE ``kept``: rows deduplicated by drive and file day, keeping the top-ranked row.
_DEDUPED_CTE = f"""{_TYPED_CTE}, kept AS (
    SELECT * REPLACE (file_day AS date) FROM typed WHERE serial_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY serial_number, file_day
        ORDER BY {sql_parts.order_desc_sql("failure", "model", "capacity_bytes")},
            {format_each("list_contains(header, '{0}') DESC, {0} DESC NULLS LAST")}) = 1
)"""

BUILD_TRAINING_TABLE_SQL = f"""
WITH {_DEDUPED_CTE}, {sql_parts.LABELS_CTE}, readings AS (
    SELECT serial_number,
        {format_each("arg_max_null({0}, date) FILTER (list_contains(header, '{0}')) AS {0}")}
    FROM kept GROUP BY serial_number
)
SELECT * EXCLUDE (first_date) FROM labels JOIN readings USING (serial_number)
"""


def resume_from_daily_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the saved training table from new daily files, one quarter at a time."""
    output_dir = new_run_folder(spark, "resumed")
    saved = replace_blanks_with_null(
        drop_empty_smart_columns(load(spark, sf_dir, "drive_state"))
    )
    save_state(deduplicate_state(saved), f"{output_dir}/saved")
    with _unpack_daily_files(spark, sf_dir) as folder:
        table = preprocessing.resume_by_quarter(
            spark, folder, f"{output_dir}/saved", output_dir
        )
    return conform_to_schema(table, COMMON_STATE_COLUMNS)


# The ``saved`` table after processing the files for the quarter starting on ``$quarter``.
RESUMED_QUARTER_SQL = f"""
WITH {_DEDUPED_CTE}, days AS (
    SELECT *, max(date) OVER () AS last_day,
        min(date) OVER (PARTITION BY serial_number) AS first_day
    FROM kept WHERE date_trunc('quarter', date) = $quarter
), drives AS (
    SELECT serial_number, bool_or(first_day < last_day) AS in_time,
        arg_min_null(model, date) AS model, arg_min_null(capacity_bytes, date) AS capacity_bytes,
        sum(if(failure = 0, if(date = last_day, 2000, 1), 0)) AS earned,
        count(*) FILTER (date = first_day AND failure IS DISTINCT FROM 0) AS granted,
        {format_each("arg_max([{0}], date) FILTER (list_contains(header, '{0}')) AS {0}")}
    FROM days GROUP BY serial_number
)
SELECT serial_number, if(s.known, s.model, d.model) AS model,
    if(s.known, s.capacity_bytes, d.capacity_bytes) AS capacity_bytes,
    if(s.known, hard_live_cost - if(hard_live_cost > 2000, 1999, 0) + coalesce(earned, 0),
        earned + granted)::BIGINT AS hard_live_cost,
    {format_each("if(d.{0} IS NULL, s.{0}, d.{0}[1]) AS {0}")}
FROM (SELECT *, true AS known FROM saved) s FULL JOIN drives d USING (serial_number)
WHERE s.known OR in_time
"""


def failure_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the spells found in the daily files and return each model's trimmed mean lifetime."""
    with _unpack_daily_files(spark, sf_dir) as folder:
        means = statistics.compute_failure_statistics(
            spark, folder, new_run_folder(spark, "spells")
        )
    return means.withColumnRenamed("mean_days", "percentile")


FAILURE_STATISTICS_SQL = f"""
SELECT model, mean_days AS percentile
FROM {sql_parts.trimmed_means_sql(sql_parts.closed_spells_sql(f"({STATUS_LOG_SCAN_SQL})"))}
"""
