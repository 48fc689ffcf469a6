"""Read and write single-schema tables as Parquet or as CSV with a header.

A fleet's table folder contains the following tables, each stored as ``<name>.parquet``:

``drive_days``
    Daily telemetry, with the ``file_date`` of each row's source file.
``csv_lines``
    Raw daily files, archived as one row per line.
``drive_state``
    The saved training table: label and latest readings per drive.
``scoring_day``
    A one-day snapshot of the fleet, keyed by ``row_id``.
``submission_template``
    The submission template for ``scoring_day``.
``failure_info``
    Historical spells, each from a drive's first healthy day to its failure.
``prediction_log``
    Predictions by predictor, drive and scoring day.
"""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spindlecast.functions.csv_text import parse_cell_sql
from spindlecast.functions.missing import nan_to_null_sql
from spindlecast.schema import (
    COLUMN_TYPES,
    LABEL_COLUMNS,
    STATE_COLUMNS,
    conform_to_schema,
    quoted,
    get_reading_columns,
    build_schema_ddl,
)
from spindlecast.sources.filesystem import Location

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# CSV part files are read in multiLine mode, which is not splittable, so keep them small.
_ROWS_PER_PART = 200_000

# Top-level entries that Spark creates when writing a table or saving a model.
_OUTPUT_ENTRY_PATTERN = re.compile(
    r"part-.*|\w+=.*|_.*|\.spark-staging-.*|\..*\.crc|metadata|stages"
)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table from a fleet's table folder."""
    return spark.read.parquet(table_path(folder, name))


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in a fleet's table folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def nested_literal(value: Sequence | dict, sql_type: str) -> Column:
    """Build a nested literal from one JSON string, avoiding the per-element calls of ``lit``."""
    return F.from_json(F.lit(json.dumps(value, default=str)), sql_type)


def literal_table(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """Build a small DataFrame. Unlike ``createDataFrame``, this starts no Python worker."""
    parsed = nested_literal(rows, f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    row = F.lit(None).cast(f"struct<{schema}>" if isinstance(schema, str) else schema)
    return spark.range(0).select(row.alias("row")).select("row.*").limit(0)


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a job's input: Parquet if the path ends in ``.parquet``, otherwise CSV."""
    return spark.read.parquet(path) if is_parquet(path) else read_csv(spark, path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a folder of part files with the same header, casting columns by name.

    The schema is not inferred, so serial numbers keep their leading zeros and unknown columns stay
    strings. Integers may be formatted as ``1.0`` or ``4e12``, as some tools do in columns with
    missing values. An empty field is null and ``""`` is an empty string. Files are split across
    tasks by line. Only the small part files written by :func:`write_csv` are read in multiLine
    mode, and may contain quoted line breaks.
    """
    return _cast_columns(_csv_text(spark, path))


def infer_numbers(table: DataFrame) -> DataFrame:
    """Cast each undeclared string column to double if all its non-null values are numeric."""
    undeclared = [
        quoted(c)
        for c, dtype in table.dtypes
        if dtype == "string" and c not in COLUMN_TYPES
    ]
    if not undeclared:
        return table
    checks = (
        f"count({name}) = count(try_cast({name} AS double))" for name in undeclared
    )
    numeric = {
        name
        for name, passed in zip(undeclared, table.selectExpr(*checks).first())
        if passed
    }
    columns = map(quoted, table.columns)
    return table.selectExpr(
        *(f"double({c}) AS {c}" if c in numeric else c for c in columns)
    )


def write_csv(table: DataFrame, path: str) -> None:
    """Overwrite a folder of CSV part files, each with a header. Sort order is preserved."""
    claim_output_path(table.sparkSession, path)
    table.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_PART).csv(
        path, mode="overwrite"
    )


def write_parquet(
    table: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table, and return it as read back from storage."""
    claim_output_path(table.sparkSession, path)
    table.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=list(partition_by)
    )
    stored_df = table.sparkSession.read.schema(table.schema).parquet(path)
    return (
        stored_df
        if stored_df.columns == table.columns
        else conform_to_schema(stored_df, table.columns)
    )


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Mark an output path as owned by this library, raising if it contains unrelated files.

    Overwriting empties the folder first, so this guards against data loss from a mistyped path.
    The ownership marker is a hidden file next to the folder, so it survives an interrupted write.
    Long-running jobs call this first to fail fast.
    """
    target = Location(spark, path)
    marker = _get_ownership_marker(target)
    entries = target.names()
    is_owned = marker.exists() and all(map(_OUTPUT_ENTRY_PATTERN.fullmatch, entries))
    if (entries and not is_owned) or (target.exists() and not target.is_folder()):
        raise FileExistsError(
            f"{path} exists and is not an earlier output of this library"
        )
    if not marker.exists():
        marker.write_text("")


def replace_blanks_with_null(df: DataFrame) -> DataFrame:
    """Replace empty strings and NaN with null."""
    exprs = (
        (
            f"nullif({quoted(name)}, '')"
            if sql_type == "string"
            else nan_to_null_sql(name, sql_type)
        )
        for name, sql_type in df.dtypes
    )
    return df.selectExpr(*exprs).toDF(*df.columns)


def save_state(state_df: DataFrame, path: str) -> None:
    """Overwrite a drive state CSV with all 514 columns. Empty strings and NaN are saved as null."""
    write_csv(
        conform_to_schema(replace_blanks_with_null(state_df), STATE_COLUMNS), path
    )


def load_state(
    spark: SparkSession, path: str | None, columns: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Load the saved drive state, or an empty DataFrame with the same schema if none exists."""
    if path is None or not Location(spark, path).exists():
        return empty_table(spark, build_schema_ddl(columns))
    return conform_to_schema(read_table(spark, path), columns)


def load_reported_state(spark: SparkSession, path: str | None) -> DataFrame:
    """Load drive state like :func:`load_state`, but prune empty reading columns from CSV input.

    One cheap scan finds the populated columns, which costs less than casting hundreds of empty ones.
    """
    if path is None or is_parquet(path) or not Location(spark, path).exists():
        return load_state(spark, path)
    raw_df = _csv_text(spark, path)
    readings = get_reading_columns(raw_df)
    cells_sql = f"array({', '.join(readings)})"
    indices_expr = F.expr(
        f"array_compact(transform({cells_sql}, (cell, i) -> if(cell != '', i, NULL)))"
    )
    populated_indices = sorted(
        row[0] for row in raw_df.select(F.explode(indices_expr)).distinct().collect()
    )
    columns = [*LABEL_COLUMNS, *(readings[index] for index in populated_indices)]
    return conform_to_schema(
        _cast_columns(
            raw_df.selectExpr(*(name for name in columns if name in raw_df.columns))
        ),
        columns,
    )


def _csv_text(spark: SparkSession, path: str) -> DataFrame:
    is_folder = Location(spark, path).is_folder()
    is_multiline = is_folder and _get_ownership_marker(Location(spark, path)).exists()
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, multiLine=is_multiline, enforceSchema=not is_folder, nullValue="\0"
    )


def _cast_columns(text: DataFrame) -> DataFrame:
    def build_cast_sql(name: str) -> str:
        sql_type = COLUMN_TYPES.get(name, "string")
        return (
            quoted(name)
            if sql_type == "string"
            else f"{parse_cell_sql(name, sql_type)} AS {name}"
        )

    return text.selectExpr(*map(build_cast_sql, text.columns))


def _get_ownership_marker(output: Location) -> Location:
    return output.sibling(f".{output.name}.spindlecast")
