"""Helpers for building small tables and comparing results."""

import csv
import datetime
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spindlecast.schema import BASE_COLUMNS, build_schema_ddl

HEADER = ",".join(BASE_COLUMNS)

# One character per day: 0 is healthy, 1 is failed and - is no row.
HISTORIES = {
    "A": ("HD1", "00000"),
    "B": ("HD1", "001--"),
    "C": ("HD2", "1----"),
    "D": ("HD2", "----0"),
    "E": ("HD2", "01001"),
    "F": ("HD1", "0--1-"),
    "G": ("HD3", "00---"),
    "H": ("HD3", "01100"),
    "I": ("HD3", "00001"),
}


def day(number):
    """Return the date for a day number, where day 1 is 2023-01-01."""
    return datetime.date(2022, 12, 31) + datetime.timedelta(number)


def make_df(spark, columns, rows):
    """Build a DataFrame from tuples. ``columns`` is a DDL string or a list of known column names."""
    schema = StructType.fromDDL(
        columns if isinstance(columns, str) else build_schema_ddl(columns)
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def make_five_day_telemetry(spark):
    """Build a telemetry DataFrame from ``HISTORIES``, with ``smart_9_raw`` set to the day number."""
    return make_df(spark, [*BASE_COLUMNS, "smart_9_raw"], _make_five_day_rows())


def make_five_daily_files():
    """Return the ``HISTORIES`` telemetry as daily CSV files in a ``{file name: lines}`` mapping."""
    files = {f"{day(number)}.csv": [f"{HEADER},smart_9_raw"] for number in range(1, 6)}
    for row in _make_five_day_rows():
        files[f"{row[0]}.csv"].append(",".join(map(str, row)))
    return files


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def collect_as_dict(df, key_col, value_col):
    pairs = collect_rows(df.select(key_col, value_col))
    assert len(dict(pairs)) == len(pairs), f"{key_col} repeats"
    return dict(pairs)


def sql(data_dir, statement):
    """Run DuckDB SQL over the Parquet tables in ``data_dir``."""
    return open_duckdb(data_dir).sql(statement)


def open_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_same_rows(actual, expected):
    """Assert that two lists of tuples match in any order, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def write_files(output_dir, files):
    """Write ``{relative path: lines}`` under ``output_dir`` and return the directory as a string."""
    for name, lines in files.items():
        path = output_dir / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(output_dir)


def read_csv_parts(csv_dir):
    """Read the CSV part files in ``csv_dir`` in filename order, without Spark."""
    rows = []
    for part_path in sorted(Path(csv_dir).glob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def _make_five_day_rows():
    return [
        (day(number), serial, model, 4, int(flag), number)
        for serial, (model, history) in HISTORIES.items()
        for number, flag in enumerate(history, 1)
        if flag != "-"
    ]


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{v + 0.0:.6g}" if isinstance(v, float) else "" for v in row
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
