"""Inspect delivered files before loading them.

The input has one row per line: ``file_path``, ``line_no`` and ``line_text``. It may come from an
archive table or from ``daily_files.read_lines``. A file's header is its lowest-numbered line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.functions.csv_text import (
    count_fields,
    parse_file_date,
    has_required_columns,
    split_fields,
)
from spindlecast.schema import BASE_COLUMNS, SERIAL, SMART_PATTERN
from spindlecast.sources.workspace import checkpointed


def audit_files(lines: DataFrame, name: Column | str = "file_path") -> DataFrame:
    """Give each file's day, size and malformed lines, and the first ``status`` that applies.

    ``name``, an expression of ``file_path``, is what has to be named for a day.
    """
    could_be_header = F.col("line_text").contains(SERIAL)
    names_required = F.when(
        could_be_header, has_required_columns(split_fields("line_text"))
    )
    # No text enters the aggregates, so they are hash tables and nothing is sorted.
    by_width = lines.groupBy("file_path", count_fields("line_text").alias("width")).agg(
        F.count("*").alias("lines"),
        F.min("line_no").alias("line_no"),
        F.min_by(names_required.eqNullSafe(True), "line_no").alias("usable"),
    )
    files = by_width.groupBy("file_path").agg(
        F.min_by("width", "line_no").alias("column_count"),
        F.min_by("usable", "line_no").alias("usable"),
        (F.sum("lines") - 1).alias("data_lines"),
        (F.sum("lines") - F.min_by("lines", "line_no")).alias("malformed_lines"),
    )
    file_day = parse_file_date(name)
    status = (
        F.when(~F.endswith(name, F.lit(".csv")), "not_csv")
        .when(file_day.isNull(), "bad_name")
        .when(~F.col("usable"), "missing_columns")
        .when(F.col("data_lines") == 0, "empty")
        .otherwise("ok")
    )
    return files.select(
        "file_path",
        file_day.alias("file_day"),
        "column_count",
        "data_lines",
        "malformed_lines",
        status.alias("status"),
    )


def detect_header_drift(lines: DataFrame) -> DataFrame:
    """Tell for each column name which daily files carry it, on which days and in which place."""
    firsts = lines.groupBy("file_path").agg(F.min("line_no").alias("line_no"))
    # Files usually start at the same number, and then this filter alone leaves only headers.
    early = lines.filter(F.col("line_no") <= firsts.select(F.max("line_no")).scalar())
    fields = (
        checkpointed(
            early.join(firsts, ["file_path", "line_no"], "left_semi").distinct()
        )
        .withColumn("file_day", parse_file_date("file_path"))
        .filter(F.col("file_day").isNotNull())
        .withColumn("header", split_fields("line_text"))
        .select(
            "file_day", "header", F.posexplode("header").alias("index", "column_name")
        )
    )
    name = F.col("column_name")
    position = F.col("index") + 1
    # Every header has exactly one first field, so counting those counts the files.
    all_files = fields.select(F.count_if(position == 1)).scalar()
    first_mention = F.array_position("header", name) == position
    kind = (
        F.when(name.isin(*BASE_COLUMNS), "base")
        .when(name.rlike(SMART_PATTERN), "smart")
        .otherwise("other")
    )
    columns = (
        fields.filter(name != "")
        .groupBy(name)
        .agg(
            F.count_if(first_mention).alias("files_with"),
            F.min("file_day").alias("first_day"),
            F.max("file_day").alias("last_day"),
            F.min(position).alias("min_position"),
            F.max(position).alias("max_position"),
        )
    )
    return columns.select(
        name,
        kind.alias("kind"),
        "files_with",
        (all_files - F.col("files_with")).alias("files_without"),
        *("first_day", "last_day", "min_position", "max_position"),
    )
