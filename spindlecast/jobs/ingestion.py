"""Ingest raw telemetry into validated, typed tables."""

import itertools
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.functions.csv_text import parse_file_date
from spindlecast.operators.file_audit import audit_files
from spindlecast.operators.validation import VALID, with_verdicts
from spindlecast.schema import BASE_COLUMNS, build_schema_ddl
from spindlecast.sources.daily_files import (
    DailyFiles,
    FileDay,
    read_lines,
    strip_part_suffix,
)
from spindlecast.sources.filesystem import Location
from spindlecast.sources.tables import write_parquet


def audit_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit every file under ``input_dir`` using the same validation rules as the readers.

    Each part file of a large day is validated separately, using the day's file name. Hidden CSV
    files and zero-byte files have a ``status`` but no counts.
    """
    skipped_df = DailyFiles(spark, input_dir).invisible_files()
    skipped_df = skipped_df.select(
        "file_path",
        parse_file_date("file_path").alias("file_day"),
        F.expr("reason AS status"),
    )
    audited_df = audit_files(
        read_lines(spark, input_dir), strip_part_suffix("file_path")
    )
    return audited_df.unionByName(skipped_df, allowMissingColumns=True)


def compact_daily_files(
    spark: SparkSession, input_dir: str, output_path: str, days_per_batch: int = 10
) -> DataFrame:
    """Compact daily CSV files into one Parquet dataset, partitioned by ``file_day``.

    The first batch overwrites any existing output, and later batches write only their own
    partitions. Subsequent runs read only days with new or changed files, but do a full rebuild if a
    stored day no longer has source rows. There is no shuffle, so a very large day is written with
    the same parallelism as it is read.
    """
    files = DailyFiles(spark, input_dir)
    progress_dir = Location(spark, output_path) / "_progress"
    processed_days, reading_columns = {}, []
    for marker_name in progress_dir.names()[-1:]:
        processed_days, reading_columns = json.loads(
            (progress_dir / marker_name).read_text()
        )
    pending_days = [
        day for day in files.days if processed_days.get(str(day.day)) != day.fingerprint
    ]
    if _has_stale_partition(files, processed_days, pending_days):
        processed_days, reading_columns, pending_days = {}, [], files.days
    pending_files = files.of_days(pending_days)
    reading_columns = list(dict.fromkeys([*reading_columns, *pending_files.readings]))
    columns = [*BASE_COLUMNS, *reading_columns]

    for batch_days in list(itertools.batched(pending_days, days_per_batch)) or (
        [] if processed_days else [()]
    ):
        batch_df = pending_files.of_days(batch_days).rows(columns).drop("file_path")
        if processed_days:
            # Overwrite only this batch's partitions so that retries are idempotent.
            batch_df.write.option("partitionOverwriteMode", "dynamic").parquet(
                output_path, mode="overwrite", partitionBy="file_day"
            )
        else:
            write_parquet(batch_df, output_path, ["file_day"])
        processed_days |= {str(day.day): day.fingerprint for day in batch_days}
        _write_progress_marker(
            progress_dir, json.dumps([processed_days, reading_columns])
        )
    return spark.read.schema(build_schema_ddl([*columns, "file_day"])).parquet(
        output_path
    )


def quarantine_telemetry(telemetry_df: DataFrame, output_path: str) -> DataFrame:
    """Write valid rows to ``table=clean`` and the rest to ``table=quarantine`` under ``output_path``.

    Both partitions are written in one pass. Return all stored rows with their ``verdict``.
    """
    target_table = F.when(F.col("verdict") == VALID, "clean").otherwise("quarantine")
    return write_parquet(
        with_verdicts(telemetry_df).withColumn("table", target_table),
        output_path,
        ["table"],
    )


def _has_stale_partition(
    files: DailyFiles, processed_days: dict[str, int], pending_days: list[FileDay]
) -> bool:
    """Check whether a stored day has no source files or rows left to overwrite its partition."""
    if not processed_days.keys() <= {str(day.day) for day in files.days}:
        return True
    changed_days = [day for day in pending_days if str(day.day) in processed_days]
    if not changed_days:
        return False
    return files.of_days(changed_days).rows([]).select(
        "file_day"
    ).distinct().count() < len(changed_days)


def _write_progress_marker(progress_dir: Location, content: str) -> None:
    """Atomically write a progress marker named with the next sequence number."""
    temp_file = progress_dir.sibling(f"_draft-{uuid.uuid4().hex}")
    temp_file.write_text(content)
    temp_file.move_to(progress_dir / f"{len(progress_dir.names()):010d}")
