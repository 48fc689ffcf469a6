"""Incrementally update the drive state between full rebuilds."""

import datetime
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.operators import labels, state
from spindlecast.operators.drive_days import drop_null_keys
from spindlecast.schema import (
    BASE_COLUMNS,
    SERIAL,
    STATE_COLUMNS,
    COMMON_READINGS,
    conform_to_schema,
    get_reading_columns,
    build_schema_ddl,
)
from spindlecast.sources.commit_table import RETAINED_VERSIONS, MicroBatch, CommitTable
from spindlecast.sources.tables import empty_table, load_state, write_parquet
from spindlecast.sources.workspace import session_settings


class DriveSummaries:
    """Persistent drive state that accepts out-of-order, late and duplicate telemetry batches.

    The cost of an update scales with the size of the batch rather than the full history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        reading_columns: Sequence[str] = COMMON_READINGS,
    ):
        self._columns = [*BASE_COLUMNS, *reading_columns]
        self._readings = reading_columns
        empty_summary_df = self._summarise(
            empty_table(spark, build_schema_ddl(self._columns))
        )
        self._table = CommitTable(
            spark, path, empty_summary_df.schema, RETAINED_VERSIONS
        )

    def add(self, telemetry_df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Atomically merge telemetry into the state. An interrupted merge leaves it unchanged."""
        self._table.fold(self._summarise(telemetry_df), labels.merge_summaries, batch)

    def training_table(self, survivor_bonus: int = labels.SURVIVOR_BONUS) -> DataFrame:
        """Build the training table from all batches merged so far."""
        return labels.training_table_from_summaries(self._table.read(), survivor_bonus)

    def _summarise(self, telemetry_df: DataFrame) -> DataFrame:
        return labels.summarise_telemetry(
            conform_to_schema(telemetry_df, self._columns), self._readings
        )


def backfill_by_month(telemetry_df: DataFrame, path: str) -> DriveSummaries:
    """Backfill the summaries at ``path`` from stored telemetry, one ``file_date`` month at a time."""
    spark = telemetry_df.sparkSession
    summaries = DriveSummaries(spark, path, get_reading_columns(telemetry_df))
    months = telemetry_df.select(F.trunc("file_date", "month")).distinct().collect()
    # Each month is contiguous in the input files, so use smaller partitions to keep all cores busy.
    min_partitions = spark.sparkContext.defaultParallelism * max(1, len(months))
    with session_settings(spark, {"spark.sql.files.minPartitionNum": min_partitions}):
        for (month,) in sorted(months):
            in_month = F.col("file_date").between(month, F.last_day(F.lit(month)))
            summaries.add(telemetry_df.filter(in_month))
    return summaries


def resume_training_table(
    telemetry_df: DataFrame, table_path: str, initial_state_path: str | None = None
) -> DataFrame:
    """Add new days to the training table at ``table_path`` as a new version with all 514 columns.

    The first run starts from the table at ``initial_state_path``, or from an empty table. Per-day
    checksums make reruns idempotent. Finalized labels cannot be updated with past data: if an
    already processed day has changed, its rows go to the late-rows table (see
    :func:`open_late_rows_table`), and an unprocessed day before the latest processed day raises
    ``ValueError``. :class:`DriveSummaries` supports both cases.
    """
    spark = telemetry_df.sparkSession
    table = CommitTable(spark, table_path, build_schema_ddl(STATE_COLUMNS))
    processed = table.latest().note.get("days", {})
    incoming = _compute_daily_checksums(telemetry_df)
    new_days = sorted(incoming.keys() - processed.keys())
    if new_days and processed and new_days[0] < max(processed):
        raise ValueError(
            f"{table_path} already runs to {max(processed)} and cannot take {new_days[0]}"
        )

    changed_days = {
        day: incoming[day]
        for day in processed
        if incoming.get(day, processed[day]) != processed[day]
    }
    if changed_days:
        late_df = drop_null_keys(telemetry_df).filter(
            F.col("date").cast("string").isin(*changed_days)
        )
        batch = MicroBatch(
            hashlib.sha256(repr(sorted(changed_days.items())).encode()).hexdigest(), 0
        )
        late_df = late_df.withColumn("reason", F.lit("day_already_held"))
        open_late_rows_table(spark, table_path).append(late_df, batch)
    if new_days or not table.exists():
        if processed:
            telemetry_df = telemetry_df.filter(
                F.col("date") > datetime.date.fromisoformat(max(processed))
            )
        saved_df = (
            table.read() if table.exists() else load_state(spark, initial_state_path)
        )
        updated_df = conform_to_schema(
            state.update_state(saved_df, telemetry_df), STATE_COLUMNS
        )
        table.replace(updated_df, note={"days": incoming | processed})
    return table.read()


def open_late_rows_table(spark: SparkSession, table_path: str) -> CommitTable:
    """Open the table of late-arriving rows for already processed days. Each batch is stored once."""
    return CommitTable(spark, f"{table_path}/late_rows")


def publish_version(df: DataFrame, table_path: str) -> DataFrame:
    """Commit a DataFrame as a new table version and read it back. Earlier versions are preserved."""
    table = CommitTable(df.sparkSession, table_path, df.schema)
    table.replace(df)
    return table.read()


def write_snapshots(
    telemetry_df: DataFrame, output_path: str, interval: int = labels.SNAPSHOT_INTERVAL
) -> DataFrame:
    """Write point-in-time training tables, partitioned by ``as_of`` date."""
    return write_parquet(
        labels.build_snapshots(telemetry_df, interval), output_path, ["as_of"]
    )


def _compute_daily_checksums(telemetry_df: DataFrame) -> dict[str, str]:
    """Compute a checksum of each day's telemetry. Only one row per date is collected to the driver.

    Columns are sorted and Spark's hash skips nulls, so column order and all-null columns are ignored.
    """
    columns = sorted(
        {*BASE_COLUMNS, *get_reading_columns(telemetry_df)}.intersection(
            telemetry_df.columns
        )
    )
    hash_args = ", ".join(
        f"nvl2({name}, hash('{name}'), NULL), {name}" for name in columns
    )
    checksum = F.expr(f"concat_ws(':', count(*), sum(hash({hash_args})))")
    checksums_df = drop_null_keys(telemetry_df).groupBy("date").agg(checksum)
    return {day.isoformat(): value for day, value in checksums_df.collect()}
