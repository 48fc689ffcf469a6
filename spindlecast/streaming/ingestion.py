"""Ingest daily CSV files as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spindlecast.schema import (
    ALL_READINGS,
    BASE_COLUMNS,
    SERIAL,
    conform_to_schema,
    build_schema_ddl,
)
from spindlecast.sources.commit_table import RETAINED_VERSIONS, MicroBatch, CommitTable
from spindlecast.sources.daily_files import REJECT_SCHEMA, DailyFiles
from spindlecast.streaming.batches import FILES_PER_BATCH, for_each_file_batch

INGESTED_COLUMNS = ("file_path", "file_day", *BASE_COLUMNS, *ALL_READINGS)


class FileIngestion:
    """Appends parsed rows from daily files to a typed table, and rejects to a separate table."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._output = output
        self._rows = CommitTable(
            spark, f"{output}/rows", build_schema_ddl(INGESTED_COLUMNS)
        )
        self._rejects = CommitTable(spark, f"{output}/rejects", REJECT_SCHEMA)

    def start(
        self,
        folder: str,
        files_per_batch: int = FILES_PER_BATCH,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Process new files in ``folder``. Without a trigger ``interval``, stop once caught up."""
        _log_ignored_files(DailyFiles(self._spark, folder), self._rejects)
        return for_each_file_batch(
            self._spark, folder, self._output, self._store, files_per_batch, interval
        )

    def rows(self) -> DataFrame:
        """Read the ingested rows with the declared schema, including all 510 SMART columns.

        Columns that no batch wrote are null literals, so querying them scans no rows.
        """
        return conform_to_schema(self._rows.read_as_written(), INGESTED_COLUMNS)

    def rejects(self) -> DataFrame:
        """Read the rejected files and lines with their rejection reasons."""
        return self._rejects.read()

    def _store(self, files: DailyFiles, batch: MicroBatch) -> None:
        # Writing hundreds of empty columns is several times slower, and they read as null anyway.
        with files.read() as parsed:
            self._rows.append(parsed.rows, batch)
            self._rejects.append(parsed.rejects, batch)


class ObservationCounts:
    """Maintains a running row count per serial number."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._output = output
        self._counts = CommitTable(
            spark,
            f"{output}/counts",
            f"{SERIAL} string, observations bigint",
            RETAINED_VERSIONS,
        )
        self._skipped = CommitTable(spark, f"{output}/skipped_files", REJECT_SCHEMA)

    def start(
        self,
        folder: str,
        files_per_batch: int = FILES_PER_BATCH,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Process new files in ``folder``. Without a trigger ``interval``, stop once caught up."""
        _log_ignored_files(DailyFiles(self._spark, folder), self._skipped)
        return for_each_file_batch(
            self._spark, folder, self._output, self._count, files_per_batch, interval
        )

    def counts(self) -> DataFrame:
        """Read the cumulative ``observations`` count per serial number."""
        return _sum_observations(self._counts.read())

    def skipped_files(self) -> DataFrame:
        """Read the skipped files and the reason each was skipped."""
        return self._skipped.read().drop("line_text")

    def _count(self, files: DailyFiles, batch: MicroBatch) -> None:
        observations_df = (
            files.rows([SERIAL]).dropna().withColumn("observations", F.lit(1))
        )
        self._counts.fold(_sum_observations(observations_df), _sum_observations, batch)
        self._skipped.append(files.skipped_files().hint("rebalance"), batch)


def _log_ignored_files(files: DailyFiles, reject_table: CommitTable) -> None:
    """Log each hidden or empty file once, since these never reach a micro-batch."""
    unlogged_df = files.invisible_files().subtract(
        reject_table.read().filter("line_text IS NULL")
    )
    if not unlogged_df.isEmpty():
        reject_table.append(unlogged_df)


def _sum_observations(counts: DataFrame) -> DataFrame:
    return counts.groupBy(SERIAL).agg(F.sum("observations").alias("observations"))
