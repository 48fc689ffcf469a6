"""Streaming sources and the ``foreachBatch`` runner shared by all streaming jobs.

Each job aggregates a micro-batch with the same operators as its batch counterpart, and tags the
commit with the batch ID. Writes are therefore idempotent: if Spark replays a committed batch after
a restart, the table does not change.
"""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from spindlecast.schema import build_schema_ddl
from spindlecast.sources.commit_table import MicroBatch
from spindlecast.sources.daily_files import DailyFiles
from spindlecast.sources.filesystem import Location, build_recursive_glob

FILES_PER_BATCH = 100

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    columns: Iterable[str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder recursively, using the declared column types."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(build_schema_ddl(columns))
        .parquet(folder)
    )


def for_each_batch(
    stream_df: DataFrame,
    output: str,
    handler: Callable[[DataFrame, MicroBatch], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that checkpoints under ``output``, next to its tables.

    ``interval`` is the trigger interval, such as '10 minutes'. If unset, stop once caught up.
    """
    checkpoint_dir = Location(stream_df.sparkSession, f"{output}/progress")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            batch_df,
            MicroBatch(
                json.loads((checkpoint_dir / "metadata").read_text())["id"], batch_id
            ),
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir.path)
        .trigger(**trigger)
        .start()
    )


def for_each_file_batch(
    spark: SparkSession,
    folder: str,
    output: str,
    handler: Callable[[DailyFiles, MicroBatch], None],
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass new files under a folder to ``handler``, each in exactly one micro-batch.

    Only paths are streamed, at most ``files_per_batch`` at a time. The contents are read by the
    batch reader, which handles headers and splits large files across tasks.
    """
    pattern = build_recursive_glob(spark, folder)
    listing_df = _create_stream_reader(spark, files_per_batch).load(
        pattern, "binaryFile", _LISTING_SCHEMA
    )

    def process_files(paths_df: DataFrame, batch: MicroBatch) -> None:
        paths = [row.path for row in paths_df.collect()]
        if paths:
            handler(DailyFiles(spark, folder, paths), batch)

    return for_each_batch(listing_df.select("path"), output, process_files, interval)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default Spark ignores files a week older than the newest, such as restored ones.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
