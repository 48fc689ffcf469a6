"""Replay historical data through a streaming job to initialize or rebuild its tables."""

import itertools
import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spindlecast.concurrency import map_concurrently
from spindlecast.sources.filesystem import Location
from spindlecast.sources.workspace import scratch_folder
from spindlecast.streaming.batches import read_parquet_stream

# Small row groups let all cores read a batch in parallel, even if only a few tasks wrote it.
_ROW_GROUP_BYTES = 8 * 2**20


def backfill(
    df: DataFrame,
    date_column: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    max_batches: int = 3,
) -> None:
    """Replay a DataFrame through a streaming job in batches of whole days, oldest first.

    ``date_column`` must not contain nulls. ``start_query`` takes the stream and starts the job.
    It is called once per batch, like a scheduled run, so the job resumes from its checkpoint
    and saved state.
    """
    spark = df.sparkSession
    days = sorted(day for (day,) in df.select(date_column).distinct().collect())
    day_batches = list(itertools.batched(days, math.ceil(len(days) / max_batches) or 1))
    with scratch_folder(spark, "backfill") as scratch:
        staging_dir, landing_dir = (
            Location(spark, scratch) / name for name in ("waiting", "landed")
        )

        def stage_batch(index: int) -> None:
            in_date_range = F.col(date_column).between(
                day_batches[index][0], day_batches[index][-1]
            )
            writer = df.filter(in_date_range).write.option(
                "parquet.block.size", _ROW_GROUP_BYTES
            )
            writer.parquet((staging_dir / str(index)).path)

        map_concurrently(spark, stage_batch, range(len(day_batches)))
        for index in range(len(day_batches)):
            (staging_dir / str(index)).move_to(landing_dir / str(index))
            start_query(
                read_parquet_stream(spark, landing_dir.path, df.columns)
            ).awaitTermination()
