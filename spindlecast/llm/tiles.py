"""Partition buckets into tiles of bounded size for pairwise comparison, regardless of skew.

A bucket larger than ``tile_rows`` is hashed into slices. Each slice forms a tile, as does each pair
of slices, so every pair of rows in a bucket is compared in exactly one tile.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast.llm.workers import Batches
from spindlecast.operators.skew import look_up


def partition_into_tiles(df: DataFrame, tile_rows: int) -> DataFrame:
    """Repartition rows with a ``bucket`` and a ``node``, sorted by bucket, ``tile`` and ``side``.

    In a single-slice tile, ``side`` is 0 and all rows must be compared with each other. In a
    two-slice tile, rows with side -1 must be compared with rows with side 1.

    Rows that share the optional ``clique`` value need no comparison. A bucket's largest clique gets
    dedicated slices that form no tiles among themselves, so its cost is linear in its size.
    """
    clique = F.col("clique") if "clique" in df.columns else F.lit(None).cast("long")
    clique_counts = df.groupBy("bucket", clique.alias("core")).count()
    clique_size = F.nvl2("core", "count", F.lit(0))
    bucket_size = F.sum("count")
    bucket_stats = clique_counts.groupBy("bucket").agg(
        F.max_by("core", clique_size).alias("core"),
        F.ceil(F.max(clique_size) / tile_rows).alias("core_slices"),
        F.ceil((bucket_size - F.max(clique_size)) / tile_rows).alias("rest_slices"),
        (bucket_size > tile_rows).alias("is_crowded"),
    )
    core_slices = F.zeroifnull("core_slices")
    rest_slices = F.coalesce("rest_slices", F.lit(1))
    in_core = clique == F.col("core")
    node_hash = F.xxhash64("node")
    paired_slice = F.col("other")
    row_slice = F.when(in_core, F.pmod(node_hash, core_slices)).otherwise(
        core_slices + F.pmod(node_hash, rest_slices)
    )
    first_slice = F.when(in_core, core_slices).otherwise(0)
    last_slice = core_slices + rest_slices - 1
    return (
        look_up(df, bucket_stats.filter("is_crowded"), "bucket")
        .withColumn(
            "other",
            F.explode(
                F.when(first_slice <= last_slice, F.sequence(first_slice, last_slice))
            ),
        )
        .select(
            *df.columns,
            (
                F.least(row_slice, paired_slice) * (last_slice + 1)
                + F.greatest(row_slice, paired_slice)
            ).alias("tile"),
            F.signum(row_slice - paired_slice).cast("byte").alias("side"),
        )
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "side")
    )


def rebatch_by_tile(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch a partition from :func:`partition_into_tiles` into whole tiles, with tile offsets."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        bucket = rows["bucket"].to_numpy()
        tile = rows["tile"].to_numpy()
        starts = (
            np.flatnonzero((bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1])) + 1
        )
        if len(starts):
            yield rows.slice(0, starts[-1]), np.concatenate([[0], starts])
            rows = rows.slice(starts[-1])
        pending = [rows] if len(rows) else []
    for rows in pending:
        yield rows, np.array([0, len(rows)])
