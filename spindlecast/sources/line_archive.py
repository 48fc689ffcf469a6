"""Restore a directory tree from an archive that stores one row per line of text."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.sources.filesystem import Location
from spindlecast.sources.renaming import rename_part_files
from spindlecast.sources.workspace import checkpointed, scratch_folder

LINES_PER_PART = 250_000

_MAX_BROADCAST_FILES = 500_000
_MAX_TASKS = 100_000


@contextmanager
def unpacked(lines: DataFrame, lines_per_part: int = LINES_PER_PART) -> Iterator[str]:
    """Extract ``file_path``, ``line_no`` and ``line_text`` rows into a temporary directory tree.

    Executors write the files using Spark's commit protocol; each is then renamed to its archived
    path. To bound output file size, a file with more than ``lines_per_part`` lines is
    hash-partitioned into a directory of part files, each starting with the original first line.
    """
    spark = lines.sparkSession
    file_stats_df = checkpointed(
        lines.groupBy("file_path").agg(
            F.count("*").alias("lines"),
            F.ceil(F.count("*") / lines_per_part).alias("parts"),
            F.min("line_no").alias("first_line"),
        )
    )
    total_lines, total_parts, num_large_files, unsafe_path = file_stats_df.agg(
        F.zeroifnull(F.sum("lines")),
        F.zeroifnull(F.sum("parts")),
        F.count_if(F.col("parts") > 1),
        F.min(
            F.when(
                F.array_contains(F.split("file_path", "/"), ".."), F.col("file_path")
            )
        ),
    ).first()
    if unsafe_path:
        raise ValueError(f"archived path leaves the folder tree: {unsafe_path}")
    # Over-partition so that large parts rarely hash to the same task.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, 8 * total_lines // lines_per_part
    )
    part_lines_df = _with_parts(
        lines, file_stats_df.filter(F.col("parts") > 1), num_large_files
    )

    partition_key = F.md5(F.concat_ws("#", "file_path", "part")).alias("piece")
    sorted_df = (
        part_lines_df.select(partition_key, "line_no", "line_text")
        .repartition(min(num_partitions, _MAX_TASKS), "piece")
        .sortWithinPartitions("piece", "line_no")
    )
    part_name = F.when(F.col("parts") > 1, F.format_string("part-%05d", "part"))
    moves_df = file_stats_df.withColumn("part", F.explode(_all_part_ids())).select(
        F.concat(F.lit("written/piece="), partition_key).alias("folder"),
        F.concat_ws("/", F.lit("tree"), "file_path", part_name).alias("target"),
    )
    with scratch_folder(spark, "unpacked") as scratch_dir:
        Location(spark, f"{scratch_dir}/tree").make_folder()
        sorted_df.drop("line_no").write.partitionBy("piece").text(
            f"{scratch_dir}/written"
        )
        rename_part_files(Location(spark, scratch_dir), moves_df, total_parts)
        yield f"{scratch_dir}/tree"


def _with_parts(
    lines: DataFrame, large_files_df: DataFrame, num_large_files: int
) -> DataFrame:
    """Assign each line a ``part``, replicating a large file's first line to all of its parts."""
    if not num_large_files:
        return lines.withColumn("part", F.lit(0))
    if num_large_files <= _MAX_BROADCAST_FILES:
        large_files_df = F.broadcast(large_files_df)
    part_id = F.zeroifnull(F.pmod(F.xxhash64("line_no"), "parts"))
    is_first_line = F.col("line_no") == F.col("first_line")
    part_ids = F.when(is_first_line, _all_part_ids()).otherwise(F.array(part_id))
    return lines.join(large_files_df, "file_path", "left").withColumn(
        "part", F.explode(part_ids)
    )


def _all_part_ids() -> Column:
    return F.sequence(F.lit(0), F.col("parts") - 1)
