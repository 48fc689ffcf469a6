"""Rename Spark's output part files to their target paths.

Each rename costs one request, and a copy on object stores, so large batches run on the executors
using PyArrow. Small batches run on the driver to avoid the overhead of starting Python workers,
as do renames in stores that are only accessible through the Hadoop FileSystem API.
"""

import itertools
import math
import posixpath
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row

from spindlecast.sources.filesystem import Location

FILES_PER_TASK = 1000

_NUM_THREADS = 16


def rename_part_files(root: Location, moves: DataFrame, num_moves: int) -> None:
    """Move the single part file in each ``folder`` to its ``target``, both relative to ``root``.

    ``num_moves`` is the row count of ``moves``. Completed moves are skipped, so retries are safe.
    """
    if num_moves > FILES_PER_TASK and (uri := _arrow_uri(root)):
        _move_on_executors(
            uri, moves.repartition(math.ceil(num_moves / FILES_PER_TASK), "folder")
        )
    else:
        _move_in_session(root, moves)


def _arrow_uri(root: Location) -> str | None:
    """Return a directory's PyArrow URI, or ``None`` if PyArrow is missing or cannot access it."""
    uri = root.uri().replace("s3a://", "s3://", 1)
    try:
        from pyarrow import fs

        filesystem, path = fs.FileSystem.from_uri(uri)
        return (
            uri
            if filesystem.get_file_info(path).type == fs.FileType.Directory
            else None
        )
    except (ImportError, OSError, ValueError, NotImplementedError):
        return None


def _move_on_executors(uri: str, moves: DataFrame) -> None:
    # Serialized by value with no references to this package, which executors may not have.
    def move_partition_files(rows: Iterable[Row]) -> None:
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(uri)
        for move in rows:
            target = f"{root}/{move.target}"
            selector = fs.FileSelector(f"{root}/{move.folder}", allow_not_found=True)
            for entry in filesystem.get_file_info(selector):
                if not entry.base_name.startswith("part-"):
                    continue
                if filesystem.get_file_info(target).type != fs.FileType.NotFound:
                    raise FileExistsError(target)
                filesystem.create_dir(posixpath.dirname(target))
                filesystem.move(entry.path, target)

    moves.foreachPartition(move_partition_files)


def _move_in_session(root: Location, moves: DataFrame) -> None:
    def move_part_file(move: Row) -> None:
        for name in (root / move.folder).names():
            (root / move.folder / name).move_to(root / move.target)

    with ThreadPoolExecutor(_NUM_THREADS) as pool:
        for batch in itertools.batched(moves.toLocalIterator(), FILES_PER_TASK):
            list(pool.map(move_part_file, batch))
