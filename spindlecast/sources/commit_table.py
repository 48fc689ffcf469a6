"""Versioned Parquet tables that stay consistent when a job fails or is retried."""

import itertools
import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spindlecast.sources.filesystem import Location
from spindlecast.sources.tables import empty_table

# Retention for tables updated on every batch. A slow reader may still be on an older version.
RETAINED_VERSIONS = 3

MAX_SMALL_PARTS = 8
SMALL_PART_BYTES = 128 * 2**20


class MicroBatch(NamedTuple):
    """A micro-batch, identified by its stream's persistent ID and its batch number."""

    stream: str
    number: int


class Commit(NamedTuple):
    """A table version: its part directories, their sizes in bytes and each stream's last batch."""

    number: int
    parts: dict[str, int]
    batches: dict[str, int]
    note: dict

    def holds(self, batch: MicroBatch) -> bool:
        return self.batches.get(batch.stream, -1) >= batch.number


_EMPTY_COMMIT = Commit(-1, {}, {}, {})


class CommitTable:
    """A table of part directories that become visible once a numbered commit marker lists them.

    Each write goes to a new directory before its marker is created, so an interrupted write leaves
    the table unchanged. Micro-batch writes are idempotent: replaying a committed batch is a no-op,
    regardless of any commits in between. Concurrent writers are not supported.

    If ``keep_versions`` is set, directories not referenced by that many recent versions are
    deleted, but only if this instance wrote them. :meth:`unused_folders` lists the others.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        keep_versions: int | None = None,
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = schema
        self._keep_versions = keep_versions
        self._known = _EMPTY_COMMIT
        self._written: set[str] = set()

    def latest(self) -> Commit:
        """Return the latest commit, using exponential search to avoid listing all markers."""
        version, step = self._known.number, 1
        while self._marker(version + step).exists():
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self._marker(version + step).exists()
        self._known = self._version(version)
        return self._known

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.latest() is not _EMPTY_COMMIT

    def history(self) -> Iterator[Commit]:
        """Iterate over commits, newest first, reading their markers lazily."""
        return map(self._version, range(self.latest().number, -1, -1))

    def before(self, batch: MicroBatch) -> Commit:
        """Return the last commit preceding a batch, even if the batch is being replayed."""
        return next(
            (commit for commit in self.history() if not commit.holds(batch)),
            _EMPTY_COMMIT,
        )

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the table as of the given commit, defaulting to the latest."""
        parts = (commit or self.latest()).parts
        if parts:
            return self._spark.read.load(self._paths(parts), "parquet", self._schema)
        if self._schema is None:
            raise FileNotFoundError(f"nothing is stored at {self._root.path}")
        return empty_table(self._spark, self._schema)

    def read_as_written(self) -> DataFrame:
        """Read the latest version using the merged schema of its parts, not the declared schema."""
        paths = self._paths(self.latest().parts)
        return (
            self._spark.read.parquet(*paths, mergeSchema=True) if paths else self.read()
        )

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append rows, periodically compacting small parts so the part count tracks data size."""
        parts = self.latest().parts
        small_parts = [part for part, size in parts.items() if size < SMALL_PART_BYTES]
        if len(small_parts) >= MAX_SMALL_PARTS:
            small_parts_df = self._spark.read.parquet(
                *self._paths(small_parts), mergeSchema=True
            )
            df = small_parts_df.hint("rebalance").unionByName(
                df, allowMissingColumns=True
            )
            parts = {
                part: size for part, size in parts.items() if part not in small_parts
            }
        self._commit(parts, df, batch, {})

    def replace(
        self, df: DataFrame, batch: MicroBatch | None = None, note: dict | None = None
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._commit({}, df, batch, note or {})

    def fold(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: MicroBatch | None = None,
        max_parts: int = 4,
    ) -> None:
        """Merge partial aggregates into the table. Readers must also apply ``combine``.

        Most calls only append, so their cost depends on the new rows. Once the table has
        ``max_parts`` parts, they are compacted into one to bound the read cost.
        """
        if len(self.latest().parts) < max_parts:
            self.append(df, batch)
        else:
            self.replace(combine(self.read().unionByName(df)), batch)

    def unused_folders(self, num_versions: int = RETAINED_VERSIONS) -> list[str]:
        """List part paths not referenced by recent versions, for cleanup by a retention policy."""
        parts = {name for name in self._root.names() if name[0].isdigit()}
        return self._paths(sorted(parts - self._needed_by(num_versions)))

    def _commit(
        self,
        retained_parts: dict[str, int],
        df: DataFrame,
        batch: MicroBatch | None,
        note: dict,
    ) -> None:
        latest = self.latest()
        if batch and latest.holds(batch):
            return
        version = latest.number + 1
        part_name = f"{version:010d}-{uuid.uuid4().hex}"
        part_dir = self._root / part_name
        df.write.parquet(part_dir.path)
        batches = latest.batches | ({batch.stream: batch.number} if batch else {})
        commit = Commit(
            version, retained_parts | {part_name: part_dir.size()}, batches, note
        )
        temp_marker = self._root / f"_commits/draft-{part_name}"
        temp_marker.write_text(json.dumps(commit._asdict()))
        temp_marker.move_to(self._marker(version))
        self._written.add(part_name)
        if self._keep_versions and len(self._written) > self._keep_versions:
            for expired_part in self._written - self._needed_by(self._keep_versions):
                (self._root / expired_part).remove()
                self._written.remove(expired_part)

    def _needed_by(self, num_versions: int) -> set[str]:
        recent_commits = itertools.islice(self.history(), num_versions)
        return {part for commit in recent_commits for part in commit.parts}

    def _version(self, version: int) -> Commit:
        if version == self._known.number:
            return self._known
        return Commit(**json.loads(self._marker(version).read_text()))

    def _marker(self, version: int) -> Location:
        return self._root / f"_commits/{version:010d}"

    def _paths(self, parts: Iterable[str]) -> list[str]:
        return [f"{self._root.path}/{part}" for part in parts]
