"""Read directory trees of daily telemetry files, each named ``YYYY-MM-DD.csv`` with its own header.

A very large day may instead be a directory of that name containing Spark-style ``part-*`` files,
each with a header. Directories are read recursively, including those named ``_*`` or ``.*``.
"""

import copy
import datetime
import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F

from spindlecast.functions.csv_text import (
    DAY_PATTERN,
    parse_cell_sql,
    count_fields,
    parse_file_date,
    has_required_columns,
    split_fields,
)
from spindlecast.schema import (
    ALL_READINGS,
    BASE_COLUMNS,
    COLUMN_TYPES,
    SERIAL,
    SMART_PATTERN,
    COMMON_READINGS,
)
from spindlecast.sources.filesystem import (
    Location,
    list_hidden_files,
    list_input_uris,
    literal_path,
    build_recursive_glob,
)
from spindlecast.sources.tables import literal_table
from spindlecast.sources.workspace import cached, checkpointed

REJECT_SCHEMA = "file_path string, reason string, line_text string"
MAX_BROADCAST_BYTES = 256 * 2**20

_DAY_OR_PART_GLOB = "{[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9].csv,part-*}"
_NON_BLANK_PATTERN = r"[^\x00-\x20]"
_PART_SUFFIX_PATTERN = rf"(?<={DAY_PATTERN}\.csv)/part-[^/]*\z"


class FileDay(NamedTuple):
    """One day's file count and a fingerprint of the files' paths, sizes and modification times."""

    day: datetime.date
    files: int
    fingerprint: int


class ParsedLines(NamedTuple):
    """Typed rows parsed from daily files, plus rejected files and lines with their reasons."""

    rows: DataFrame
    rejects: DataFrame


def compute_fingerprint(days: Sequence[FileDay]) -> str:
    """Hash the file metadata for the given days so that a job can detect stale saved results."""
    return hashlib.sha256(repr([tuple(day) for day in days]).encode()).hexdigest()[:32]


class DailyFiles:
    """A daily file reader that handles schema drift by resolving columns by header name.

    A first pass finds each file's header. The lines are then read in one splittable text scan and
    joined to their file's column positions, so plan size is independent of the number of schemas.
    :attr:`days` opens no files, and a reader from :meth:`of_days` opens only those for its days.

    ``paths`` restricts the reader to specific files under ``folder``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, paths: Sequence[str] | None = None
    ):
        self._spark = spark
        self._root = Location(spark, folder)
        self._is_whole = read_all = paths is None
        self._patterns = (
            [build_recursive_glob(spark, folder)]
            if read_all
            else list(map(literal_path, paths))
        )
        self._only_days: list[datetime.date] | None = None

    def of_days(self, days: Sequence[FileDay]) -> "DailyFiles":
        """Return a copy of this reader filtered to a subset of its :attr:`days`.

        Filtered readers reuse the directory listing. If this reader has already loaded its
        headers, they are reused too, and :attr:`readings` is unchanged.
        """
        reader = copy.copy(self)
        reader._only_days = [day.day for day in days]
        reader._text = reader._narrowed(self._text)
        attrs = vars(reader)
        attrs.pop("days", None)
        for attr_name in attrs.keys() & {"_listing", "_headers"}:
            attrs[attr_name] = reader._narrowed(attrs[attr_name])
        return reader

    @cached_property
    def days(self) -> list[FileDay]:
        """List the days that have files, oldest first, using only the directory listing."""
        by_day = self._listing.filter(F.col("file_day").isNotNull()).groupBy("file_day")
        return sorted(
            map(FileDay._make, by_day.agg(F.count("*"), F.bit_xor("stamp")).collect())
        )

    @property
    def readings(self) -> list[str]:
        """List the SMART columns found in any valid header, with the common ones first."""
        found = {row.reading for row in self._totals}
        return [
            name
            for name in dict.fromkeys(COMMON_READINGS + ALL_READINGS)
            if name in found
        ]

    @property
    def reading_groups(self) -> list[list[str]]:
        """Group :attr:`readings` by the set of files they appear in."""
        file_set_keys = {
            row.reading: (row.files, row.fingerprint) for row in self._totals
        }
        groups = defaultdict(list)
        for name in self.readings:
            groups[file_set_keys[name]].append(name)
        return list(groups.values())

    def rows(
        self, columns: Sequence[str] | None = None, with_presence: bool = False
    ) -> DataFrame:
        """Read ``file_path``, ``file_day`` and typed columns from every well-formed line.

        ``columns`` defaults to the base columns plus :attr:`readings`. Missing columns are null.
        ``with_presence`` adds a ``has_<column>`` flag per column, true if the file contains it.
        """
        columns = [*BASE_COLUMNS, *self.readings] if columns is None else columns
        return self._parsed(columns, with_presence)

    @contextmanager
    def read(
        self, columns: Sequence[str] | None = None, with_presence: bool = False
    ) -> Iterator[ParsedLines]:
        """Yield :meth:`rows` and the rejected files and lines from a single scan.

        The raw text is cached within the context. Header detection also uses the cache, unless
        :attr:`readings` was accessed earlier. Each action reparses the rows, so evaluate them once.
        """
        with cached(self._text):
            rejects_df = (
                self.skipped_files()
                .unionByName(self._malformed_lines())
                .hint("rebalance")
            )
            yield ParsedLines(self.rows(columns, with_presence), rejects_df)

    def unopened_files(self) -> DataFrame:
        """Return files rejected from the listing alone: misnamed or in :meth:`invisible_files`."""
        misnamed_df = self._listing.filter(F.col("file_day").isNull())
        misnamed_df = _as_rejects(misnamed_df, _unread_file_reason())
        return (
            misnamed_df.union(self.invisible_files()) if self._is_whole else misnamed_df
        )

    def invisible_files(self) -> DataFrame:
        """Return the files in the whole tree that Spark's readers silently skip.

        Zero-byte daily files, such as failed uploads, get the reason 'no_content'. Files named
        ``_*`` or ``.*`` are included only if they end in ``.csv``; the rest are metadata files.
        """
        files_df = _recursive_reader(self._spark).load(self._patterns, "binaryFile")
        non_empty_df = files_df.select(self._logical_path("_metadata.file_path"))
        paths_df = list_input_uris(files_df).select(
            self._logical_path("uri").alias("file_path")
        )
        paths_df = paths_df.subtract(non_empty_df)
        if hidden_paths := list_hidden_files(self._spark, self._root.path, ".csv"):
            rows = [{"file_path": path} for path in hidden_paths]
            paths_df = paths_df.union(
                literal_table(self._spark, rows, "file_path string")
            )
        return _as_rejects(paths_df, _unread_file_reason())

    def skipped_files(self) -> DataFrame:
        """Return this reader's skipped files: unopened ones and those with 'missing_columns'."""
        invalid_df = _as_rejects(
            self._headers.filter(~F.col("usable")), F.lit("missing_columns")
        )
        return (
            invalid_df.union(self.unopened_files())
            if self._only_days is None
            else invalid_df
        )

    def refused(self, reason: str) -> DataFrame:
        """Return all of this reader's files as rejects with ``reason``, without opening them."""
        return _as_rejects(self._listing, F.lit(reason))

    @cached_property
    def _listing(self) -> DataFrame:
        logical_path = self._logical_path("_metadata.file_path")
        physical_path = _relative_path(self._root, F.col("_metadata.file_path"))
        files_df = _recursive_reader(self._spark).load(self._patterns, "binaryFile")
        return self._narrowed(
            files_df.select(
                logical_path.alias("file_path"),
                parse_file_date(logical_path).alias("file_day"),
                F.xxhash64(physical_path, "length", "modificationTime").alias("stamp"),
            )
        )

    @cached_property
    def _text(self) -> DataFrame:
        return self._narrowed(_read_daily_text(self._spark, self._patterns))

    def _narrowed(self, files: DataFrame) -> DataFrame:
        """Filter to the selected days. The predicate uses only paths, so Spark can prune files."""
        days = self._only_days
        return files if days is None else files.filter(F.col("file_day").isin(days))

    def _parsed(self, columns: Sequence[str], with_presence: bool) -> DataFrame:
        """Parse each line whose field count matches its header into typed columns."""
        # Parse cells in one array per type to keep generated code small for wide schemas.
        columns_by_type = defaultdict(list)
        column_indices = {}
        for name in columns:
            sql_type = COLUMN_TYPES[name]
            column_indices[name] = (sql_type, len(columns_by_type[sql_type]))
            columns_by_type[sql_type].append(f"'{name}'")

        position_exprs = [
            f"transform(array({', '.join(names)}), name -> int(array_position(header, name)) - 1)"
            f" AS {sql_type}_positions"
            for sql_type, names in columns_by_type.items()
        ]
        cell_exprs = [
            f"transform(transform({sql_type}_positions, position -> get(fields, position)),"
            f" cell -> {parse_cell_sql('cell', sql_type)}) AS {sql_type}_cells"
            for sql_type in columns_by_type
        ]
        output_exprs = [
            f"{dtype}_cells[{i}] AS {name}"
            for name, (dtype, i) in column_indices.items()
        ]
        if with_presence:
            output_exprs += [
                f"{dtype}_positions[{i}] >= 0 AS has_{name}"
                for name, (dtype, i) in column_indices.items()
            ]
        # Explode a single-element array so that downstream filters don't each re-split the line.
        return (
            self._lines(position_exprs, len(columns))
            .withColumn("fields", F.explode(F.array(split_fields("line_text"))))
            .filter("size(fields) = width")
            .selectExpr("*", *cell_exprs)
            .selectExpr("file_path", "file_day", *output_exprs)
        )

    def _malformed_lines(self) -> DataFrame:
        """Return lines whose field count differs from their header's, without parsing cells."""
        malformed_df = self._lines([], 0).filter(
            count_fields("line_text") != F.col("width")
        )
        return malformed_df.selectExpr(
            "file_path", "'wrong_field_count' AS reason", "line_text"
        )

    @cached_property
    def _headers(self) -> DataFrame:
        """Find each daily file's header and count how often it is repeated in the file."""
        # A valid header must contain the serial column name. Grouping on only those lines keeps
        # the hash aggregate small and avoids a sort.
        candidates_df = (
            self._text.selectExpr(
                "uri",
                f"if(contains(line_text, '{SERIAL}'), line_text, NULL) AS header_text",
                "if(file_block_start = 0, monotonically_increasing_id(), NULL) AS place",
            )
            .groupBy("uri", "header_text")
            .agg(F.min("place").alias("place"), (F.count("*") - 1).alias("repeats"))
        )
        first_lines_df = candidates_df.groupBy("uri").agg(
            F.min_by("header_text", "place").alias("header_text"),
            F.min_by("repeats", "place").alias("repeats"),
        )
        logical_path = self._logical_path("uri")
        header = split_fields("header_text")
        headers_df = first_lines_df.select(
            "uri",
            "header_text",
            "repeats",
            logical_path.alias("file_path"),
            parse_file_date(logical_path).alias("file_day"),
            header.alias("header"),
            has_required_columns(header).alias("usable"),
            F.xxhash64("uri").alias("fingerprint"),
        )
        return checkpointed(headers_df).filter(F.col("file_day").isNotNull())

    @cached_property
    def _totals(self) -> list[Row]:
        """Collect statistics for valid files: one overall row and one row per SMART column."""
        readings = F.array_distinct(
            F.filter("header", lambda name: name.rlike(SMART_PATTERN))
        )
        return (
            self._headers.filter("usable")
            .withColumn("reading", F.explode(F.array_append(readings, None)))
            .groupBy("reading")
            .agg(
                F.expr("count(*) AS files"),
                F.expr("bit_xor(fingerprint) AS fingerprint"),
                F.expr("sum(octet_length(uri || file_path || header_text)) AS bytes"),
            )
            .collect()
        )

    def _lines(self, position_exprs: Sequence[str], num_columns: int) -> DataFrame:
        """Join the data lines of each valid file to its field count and column positions."""
        headers_df = self._headers.filter("usable").selectExpr(
            *("uri", "header_text", "repeats", "file_path", "file_day"),
            "size(header) AS width",
            *position_exprs,
        )
        overhead = 256 + 4 * num_columns
        size = sum(
            row.bytes + row.files * overhead
            for row in self._totals
            if row.reading is None
        )
        # Above the broadcast limit, use a shuffle hash join. AQE handles skew from large files.
        lookup_df = (
            F.broadcast(headers_df)
            if size <= MAX_BROADCAST_BYTES
            else headers_df.hint("shuffle_hash")
        )
        data_lines_df = (
            self._text.select("uri", "line_text")
            .join(lookup_df, "uri")
            .filter(F.col("line_text") != F.col("header_text"))
        )
        repeated_headers_df = (
            headers_df.filter(F.col("repeats") > 0)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "repeats")))
            .select(*headers_df.columns, F.col("header_text").alias("line_text"))
        )
        return data_lines_df.unionByName(repeated_headers_df)

    def _logical_path(self, uri_col: str) -> Column:
        """Return a file's path relative to the root, mapping part files to their day's path."""
        return _relative_path(self._root, strip_part_suffix(uri_col))


def read_status_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``date``, ``serial_number``, ``model`` and ``failed`` by field position.

    A file's first line is always treated as its header. The date comes from the file name,
    ``failed`` is true only if the fifth field is exactly ``1``, and shorter rows are skipped.
    """
    pattern = build_recursive_glob(spark, folder)
    # Lines never contain a carriage return, so the reader drops the header without splitting them.
    lines_df = _daily_reader(spark).csv(
        pattern, "line_text string", header=True, sep="\r", quote="", escape=""
    )
    lines_df = lines_df.select(_source_file_day().alias("date"), "line_text")
    for dropped_df in _find_lines_dropped_as_headers(
        _read_daily_text(spark, [pattern])
    ):
        lines_df = lines_df.union(dropped_df)
    fields_df = lines_df.withColumn(
        "fields", F.explode(F.array(split_fields("line_text", limit=6)))
    )
    return fields_df.filter("date IS NOT NULL AND size(fields) >= 5").selectExpr(
        "date",
        f"nullif(get(fields, 1), '') AS {SERIAL}",
        "nullif(get(fields, 2), '') AS model",
        "get(fields, 4) = '1' AS failed",
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under a directory as ``file_path``, ``line_no`` and ``line_text``.

    ``line_no`` orders the lines of a file but has gaps, since blocks are read independently.
    """
    root = Location(spark, folder)
    index_in_partition = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    block_start = F.col("_metadata.file_block_start").cast("decimal(20, 0)")
    return (
        _recursive_reader(spark)
        .text(build_recursive_glob(spark, folder))
        .select(
            _relative_path(root, F.col("_metadata.file_path")).alias("file_path"),
            (block_start * 2**33 + index_in_partition).alias("line_no"),
            F.col("value").alias("line_text"),
        )
    )


def strip_part_suffix(path: Column | str) -> Column:
    """Strip the ``/part-*`` suffix from a daily part file's path. Other paths are unchanged."""
    return F.regexp_replace(path, _PART_SUFFIX_PATTERN, "")


def _find_lines_dropped_as_headers(text: DataFrame) -> Iterator[DataFrame]:
    """Yield any lines that the CSV reader drops as headers when a file's first line is blank."""
    first_blocks_df = text.filter("file_block_start = 0").withColumns(
        {
            "place": F.monotonically_increasing_id(),
            "filled": F.col("line_text").rlike(_NON_BLANK_PATTERN),
        }
    )
    first_lines_df = first_blocks_df.groupBy("uri").agg(
        F.min_by("filled", "place").alias("starts_filled")
    )
    blank_headers_df = checkpointed(first_lines_df.filter("NOT starts_filled"))
    if not blank_headers_df.isEmpty():
        by_file = (
            first_blocks_df.filter("filled")
            .join(blank_headers_df, "uri")
            .groupBy("uri", "file_day")
        )
        yield by_file.agg(F.min_by("line_text", "place")).drop("uri")


def _unread_file_reason() -> Column:
    """Return the reject reason for a file that was never opened."""
    return (
        F.when(~F.col("file_path").endswith(".csv"), "not_csv")
        .when(parse_file_date("file_path").isNull(), "bad_name")
        .otherwise("no_content")
    )


def _as_rejects(files: DataFrame, reason: Column) -> DataFrame:
    null_text = F.lit(None).cast("string")
    return files.select(
        "file_path", reason.alias("reason"), null_text.alias("line_text")
    )


def _read_daily_text(spark: SparkSession, patterns: list[str]) -> DataFrame:
    return (
        _daily_reader(spark)
        .text(patterns)
        .select(
            F.col("_metadata.file_path").alias("uri"),
            "_metadata.file_block_start",
            _source_file_day().alias("file_day"),
            F.col("value").alias("line_text"),
        )
    )


def _recursive_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True)


def _daily_reader(spark: SparkSession) -> DataFrameReader:
    return _recursive_reader(spark).option("pathGlobFilter", _DAY_OR_PART_GLOB)


def _source_file_day() -> Column:
    """Return the source file's date for a line read by :func:`_daily_reader`.

    This runs for every line, so it relies on the reader's glob to validate non-part file names.
    """
    file_name = F.col("_metadata.file_name")
    parent_dir = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    return F.when(file_name.startswith("part-"), parse_file_date(parent_dir)).otherwise(
        file_name.substr(1, 10).try_cast("date")
    )


def _relative_path(root: Location, uri: Column) -> Column:
    """Convert a file URI to a decoded path relative to ``root``."""
    encoded = F.regexp_replace(uri, "^[^:/]+:(//[^/]*)?", "")
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.substr(decoded, F.lit(len(root.absolute_path().rstrip("/")) + 2))
