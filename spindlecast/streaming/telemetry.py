"""Incrementally update drive state, spells and daily counts from a telemetry stream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spindlecast.jobs.drive_state import DriveSummaries
from spindlecast.operators import spells
from spindlecast.operators.drive_days import DRIVE_DAY_KEY
from spindlecast.schema import SERIAL, SPELL_COLUMNS, COMMON_READINGS, build_schema_ddl
from spindlecast.sources.commit_table import (
    RETAINED_VERSIONS,
    MicroBatch,
    Commit,
    CommitTable,
)
from spindlecast.streaming.batches import for_each_batch


class DriveStateStream:
    """Maintains each drive's label and latest readings, tolerating late and duplicate rows."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        readings: Sequence[str] = COMMON_READINGS,
    ):
        self._output = output
        self._summaries = DriveSummaries(spark, f"{output}/summaries", readings)

    def start(
        self, telemetry_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a trigger ``interval``, stop once caught up."""
        return for_each_batch(telemetry_df, self._output, self._summaries.add, interval)

    def training_table(self) -> DataFrame:
        """Read the training table as of the last committed batch."""
        return self._summaries.training_table()


class SpellStream:
    """Emits each spell as soon as its failure record arrives.

    Days must arrive complete and in order. Late rows and out-of-order days could change spells
    that were already emitted. They are quarantined for ``jobs.statistics.repair_spells``, which
    can be run on ``<output>/spells`` between batches.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self._stretches = CommitTable(
            spark,
            f"{output}/stretches",
            build_schema_ddl(SPELL_COLUMNS),
            RETAINED_VERSIONS,
        )
        self._spells = CommitTable(
            spark, f"{output}/spells", build_schema_ddl(SPELL_COLUMNS)
        )
        self._set_aside = CommitTable(spark, f"{output}/set_aside")

    def start(
        self, telemetry_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a trigger ``interval``, stop once caught up."""
        return for_each_batch(telemetry_df, self._output, self._advance, interval)

    def spells(self) -> DataFrame:
        """Read the closed spells."""
        return self._spells.read()

    def set_aside(self) -> DataFrame:
        """Read the quarantined rows."""
        return self._set_aside.read()

    def _advance(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        previous_commit = self._stretches.before(batch)
        watermark = _get_watermark(previous_commit)
        is_on_time = spells.is_delivered_on_time() & (F.col("date") >= watermark)
        resume_points_df = spells.get_resume_points(
            self._stretches.read(previous_commit)
        )
        status_df = resume_points_df.unionByName(
            spells.to_status_log(batch_df.filter(is_on_time))
        )
        self._stretches.replace(
            spells.split_into_segments(status_df),
            batch,
            _build_watermark_metadata(batch_df, watermark),
        )
        # Avoid duplicates: a repair run may have already written the spells for these days.
        emitted_df = self._spells.read().filter(F.col("failure_date") >= watermark)
        closed_df = spells.filter_closed_segments(self._stretches.read())
        self._spells.append(
            closed_df.join(emitted_df, list(spells.SPELL_KEY), "left_anti"), batch
        )
        self._set_aside.append(batch_df.filter(~is_on_time), batch)


class DailyCountStream:
    """Counts reporting and failed drives per day and model, allowing a few days of lateness.

    The latest ``file_date`` acts as the watermark. Deduplication state is retained only for
    days that can still receive rows, so it does not grow with history.
    """

    def __init__(self, spark: SparkSession, output: str, max_delay_days: int = 7):
        self._output = output
        self._max_delay_days = max_delay_days
        self._open_days = CommitTable(
            spark, f"{output}/open_days", spells.STATUS_SCHEMA, RETAINED_VERSIONS
        )
        self._counts = CommitTable(
            spark,
            f"{output}/counts",
            "date date, model string, drives bigint, failed_drives bigint",
            RETAINED_VERSIONS,
        )
        self._set_aside = CommitTable(spark, f"{output}/set_aside")

    def start(
        self, telemetry_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a trigger ``interval``, stop once caught up."""
        return for_each_batch(telemetry_df, self._output, self._count, interval)

    def counts(self) -> DataFrame:
        """Read the current counts."""
        return _get_latest_counts(self._counts.read())

    def set_aside(self) -> DataFrame:
        """Read rows quarantined for being future-dated, too late, or missing a serial or date."""
        return self._set_aside.read()

    def _count(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        previous_commit = self._open_days.before(batch)
        watermark = _get_watermark(previous_commit)
        is_day_open = F.datediff(watermark, "date") <= self._max_delay_days
        is_on_time = F.datediff("file_date", "date").between(0, self._max_delay_days)
        is_accepted = (F.col(SERIAL).isNotNull() & is_on_time & is_day_open).eqNullSafe(
            True
        )

        drive_days_df = (
            self._open_days.read(previous_commit)
            .filter(is_day_open)
            .unionByName(spells.to_status_log(batch_df.filter(is_accepted)))
            .groupBy(*DRIVE_DAY_KEY, "model")
            .agg(F.max("failed").alias("failed"))
        )
        self._open_days.replace(
            drive_days_df, batch, _build_watermark_metadata(batch_df, watermark)
        )

        updated_counts_df = (
            self._open_days.read()
            .groupBy("date", "model")
            .agg(
                F.count("*").alias("drives"),
                F.count_if("failed").alias("failed_drives"),
            )
        )
        self._counts.fold(updated_counts_df, _get_latest_counts, batch)
        self._set_aside.append(batch_df.filter(~is_accepted), batch)


def _get_watermark(commit: Commit) -> Column:
    """Return the watermark (the latest ``file_date`` seen) from a commit's metadata."""
    return F.lit(commit.note.get("watermark", "0001-01-01")).cast("date")


def _build_watermark_metadata(batch_df: DataFrame, watermark: Column) -> dict:
    new_watermark = F.greatest(F.max("file_date"), watermark)
    return {"watermark": batch_df.agg(new_watermark.cast("string")).first()[0]}


def _get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest counts per day and model. Counts never decrease, so take the maximum."""
    return counts.groupBy("date", "model").agg(
        F.max("drives").alias("drives"), F.max("failed_drives").alias("failed_drives")
    )
