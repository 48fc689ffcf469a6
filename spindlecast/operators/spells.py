"""Compute spells: the intervals from a drive's first healthy day to its next failure.

A drive-day counts as failed if any of its rows reports a failure. In date order, a healthy day
opens a spell unless one is already open, and a failed day closes the open spell, if any.

A *status log* is telemetry projected to ``serial_number``, ``date``, ``model`` and ``failed``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlecast.functions.day_sets import (
    day_block_index,
    subtract_days,
    filter_days_from,
    collect_days,
    earliest_day,
)
from spindlecast.operators.drive_days import DRIVE_DAY_KEY, drop_null_keys, is_failure
from spindlecast.operators.skew import look_up
from spindlecast.schema import SERIAL, SPELL_COLUMNS

SPELL_KEY = (SERIAL, "failure_date")
STATUS_SCHEMA = f"{SERIAL} string, date date, model string, failed boolean"


def to_status_log(telemetry: DataFrame) -> DataFrame:
    """Convert telemetry to a status log, dropping rows with null keys."""
    return drop_null_keys(telemetry).select(
        *DRIVE_DAY_KEY, "model", is_failure().alias("failed")
    )


def aggregate_daily_status(status_log: DataFrame) -> DataFrame:
    """Aggregate a status log to one row per drive-day, taking the max ``failed`` and ``model``."""
    return (
        drop_null_keys(status_log)
        .groupBy(*DRIVE_DAY_KEY)
        .agg(F.max("failed").alias("failed"), F.max("model").alias("model"))
    )


def is_delivered_on_time() -> Column:
    """Check that a row has a non-null serial number and its date matches its file date."""
    return F.col(SERIAL).isNotNull() & (F.col("date") == F.col("file_date")).eqNullSafe(
        True
    )


def spell_days() -> Column:
    """Return the duration of a closed spell in calendar days."""
    return F.datediff("failure_date", "start_date")


def split_into_segments(status_log: DataFrame) -> DataFrame:
    """Split each drive's history into segments, ending a segment at every failed day.

    ``start_date`` is a segment's first healthy day, or null if it has none. ``failure_date`` is its
    failed day, or null while it is open. ``model`` is the max among the rows reporting the failure.
    """
    boundary_days = _filter_boundary_days(drop_null_keys(status_log))
    return _segment_by_failures(boundary_days, F.max("model").alias("model")).select(
        *SPELL_COLUMNS
    )


def filter_closed_segments(segments: DataFrame) -> DataFrame:
    """Keep the segments that have both a start date and a failure date."""
    return segments.dropna(subset=["start_date", "failure_date"])


def find_closed_spells(status_log: DataFrame) -> DataFrame:
    """Find every spell that ended in a failure."""
    return filter_closed_segments(split_into_segments(status_log))


def get_resume_points(segments: DataFrame) -> DataFrame:
    """Reduce each drive's history to the single status row needed for incremental processing."""
    failed = F.col("failure_date").isNotNull()
    resume_point = F.struct(
        F.coalesce("failure_date", "start_date").alias("date"),
        "model",
        failed.alias("failed"),
    )
    return (
        segments.groupBy(SERIAL)
        .agg(F.max(resume_point).alias("last"))
        .select(SERIAL, "last.*")
    )


def find_observed_spells(status_log: DataFrame) -> DataFrame:
    """Return open and closed spells with their initial ``model``, ``days`` and ``failed`` flag.

    Open spells are right-censored at the drive's last observed date.
    """
    spells = _segment_by_failures(
        aggregate_daily_status(status_log),
        F.min_by("model", "date").alias("model"),
        F.max("date").alias("end_date"),
    )
    return spells.dropna(subset=["start_date"]).select(
        "model",
        F.datediff("end_date", "start_date").alias("days"),
        F.col("failure_date").isNotNull().alias("failed"),
    )


def filter_new_spells(spells: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep the spells whose (serial number, failure date) key is not in the stored table."""
    return spells.join(
        stored.select(*SPELL_KEY).distinct(), list(SPELL_KEY), "left_anti"
    )


def diff_spells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff old and new spells, marking each ``change`` as 'insert', 'update' or 'delete'."""

    def aggregate_by_key(spells: DataFrame, name: str) -> DataFrame:
        return spells.groupBy(*SPELL_KEY).agg(
            F.max(F.struct("start_date", "model")).alias(name)
        )

    change_type = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .otherwise("update")
    )
    return (
        aggregate_by_key(old, "old")
        .join(aggregate_by_key(new, "new"), list(SPELL_KEY), "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            *SPELL_KEY,
            change_type.alias("change"),
            *(
                F.col(f"{name}.{field}").alias(f"{name}_{field}")
                for name in ("old", "new")
                for field in ("start_date", "model")
            ),
        )
    )


def apply_spell_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the changes from :func:`diff_spells` to a spell table."""
    joined = look_up(stored, changes.select(*SPELL_KEY, "change"), *SPELL_KEY)
    unchanged = joined.filter(F.col("change").isNull()).select(*SPELL_COLUMNS)
    upserts = changes.filter(F.col("change") != "delete").withColumnsRenamed(
        {"new_model": "model", "new_start_date": "start_date"}
    )
    return unchanged.unionByName(upserts.select(*SPELL_COLUMNS))


def _filter_boundary_days(status_log: DataFrame) -> DataFrame:
    """Keep only the drive-days on which a spell can close or open.

    These are the failed days and, within each block of days, the first healthy day overall and the
    first after each failure. Other days stay packed in bitmasks, so only one shuffle is large.
    """
    failure_columns = (
        F.when(F.col("failed"), F.col(name)).alias(f"failure_{name}")
        for name in ("date", "model")
    )
    # Use the model as a grouping key first: aggregating a string would make Spark sort all rows.
    bitmasks = (
        status_log.groupBy(SERIAL, day_block_index().alias("block"), *failure_columns)
        .agg(collect_days().alias("days"))
        .groupBy(SERIAL, "block", "failure_date")
        .agg(F.bit_or("days").alias("days"), F.max("failure_model").alias("model"))
    )
    failed = F.col("failure_date").isNotNull()
    block_window = Window.partitionBy(SERIAL).orderBy("block").rangeBetween(0, 0)
    blocks = bitmasks.withColumns(
        {
            "seen_days": F.bit_or("days").over(block_window),
            "failed_days": F.bit_or(F.when(failed, F.col("days")).otherwise(0)).over(
                block_window
            ),
        }
    ).withColumn("healthy", subtract_days("seen_days", "failed_days"))
    start_candidates = F.when(
        failed, filter_days_from("healthy", "failure_date")
    ).otherwise(F.col("healthy"))

    def build_status(date: Column, has_failed: bool, model: Column) -> Column:
        return F.struct(
            date.alias("date"), F.lit(has_failed).alias("failed"), model.alias("model")
        )

    spell_end = build_status(F.col("failure_date"), True, F.col("model"))
    spell_start = build_status(
        earliest_day("block", start_candidates), False, F.lit(None)
    )
    return blocks.select(SERIAL, F.inline(F.array(spell_end, spell_start))).dropna(
        subset=["date"]
    )


def _segment_by_failures(days: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Group each drive's days into segments by the running count of preceding failed days."""
    window = (
        Window.partitionBy(SERIAL)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        days.withColumn("earlier_failures", F.count_if("failed").over(window))
        .groupBy(SERIAL, "earlier_failures")
        .agg(
            F.min(F.when(~F.col("failed"), F.col("date"))).alias("start_date"),
            F.max(F.when(F.col("failed"), F.col("date"))).alias("failure_date"),
            *agg_exprs,
        )
    )
