"""Build the training table of lifetime labels and latest readings.

The label ``hard_live_cost`` is 1 for a drive's first day plus 1 for every later day on which it
was healthy. A drive that is healthy on the dataset's last day is right-censored, so that day
counts as ``SURVIVOR_BONUS`` days. A drive first seen on the last day gets no label.

Telemetry is aggregated in three steps. *Summaries* hold one row per drive and block of days, and
can be stored and merged in any order. *Histories* hold one row per drive. The label depends on the
last day, so it is computed from a history at read time.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlecast.functions.day_sets import day_block_index, subtract_days, collect_days
from spindlecast.operators.drive_days import (
    get_max_row_per_key,
    drop_null_keys,
    latest_date_subquery,
    collect_observed_dates,
    prefilter_latest_rows,
    build_ordering_struct,
)
from spindlecast.schema import (
    ATTRIBUTES,
    LABEL,
    LABEL_COLUMNS,
    SERIAL,
    get_reading_columns,
)

SURVIVOR_BONUS = 2000
SNAPSHOT_INTERVAL = 90

_DAY_ORDER_COLUMNS = ("date", "failure", *ATTRIBUTES)


def summarise_telemetry(
    telemetry: DataFrame, reading_columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate telemetry into summaries, with optional extra grouping columns in ``by``.

    Duplicate drive-days resolve to the maximum row by failure flag and then the other columns. So a
    day is healthy if at least one row has flag 0 and none has a greater flag.
    """
    valid_df = drop_null_keys(telemetry)
    flags_df = _summarise_flags(valid_df, by)
    if not reading_columns:
        return flags_df
    keys = [SERIAL, *by, "block"]
    latest_df = prefilter_latest_rows(
        valid_df.withColumn("block", day_block_index()), keys
    ).select(
        *keys,
        build_ordering_struct(valid_df, (*_DAY_ORDER_COLUMNS, *reading_columns)).alias(
            "latest"
        ),
    )
    return merge_summaries(
        flags_df.drop("latest").unionByName(latest_df, allowMissingColumns=True), by
    )


def first_day_struct(date_column: str = "date") -> Column:
    """Build a struct whose maximum is the earliest row, with ties broken by flag and attributes."""
    return F.struct(
        (-F.unix_date(date_column)).alias("earliness"), "failure", *ATTRIBUTES
    )


def merge_summaries(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge summaries idempotently: overlaps and duplicates do not affect the result."""
    return summaries.groupBy(SERIAL, *by, "block").agg(
        F.bit_or("healthy").alias("healthy"),
        F.bit_or("flagged").alias("flagged"),
        F.max("first").alias("first"),
        F.max("latest").alias("latest"),
    )


def build_histories(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Reduce merged summaries to each drive's ``first`` and ``latest`` row and ``healthy_days``."""
    return summaries.groupBy(SERIAL, *by).agg(
        F.sum(F.bit_count(subtract_days("healthy", "flagged"))).alias("healthy_days"),
        F.max("first").alias("first"),
        F.max("latest").alias("latest"),
    )


def first_date() -> Column:
    """Return the first date of a history."""
    return F.date_from_unix_date(-F.col("first.earliness"))


def healthy_days_with_bonus(last_day: Column, bonus: int = SURVIVOR_BONUS) -> Column:
    """Count a history's healthy days, weighting a healthy ``last_day`` as ``bonus`` days."""
    is_survivor = (F.col("latest.date") == last_day) & (F.col("latest.failure") == 0)
    return F.col("healthy_days") + F.when(is_survivor, bonus - 1).otherwise(0)


def lifetime_label_expr(last_day: Column, bonus: int = SURVIVOR_BONUS) -> Column:
    """Return a history's lifetime label. The first day counts regardless of its failure flag."""
    return healthy_days_with_bonus(last_day, bonus) + F.when(
        F.col("first.failure") == 0, 0
    ).otherwise(1)


def label_histories(
    histories: DataFrame, last_day: Column, bonus: int = SURVIVOR_BONUS
) -> DataFrame:
    """Keep histories that start before ``last_day`` and add the label and first-seen attributes."""
    return histories.filter(first_date() < last_day).withColumns(
        {
            **{name: F.col(f"first.{name}") for name in ATTRIBUTES},
            "first_date": first_date(),
            LABEL: lifetime_label_expr(last_day, bonus),
        }
    )


def compute_lifetime_labels(
    telemetry: DataFrame, bonus: int = SURVIVOR_BONUS
) -> DataFrame:
    """Return each drive's label with its first-seen date, model and capacity."""
    labelled_df = label_histories(
        build_histories(summarise_telemetry(telemetry, ())),
        latest_date_subquery(telemetry),
        bonus,
    )
    return labelled_df.select(SERIAL, *ATTRIBUTES, "first_date", LABEL)


def get_latest_readings(telemetry: DataFrame) -> DataFrame:
    """Return each drive's ``last_date`` and that day's readings, including nulls."""
    reading_columns = get_reading_columns(telemetry)
    candidates = prefilter_latest_rows(drop_null_keys(telemetry), [SERIAL])
    latest_df = get_max_row_per_key(
        candidates, [SERIAL], [*_DAY_ORDER_COLUMNS, *reading_columns]
    )
    return latest_df.selectExpr(SERIAL, "date AS last_date", *reading_columns)


def training_table(telemetry: DataFrame, bonus: int = SURVIVOR_BONUS) -> DataFrame:
    """Return each drive's label and latest readings."""
    histories = build_histories(
        summarise_telemetry(telemetry, get_reading_columns(telemetry))
    )
    return _select_training_columns(
        label_histories(histories, latest_date_subquery(telemetry), bonus)
    )


def training_table_from_summaries(
    summaries: DataFrame, bonus: int = SURVIVOR_BONUS
) -> DataFrame:
    """Build the training table from stored summaries, which may be unmerged."""
    last_day = summaries.select(F.max("latest.date")).scalar()
    histories = build_histories(merge_summaries(summaries))
    return _select_training_columns(label_histories(histories, last_day, bonus))


def build_snapshots(
    telemetry: DataFrame, interval: int = SNAPSHOT_INTERVAL, bonus: int = SURVIVOR_BONUS
) -> DataFrame:
    """Snapshot the training table ``as_of`` every ``interval``-th observed day, from the first.

    Telemetry is aggregated once into the periods between snapshots, then each drive's running
    totals are forward-filled. The survivor bonus applies only to a snapshot of the last day.
    """
    observed_dates = collect_observed_dates(telemetry) or [datetime.date.max]
    snapshot_dates = observed_dates[::interval]
    period = sum((F.col("date") > day).cast("int") for day in snapshot_dates)
    bucketed_df = telemetry.filter(F.col("date") <= snapshot_dates[-1]).withColumn(
        "period", period
    )
    period_histories = build_histories(
        summarise_telemetry(bucketed_df, get_reading_columns(telemetry), ["period"]),
        ["period"],
    )

    running_window = Window.partitionBy(SERIAL).orderBy("period")
    covered_periods = F.sequence(
        "period", F.lead("period", default=len(snapshot_dates)).over(running_window) - 1
    )
    running_totals = period_histories.select(
        SERIAL,
        F.sum("healthy_days").over(running_window).alias("healthy_days"),
        F.max("first").over(running_window).alias("first"),
        F.max("latest").over(running_window).alias("latest"),
        covered_periods.alias("periods"),
    )
    snapshots = running_totals.withColumn("period", F.explode("periods")).withColumn(
        "as_of", F.get(F.lit(snapshot_dates), "period")
    )
    return _select_training_columns(
        label_histories(snapshots, F.lit(observed_dates[-1]), bonus), "as_of"
    )


def _summarise_flags(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Summarise without readings. Grouping by flag and attributes first avoids sorting raw rows."""
    grouped_df = df.groupBy(
        SERIAL, *by, day_block_index().alias("block"), "failure", *ATTRIBUTES
    ).agg(
        collect_days().alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("date"),
    )
    return grouped_df.groupBy(SERIAL, *by, "block").agg(
        F.expr("bit_or(if(failure = 0, days, 0)) AS healthy"),
        F.expr("bit_or(if(failure > 0, days, 0)) AS flagged"),
        F.max(first_day_struct("first_date")).alias("first"),
        F.max(F.struct("date", "failure")).alias("latest"),
    )


def _select_training_columns(df: DataFrame, *leading_columns: str) -> DataFrame:
    reading_columns = get_reading_columns(df.select("latest.*"))
    return df.selectExpr(
        *leading_columns,
        *LABEL_COLUMNS,
        *(f"latest.{name}" for name in reading_columns),
    )
