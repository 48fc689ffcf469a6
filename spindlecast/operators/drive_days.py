"""Deduplicate raw telemetry to one row per drive and day.

The data can be heavily skewed towards a single serial. These operators aggregate by serial and date
first, which spreads a hot key over many tasks and reduces it to one row per calendar day. Only
then is it safe to partition a window by serial.
"""

import datetime
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlecast.functions.day_sets import (
    day_bitmask,
    day_block_index,
    block_epoch_days,
    subtract_days,
    collect_days,
    has_day,
)
from spindlecast.functions.missing import replace_nan_with_null, nan_to_null_sql
from spindlecast.operators.skew import with_bloom_filter_flag
from spindlecast.schema import BASE_COLUMNS, SERIAL, quoted, smart_columns

DRIVE_DAY_KEY = (SERIAL, "date")


def drop_null_keys(telemetry_df: DataFrame) -> DataFrame:
    """Drop rows with a null serial or date."""
    return telemetry_df.filter(F.col(SERIAL).isNotNull() & F.col("date").isNotNull())


def is_failure() -> Column:
    """Return a predicate for rows that report a failure. Null and unknown flags evaluate to false."""
    return F.col("failure").eqNullSafe(1)


def latest_date_subquery(telemetry_df: DataFrame) -> Column:
    """Return the latest observed date as a scalar subquery that reads only the two key columns."""
    return drop_null_keys(telemetry_df).select(F.max("date")).scalar()


def collect_observed_dates(telemetry_df: DataFrame) -> list[datetime.date]:
    """Collect the distinct dates, oldest first. The result size does not grow with the fleet."""
    return sorted(
        row.date
        for row in drop_null_keys(telemetry_df).select("date").distinct().collect()
    )


def build_ordering_struct(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a struct that sorts by ``columns`` in order, with null and NaN lowest."""
    dtypes = dict(df.dtypes)
    fields_sql = ", ".join(
        f"{nan_to_null_sql(name, dtypes[name])} AS {quoted(name)}" for name in columns
    )
    return F.expr(f"struct({fields_sql})")


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the maximum row by ``columns`` per key, using partial aggregation before the shuffle."""
    max_row = F.max(build_ordering_struct(df, columns)).alias("best")
    return df.groupBy(*keys).agg(max_row).select(*keys, "best.*")


def prefilter_latest_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep all rows on each key's latest date, plus a few Bloom filter false positives.

    Spark sorts a task's entire input to find a maximum row. Finding the latest dates needs no sort
    and reads only the key columns, so filtering on them first avoids sorting most of the history.
    """
    latest_dates_df = df.groupBy(*keys).agg(F.max("date").alias("date"))
    return (
        with_bloom_filter_flag(df, latest_dates_df, "_is_last")
        .filter("_is_last")
        .drop("_is_last")
    )


def get_tiebreak_columns(telemetry_df: DataFrame) -> list[str]:
    """Return the deduplication tiebreakers: ``failure``, then the other non-key columns in order."""
    return [
        "failure",
        *(c for c in telemetry_df.columns if c not in (*DRIVE_DAY_KEY, "failure")),
    ]


def deduplicate_drive_days(
    telemetry_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from each drive-day's maximum row, ordered by :func:`get_tiebreak_columns`.

    Only drive-days that may have duplicates are sorted and shuffled. The others pass through.
    """
    tiebreak_columns = get_tiebreak_columns(telemetry_df)
    # Prune columns after the last requested one, since they cannot affect the result.
    tiebreak_columns = tiebreak_columns[: max(map(tiebreak_columns.index, columns)) + 1]
    df = drop_null_keys(telemetry_df)
    df = with_bloom_filter_flag(df, _find_duplicate_candidates(df), "_contested")
    deduplicated_df = get_max_row_per_key(
        df.filter("_contested"), DRIVE_DAY_KEY, tiebreak_columns
    )
    unique_df = replace_nan_with_null(
        df.filter("NOT _contested").select(*map(quoted, deduplicated_df.columns))
    )
    return unique_df.unionByName(deduplicated_df).select(*DRIVE_DAY_KEY, *columns)


def sequence_drive_days(telemetry_df: DataFrame) -> DataFrame:
    """Number each drive's days, with the gap since the previous one, row count and first file date."""
    drive_days_df = (
        drop_null_keys(telemetry_df)
        .groupBy(*DRIVE_DAY_KEY)
        .agg(
            F.count("*").alias("row_count"), F.min("file_date").alias("first_file_date")
        )
    )
    drive_window = Window.partitionBy(SERIAL).orderBy("date")
    return drive_days_df.select(
        *DRIVE_DAY_KEY,
        F.row_number().over(drive_window).alias("day_number"),
        F.datediff("date", F.lag("date").over(drive_window)).alias("gap_days"),
        "row_count",
        "first_file_date",
    )


def join_next_day(telemetry_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Full outer join each date's rows to the next observed date's rows on serial.

    The later day's values get the suffix ``_dup``, and ``side`` says whether a drive is on 'both'
    days or only the 'earlier' or 'later' one. Using lag and lead over each drive's history gives the
    same pairs as a self-join, with one shuffle instead of two.
    """
    # An unpartitioned window is safe here: there is one row per date, regardless of fleet size.
    date_window = Window.orderBy("date")
    calendar_df = (
        drop_null_keys(telemetry_df)
        .select("date")
        .distinct()
        .withColumns(
            {
                "day_before": F.lag("date").over(date_window),
                "day_after": F.lead("date").over(date_window),
            }
        )
    )
    drive_window = Window.partitionBy(SERIAL).orderBy("date")
    drive_days_df = (
        deduplicate_drive_days(telemetry_df, columns)
        .select(*DRIVE_DAY_KEY, F.struct("date", *columns).alias("own"))
        .withColumns(
            {
                "seen_before": F.lag("date").over(drive_window),
                "next": F.lead("own").over(drive_window),
            }
        )
        .join(F.broadcast(calendar_df), "date")
    )
    left_join_row = F.struct(
        "date",
        F.col("day_after").alias("date_dup"),
        F.col("own").alias("earlier"),
        F.when(F.col("next.date") == F.col("day_after"), F.col("next")).alias("later"),
    )
    right_only_row = F.struct(
        F.nullif("day_before", "seen_before").alias("date"),
        F.col("date").alias("date_dup"),
        F.lit(None).alias("earlier"),
        F.col("own").alias("later"),
    )
    side = (
        F.when(F.col("earlier").isNull(), "later")
        .when(F.col("later").isNull(), "earlier")
        .otherwise("both")
    )
    value_columns = [
        F.col(f"{day}.{name}").alias(name + suffix)
        for name in columns
        for day, suffix in (("earlier", ""), ("later", "_dup"))
    ]
    return (
        drive_days_df.select(SERIAL, F.inline(F.array(left_join_row, right_only_row)))
        .dropna(subset=["date", "date_dup"])
        .select("date", "date_dup", SERIAL, side.alias("side"), *value_columns)
    )


def union_telemetry(dfs_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with differing SMART columns by name, adding each mapping key as ``source``."""
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (
            df.withColumn("source", F.lit(source))
            for source, df in dfs_by_source.items()
        ),
    )
    available_columns = set(combined_df.columns)
    reading_columns = [
        name for name in smart_columns(range(1, 256)) if name in available_columns
    ]
    return combined_df.selectExpr("source", *BASE_COLUMNS, *reading_columns)


def _find_duplicate_candidates(df: DataFrame) -> DataFrame:
    """Return all duplicated drive-day keys, plus a few false positives, shuffling only day bitmasks.

    XOR identifies the days with an even row count. If one duplicate for each of those days does not
    account for a block's row count, all of the block's observed days are returned.
    """
    blocks_df = df.groupBy(SERIAL, day_block_index().alias("block")).agg(
        collect_days().alias("seen"),
        F.bit_xor(day_bitmask()).alias("odd"),
        F.count("*").alias("rows"),
    )
    even_mask = subtract_days("seen", "odd")
    duplicate_count = F.col("rows") - F.bit_count("seen")
    candidate_mask = F.when(
        F.bit_count(even_mask) == duplicate_count, even_mask
    ).otherwise(F.col("seen"))
    return (
        blocks_df.filter(duplicate_count > 0)
        .withColumn("repeated", candidate_mask)
        .withColumn("day", F.explode(block_epoch_days("block")))
        .withColumn("date", F.date_from_unix_date("day"))
        .filter(has_day("repeated"))
        .select(*DRIVE_DAY_KEY)
    )
