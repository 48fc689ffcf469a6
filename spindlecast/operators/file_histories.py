"""Build drive histories from daily files with schema drift.

An empty cell sets a reading to null, while a missing column leaves it unchanged. So unlike in
:mod:`spindlecast.operators.labels`, each reading comes from the latest file that has its column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast.operators.drive_days import (
    DRIVE_DAY_KEY,
    get_max_row_per_key,
    drop_null_keys,
)
from spindlecast.operators.labels import (
    SURVIVOR_BONUS,
    first_day_struct,
    label_histories,
)
from spindlecast.schema import ATTRIBUTES, LABEL_COLUMNS, SERIAL, get_reading_columns


def extend_histories(
    histories: DataFrame | None,
    batch_df: DataFrame,
    column_groups: Sequence[Sequence[str]],
) -> DataFrame:
    """Upsert drive histories from a batch of file rows with later dates.

    ``batch_df`` must include the ``has_<column>`` flags. ``column_groups`` lists the readings that
    always appear in the same files, so each group needs only one flag and one aggregate.
    """
    batch_summaries = summarise_file_rows(batch_df, column_groups)
    if histories is None:
        reading_exprs = build_latest_reading_exprs([], column_groups)
        return batch_summaries.selectExpr(
            SERIAL, "healthy_days", "first", "latest", *reading_exprs
        )
    return (
        histories.alias("earlier")
        .join(batch_summaries.alias("recent"), SERIAL, "full")
        .selectExpr(
            SERIAL,
            "coalesce(earlier.healthy_days, 0) + coalesce(recent.healthy_days, 0) AS healthy_days",
            "coalesce(earlier.first, recent.first) AS first",
            "coalesce(recent.latest, earlier.latest) AS latest",
            *build_latest_reading_exprs(get_reading_columns(histories), column_groups),
        )
    )


def build_latest_reading_exprs(
    existing_columns: Sequence[str], column_groups: Sequence[Sequence[str]]
) -> list[str]:
    """Build SQL that updates each reading if its group is present, and otherwise preserves it."""
    exprs = {name: name for name in existing_columns}
    for index, group in enumerate(column_groups):
        for name in group:
            fallback = exprs.get(name, "NULL")
            exprs[name] = f"if(group_{index} IS NULL, {fallback}, group_{index}.{name})"
    return [f"{expr} AS {name}" for name, expr in exprs.items()]


def training_table(histories: DataFrame, bonus: int = SURVIVOR_BONUS) -> DataFrame:
    """Return the label and latest readings for each drive history."""
    # Collect the last day as a literal; a subquery would be re-evaluated on every action.
    last_day = F.lit(histories.agg(F.max("latest.date")).first()[0])
    return label_histories(histories, last_day, bonus).selectExpr(
        *LABEL_COLUMNS, *get_reading_columns(histories)
    )


def summarise_file_rows(
    df: DataFrame, column_groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Aggregate to one row per drive, with each group's latest available readings as ``group_<n>``.

    Rows are deduplicated by drive and ``file_day``, keeping the maximum by failure flag, attributes
    and then readings. A missing column ranks below an empty cell.
    """
    leading_columns = {group[0] for group in column_groups}
    order_columns = ["failure", *ATTRIBUTES]
    for name in get_reading_columns(df):
        order_columns += [f"has_{name}", name] if name in leading_columns else [name]
    drive_days = get_max_row_per_key(
        drop_null_keys(df.withColumn("date", F.col("file_day"))),
        DRIVE_DAY_KEY,
        order_columns,
    )

    latest_reading_aggs = (
        F.expr(
            f"max(if(has_{group[0]}, struct(date, {', '.join(group)}), NULL)) AS group_{index}"
        )
        for index, group in enumerate(column_groups)
    )
    return drive_days.groupBy(SERIAL).agg(
        F.count_if(F.col("failure") == 0).alias("healthy_days"),
        F.max(first_day_struct()).alias("first"),
        F.max(F.struct("date", "failure")).alias("latest"),
        *latest_reading_aggs,
    )
