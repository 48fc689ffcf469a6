"""Incrementally update a saved drive state with new telemetry.

A saved state has 510 SMART columns, most of them empty. These operators shuffle only the populated
columns; ``schema.conform_to_schema`` restores the full schema for writing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.operators import file_histories, labels
from spindlecast.operators.drive_days import get_max_row_per_key, latest_date_subquery
from spindlecast.operators.labels import SURVIVOR_BONUS
from spindlecast.operators.profiling import drop_empty_smart_columns
from spindlecast.operators.skew import look_up
from spindlecast.schema import (
    ATTRIBUTES,
    LABEL,
    LABEL_COLUMNS,
    SERIAL,
    get_reading_columns,
)
from spindlecast.sources.workspace import checkpointed


def deduplicate_state(state: DataFrame) -> DataFrame:
    """Keep the row with the highest label per serial, breaking ties on the remaining columns."""
    tiebreakers = [name for name in state.columns if name not in (SERIAL, LABEL)]
    return get_max_row_per_key(
        state.filter(F.col(SERIAL).isNotNull()), [SERIAL], [LABEL, *tiebreakers]
    )


def update_state(
    state: DataFrame, telemetry: DataFrame, bonus: int = SURVIVOR_BONUS
) -> DataFrame:
    """Merge newer telemetry into a saved state.

    A saved label greater than ``bonus`` includes the survivor bonus for the previous last day. That
    day's weight is reset to 1 so the bonus is not counted twice.
    """
    saved = deduplicate_state(drop_empty_smart_columns(state))
    reading_columns = get_reading_columns(telemetry)
    updates = labels.build_histories(
        labels.summarise_telemetry(telemetry, reading_columns)
    )
    drives = _resolve_attributes_and_labels(
        _outer_join(saved, updates), latest_date_subquery(telemetry), bonus
    )
    return drives.selectExpr(
        *LABEL_COLUMNS,
        *_build_upsert_exprs(get_reading_columns(saved), reading_columns),
    )


def update_state_from_file_rows(
    state: DataFrame,
    rows: DataFrame,
    groups: Sequence[Sequence[str]],
    bonus: int = SURVIVOR_BONUS,
) -> DataFrame:
    """Merge rows from newer daily files into a saved state, like :func:`update_state`.

    An empty cell overwrites a saved reading with null; a missing column leaves it unchanged. See
    ``file_histories.summarise_file_rows`` for ``rows`` and ``groups``. Labels are unchanged if
    there are no usable rows.

    ``rows`` is evaluated once, eagerly. The result reads from a checkpoint of the per-drive data.
    """
    saved = deduplicate_state(drop_empty_smart_columns(state))
    reading_exprs = file_histories.build_latest_reading_exprs(
        get_reading_columns(saved), groups
    )
    drives = checkpointed(
        _outer_join(saved, file_histories.summarise_file_rows(rows, groups)).selectExpr(
            *LABEL_COLUMNS,
            "is_saved",
            "healthy_days",
            "first",
            "latest",
            *reading_exprs,
        )
    )
    last_day = drives.agg(F.max("latest.date")).first()[0]
    if last_day is None:
        return drives.selectExpr(*LABEL_COLUMNS, *get_reading_columns(saved))
    drives = _resolve_attributes_and_labels(drives, F.lit(last_day), bonus)
    return drives.selectExpr(*LABEL_COLUMNS, *get_reading_columns(drives))


def add_healthy_days(state: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Update healthy-day counts from newer telemetry, with no survivor bonus or last-day rule."""
    saved = deduplicate_state(state.select(*LABEL_COLUMNS))
    updates = labels.build_histories(labels.summarise_telemetry(telemetry, ()))
    updated_label = F.col(LABEL) + F.coalesce("healthy_days", F.lit(0))
    initial_label = labels.lifetime_label_expr(F.col("latest.date"), bonus=1)
    return (
        _outer_join(saved, updates)
        .withColumns(
            {
                **_resolve_attributes("first"),
                LABEL: F.when(F.col("is_saved"), updated_label).otherwise(
                    initial_label
                ),
            }
        )
        .select(*LABEL_COLUMNS)
    )


def merge_day(
    state: DataFrame,
    day_df: DataFrame,
    is_last_file: bool = False,
    bonus: int = SURVIVOR_BONUS,
) -> DataFrame:
    """Merge one day into the saved labels and record the ``action`` taken for each drive.

    Labels of known healthy drives increase by 1, or by ``bonus`` for the last file. New drives are
    inserted with label 1, except for the last file, where they are dropped.
    """
    saved = deduplicate_state(state.select(*LABEL_COLUMNS))
    drives = _outer_join(saved, _get_latest_record(day_df, ATTRIBUTES))
    if is_last_file:
        drives = drives.filter("is_saved")
    is_new = F.col("is_saved").isNull()
    is_healthy = F.col("latest.failure") == 0
    increment = F.when(is_healthy, bonus if is_last_file else 1).otherwise(0)
    action = (
        F.when(is_new, "inserted").when(is_healthy, "updated").otherwise("unchanged")
    )
    return drives.withColumns(
        {
            **_resolve_attributes("latest"),
            LABEL: F.when(is_new, 1).otherwise(F.col(LABEL) + increment),
        }
    ).select(*LABEL_COLUMNS, action.alias("action"))


def upsert_readings(state: DataFrame, day_df: DataFrame) -> DataFrame:
    """Overwrite the SMART columns present in ``day_df``, even with nulls, and insert new drives."""
    saved = deduplicate_state(drop_empty_smart_columns(state))
    reading_columns = get_reading_columns(day_df)
    action = (
        F.when(F.col("is_saved").isNull(), "inserted")
        .when(F.col("latest").isNull(), "unchanged")
        .otherwise("updated")
    )
    return (
        _outer_join(saved, _get_latest_record(day_df, reading_columns))
        .withColumn("action", action)
        .selectExpr(
            *LABEL_COLUMNS,
            "action",
            *_build_upsert_exprs(get_reading_columns(saved), reading_columns),
        )
    )


def mark_known_drives(day_df: DataFrame, state: DataFrame) -> DataFrame:
    """Add a ``status`` of 'known' or 'new' to each row of a day. Null serials are always 'new'."""
    known_serials = state.select(SERIAL).distinct().withColumn("status", F.lit("known"))
    return look_up(day_df, known_serials, SERIAL).fillna({"status": "new"})


def reconcile(state: DataFrame, day_df: DataFrame) -> DataFrame:
    """Count each serial's rows in ``state`` and ``day_df``, and report which inputs contain it."""
    serials = state.select(SERIAL, F.lit(True).alias("is_saved")).unionByName(
        day_df.select(SERIAL, F.lit(False).alias("is_saved"))
    )
    state_rows = F.count_if("is_saved")
    day_rows = F.count_if(~F.col("is_saved"))
    presence = (
        F.when(state_rows == 0, "day_only")
        .when(day_rows == 0, "state_only")
        .otherwise("both")
    )
    return (
        serials.filter(F.col(SERIAL).isNotNull())
        .groupBy(SERIAL)
        .agg(
            presence.alias("presence"),
            state_rows.alias("state_rows"),
            day_rows.alias("day_rows"),
        )
    )


def _resolve_attributes_and_labels(
    drives: DataFrame, last_day: Column, bonus: int
) -> DataFrame:
    """Resolve each drive's attributes and label after joining the state to recent histories."""
    is_known = F.col("is_saved").isNotNull()
    previous_days = F.col(LABEL) - F.when(F.col(LABEL) > bonus, bonus - 1).otherwise(0)
    updated_label = previous_days + F.coalesce(
        labels.healthy_days_with_bonus(last_day, bonus), F.lit(0)
    )
    return drives.filter(is_known | (labels.first_date() < last_day)).withColumns(
        {
            **_resolve_attributes("first"),
            LABEL: F.when(is_known, updated_label).otherwise(
                labels.lifetime_label_expr(last_day, bonus)
            ),
        }
    )


def _get_latest_record(day_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each serial's max row by ``failure``, then ``row_id``, as a ``latest`` struct."""
    sort_columns = [
        name for name in ("failure", "row_id", *columns) if name in day_df.columns
    ]
    rows = get_max_row_per_key(
        day_df.filter(F.col(SERIAL).isNotNull()), [SERIAL], sort_columns
    )
    return rows.selectExpr(SERIAL, f"struct({', '.join(sort_columns)}) AS latest")


def _outer_join(saved: DataFrame, updates: DataFrame) -> DataFrame:
    """Join two per-serial aggregates. Both are partitioned by serial, so no shuffle is needed."""
    return saved.withColumn("is_saved", F.lit(True)).join(updates, SERIAL, "full")


def _resolve_attributes(struct_name: str) -> dict[str, Column]:
    return {
        name: F.when(F.col("is_saved"), F.col(name)).otherwise(
            F.col(f"{struct_name}.{name}")
        )
        for name in ATTRIBUTES
    }


def _build_upsert_exprs(
    saved_columns: Sequence[str], incoming_columns: Sequence[str]
) -> list[str]:
    """Build SQL that takes incoming readings from ``latest`` and otherwise keeps saved values."""
    return [
        (
            f"if(latest IS NULL, {name if name in saved_columns else 'NULL'}, latest.{name}) AS {name}"
            if name in incoming_columns
            else name
        )
        for name in dict.fromkeys([*saved_columns, *incoming_columns])
    ]
