"""Queries that build, update and store the per-drive state: labels and latest readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.jobs import drive_state
from spindlecast.operators import labels, state
from spindlecast.operators.profiling import drop_empty_smart_columns
from spindlecast.plans.sql_parts import (
    DEDUPED_DAYS_CTE,
    LABELS_CTE,
    SAVED_DRIVES_CTE,
    format_each,
    nan_to_null_sql,
)
from spindlecast.schema import (
    ATTRIBUTES,
    LABEL_COLUMNS,
    SERIAL,
    STATE_COLUMNS,
    COMMON_SMART_IDS,
    COMMON_STATE_COLUMNS,
    conform_to_schema,
    smart_columns,
)
from spindlecast.sources.tables import load, load_state, save_state, table_path
from spindlecast.sources.workspace import new_run_folder

# The scoring day's collector adds head flying hours and omits spin-up time and command timeouts.
_ONLY_IN_DAY, _NOT_IN_DAY = {240}, {3, 188}
_UPSERTED_READINGS = smart_columns({*COMMON_SMART_IDS, *_ONLY_IN_DAY})
_DAY_READINGS = smart_columns({*COMMON_SMART_IDS, *_ONLY_IN_DAY} - _NOT_IN_DAY)

# CTE ``day``: the scoring day, deduplicated to one row per drive.
_DAY_CTE = f"""day AS (
    SELECT * FROM {nan_to_null_sql("scoring_day", _DAY_READINGS)} WHERE serial_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY serial_number ORDER BY failure DESC NULLS LAST, row_id DESC) = 1
)"""


def lifetime_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each drive with its observed healthy lifetime, including any survivor bonus."""
    return labels.compute_lifetime_labels(load(spark, sf_dir, "drive_days"))


LIFETIME_LABEL_SQL = f"WITH {DEDUPED_DAYS_CTE}, {LABELS_CTE} SELECT * FROM labels"


def healthy_day_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each drive's observed healthy days, starting from an empty state."""
    empty_state = load_state(spark, None, LABEL_COLUMNS)
    return state.add_healthy_days(empty_state, load(spark, sf_dir, "drive_days"))


HEALTHY_DAY_COUNT_SQL = f"""
WITH {DEDUPED_DAYS_CTE}, {LABELS_CTE}
SELECT serial_number, f.model, f.capacity_bytes,
    1 + count(*) FILTER (k.failure = 0 AND k.date > f.date) AS hard_live_cost
FROM first_row f JOIN kept k USING (serial_number) GROUP BY 1, 2, 3
"""


def latest_smart_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each drive's most recent SMART readings."""
    return labels.get_latest_readings(load(spark, sf_dir, "drive_days"))


LATEST_SMART_SNAPSHOT_SQL = f"""
WITH {DEDUPED_DAYS_CTE}, {LABELS_CTE} SELECT serial_number, date AS last_date, {format_each("{0}")} FROM last_row
"""


def state_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot the drive state as of every 90th day, for recovery and point-in-time training."""
    telemetry = load(spark, sf_dir, "drive_days")
    return drive_state.write_snapshots(telemetry, new_run_folder(spark, "snapshots"))


STATE_SNAPSHOTS_SQL = f"""
WITH {DEDUPED_DAYS_CTE}, {LABELS_CTE}, moments AS (
    SELECT date AS as_of FROM kept GROUP BY date QUALIFY row_number() OVER (ORDER BY date) % 90 = 1
)
SELECT as_of, serial_number, f.model, f.capacity_bytes,
    1 + coalesce(sum(if(k.date = (FROM final_day), 2000, 1))
        FILTER (k.failure = 0 AND k.date > f.date), 0)::BIGINT AS hard_live_cost,
    {format_each("arg_max_null(k.{0}, k.date) AS {0}")}
FROM kept k JOIN first_row f USING (serial_number) JOIN moments ON k.date <= as_of
WHERE f.date < (FROM final_day)
GROUP BY 1, 2, 3, 4
"""


def incremental_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training table incrementally, merging one month's deliveries per run."""
    telemetry = load(spark, sf_dir, "drive_days")
    path = new_run_folder(spark, "drive-summaries")
    return drive_state.backfill_by_month(telemetry, path).training_table()


TRAINING_TABLE_SQL = f"""
WITH {DEDUPED_DAYS_CTE}, {LABELS_CTE}
SELECT labels.* EXCLUDE (first_date), {format_each("{0}")} FROM labels JOIN last_row USING (serial_number)
"""


def resume_training_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge newer telemetry into the saved state without double-counting the survivor bonus."""
    updated = drive_state.resume_training_table(
        load(spark, sf_dir, "drive_days"),
        new_run_folder(spark, "training-table"),
        table_path(sf_dir, "drive_state"),
    )
    return conform_to_schema(updated, COMMON_STATE_COLUMNS)


RESUME_TRAINING_TABLE_SQL = f"""
WITH {DEDUPED_DAYS_CTE}, {LABELS_CTE}, {SAVED_DRIVES_CTE}, earned AS (
    SELECT serial_number, sum(if(date = (FROM final_day), 2000, 1))::BIGINT AS days
    FROM kept WHERE failure = 0 GROUP BY 1
)
SELECT serial_number, s.model, s.capacity_bytes,
    hard_live_cost - if(hard_live_cost > 2000, 1999, 0) + coalesce(days, 0) AS hard_live_cost,
    {format_each("if(l.date IS NULL, s.{0}, l.{0}) AS {0}")}
FROM saved s LEFT JOIN earned USING (serial_number) LEFT JOIN last_row l USING (serial_number)
UNION ALL
SELECT labels.* EXCLUDE (first_date), {format_each("{0}")}
FROM labels JOIN last_row USING (serial_number) ANTI JOIN saved USING (serial_number)
"""


def merge_day_into_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the scoring day into the saved labels, both as a regular file and as the last file."""
    saved = load(spark, sf_dir, "drive_state")
    day_df = load(spark, sf_dir, "scoring_day")
    regular_df, last_file_df = (
        state.merge_day(saved, day_df, is_last).select(
            F.lit(is_last).alias("is_last_file"), "*"
        )
        for is_last in (False, True)
    )
    return drive_state.publish_version(
        regular_df.unionByName(last_file_df), new_run_folder(spark, "merged-labels")
    )


MERGE_DAY_INTO_STATE_SQL = f"""
WITH {SAVED_DRIVES_CTE}, {_DAY_CTE}, both_ways AS (
    SELECT unnest([false, true]) AS is_last_file, serial_number, s.model, s.capacity_bytes,
        hard_live_cost, day.failure IS NOT DISTINCT FROM 0 AS healthy
    FROM saved s LEFT JOIN day USING (serial_number)
)
SELECT is_last_file, serial_number, model, capacity_bytes,
    hard_live_cost + if(healthy, if(is_last_file, 2000, 1), 0) AS hard_live_cost,
    if(healthy, 'updated', 'unchanged') AS action
FROM both_ways
UNION ALL
SELECT false, serial_number, model, capacity_bytes, 1, 'inserted'
FROM day ANTI JOIN saved USING (serial_number)
"""


def upsert_smart_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the scoring day's readings into the saved state, updating only the columns present."""
    upserted = state.upsert_readings(
        load(spark, sf_dir, "drive_state"), load(spark, sf_dir, "scoring_day")
    )
    stored = drive_state.publish_version(
        conform_to_schema(upserted, [*STATE_COLUMNS, "action"]),
        new_run_folder(spark, "upserted-state"),
    )
    return conform_to_schema(stored, [*LABEL_COLUMNS, "action", *_UPSERTED_READINGS])


UPSERT_SMART_READINGS_SQL = f"""
WITH {SAVED_DRIVES_CTE}, {_DAY_CTE}, upserted AS (
    SELECT serial_number, s.model, s.capacity_bytes, hard_live_cost,
        CASE WHEN s.serial_number IS NULL THEN 'inserted'
            WHEN row_id IS NULL THEN 'unchanged' ELSE 'updated' END AS action,
        {format_each("if(row_id IS NULL, s.{0}, day.{0}) AS {0}", _DAY_READINGS)},
        {format_each("s.{0}", smart_columns(_NOT_IN_DAY))}
    FROM saved s FULL JOIN day USING (serial_number)
)
SELECT {format_each("{0}", (*LABEL_COLUMNS, "action", *_UPSERTED_READINGS))} FROM upserted
"""


def split_known_and_new_drives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mark each scoring-day row as 'known' if its serial is in the saved state, else 'new'."""
    day_df = load(spark, sf_dir, "scoring_day").select(
        "row_id", SERIAL, *ATTRIBUTES, "failure"
    )
    return state.mark_known_drives(day_df, load(spark, sf_dir, "drive_state"))


SPLIT_KNOWN_AND_NEW_DRIVES_SQL = """
SELECT row_id, serial_number, model, capacity_bytes, failure,
    if(serial_number IN (SELECT serial_number FROM drive_state), 'known', 'new') AS status
FROM scoring_day
"""


def reconcile_serials(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each serial appears in the saved state, the scoring day, or both."""
    return state.reconcile(
        load(spark, sf_dir, "drive_state"), load(spark, sf_dir, "scoring_day")
    )


RECONCILE_SERIALS_SQL = """
SELECT serial_number,
    CASE WHEN s.n IS NULL THEN 'day_only' WHEN d.n IS NULL THEN 'state_only' ELSE 'both' END
        AS presence,
    coalesce(s.n, 0) AS state_rows, coalesce(d.n, 0) AS day_rows
FROM (SELECT serial_number, count(*) AS n FROM drive_state GROUP BY 1) s
FULL JOIN (SELECT serial_number, count(*) AS n FROM scoring_day GROUP BY 1) d USING (serial_number)
WHERE serial_number IS NOT NULL
"""


def state_csv_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the 514-column state to CSV and read it back, as happens between jobs."""
    path = new_run_folder(spark, "state-csv")
    save_state(drop_empty_smart_columns(load(spark, sf_dir, "drive_state")), path)
    return load_state(spark, path, COMMON_STATE_COLUMNS)


STATE_CSV_ROUND_TRIP_SQL = f"""
SELECT nullif(serial_number, '') AS serial_number, nullif(model, '') AS model, capacity_bytes,
    hard_live_cost, {format_each("{0}")}
FROM {nan_to_null_sql("drive_state")}
"""
