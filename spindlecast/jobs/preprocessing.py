"""Build or incrementally update the training table from a directory of daily files."""

import datetime
import json
import logging

from pyspark.sql import DataFrame, SparkSession

from spindlecast.operators import file_histories, state
from spindlecast.operators.labels import SNAPSHOT_INTERVAL, SURVIVOR_BONUS
from spindlecast.sources.commit_table import CommitTable
from spindlecast.sources.daily_files import (
    REJECT_SCHEMA,
    DailyFiles,
    FileDay,
    compute_fingerprint,
)
from spindlecast.sources.filesystem import Location
from spindlecast.sources.tables import (
    claim_output_path,
    load_reported_state,
    load_state,
    save_state,
    replace_blanks_with_null,
)

PROCESSED_DAYS_FILE = "_days.json"

_log = logging.getLogger(__name__)


def build_training_table(
    spark: SparkSession,
    input_dir: str,
    output_path: str,
    work_dir: str | None = None,
    interval: int = SNAPSHOT_INTERVAL,
    survivor_bonus: int = SURVIVOR_BONUS,
) -> DataFrame:
    """Label every drive in the daily files and overwrite ``output_path`` with the result as CSV.

    Drive histories are checkpointed after the first day, every ``interval`` days thereafter, and
    after the last day. Subsequent runs resume from the latest checkpoint whose input files are
    unchanged, reading only new days or reprocessing from a late-arriving file onward. Checkpoints
    and the rejects log (see :func:`open_rejects_log`) are stored in ``work_dir``, which defaults to
    ``<output_path>.work``.

    The returned DataFrame includes only the SMART columns present in at least one input file.
    """
    claim_output_path(spark, output_path)
    work_dir = work_dir or _get_work_folder(output_path)
    files = DailyFiles(spark, input_dir)
    days = files.days
    state_table = CommitTable(spark, f"{work_dir}/states")
    rejects_log = open_rejects_log(spark, work_dir)
    num_processed, histories_df = _find_latest_valid_checkpoint(state_table, days)
    if num_processed == len(days):
        rejects_log.append(files.unopened_files())

    for batch_end in [*range(1, len(days), interval), len(days)]:
        if batch_end <= num_processed:
            continue
        batch_files = files.of_days(days[num_processed:batch_end])
        with batch_files.read(with_presence=True) as (batch_df, rejected_df):
            rejects_log.append(
                rejected_df.union(files.unopened_files())
                if batch_end == len(days)
                else rejected_df
            )
            state_table.replace(
                file_histories.extend_histories(
                    histories_df, batch_df, batch_files.reading_groups
                ),
                note={
                    "days": batch_end,
                    "fingerprint": compute_fingerprint(days[:batch_end]),
                },
            )
        num_processed = batch_end
        histories_df = state_table.read()
        _log.info("saved the drive state through %s", days[batch_end - 1].day)

    if histories_df is None:
        training_df = load_state(spark, None)
    else:
        training_df = file_histories.training_table(histories_df, survivor_bonus)
    _save_with_manifest(training_df, output_path, {}, days)
    return training_df


def resume_from_files(
    spark: SparkSession,
    input_dir: str,
    saved_path: str | None,
    output_path: str,
    end_date: datetime.date = datetime.date.max,
    survivor_bonus: int = SURVIVOR_BONUS,
    *,
    files: DailyFiles | None = None,
    saved: DataFrame | None = None,
) -> DataFrame:
    """Update a saved training table with new daily files up to and including ``end_date``.

    Historical telemetry is not required, and a missing table is treated as empty. The result is
    written as a new CSV at ``output_path``, so an interrupted run leaves the saved table intact.
    Tables written here or by :func:`build_training_table` include a manifest of processed days,
    whose files are not read again. Finalized labels cannot be updated with past data, so new or
    changed files dated on or before the last processed day are rejected as 'day_already_closed'
    and logged under ``<output_path>.work`` (see :func:`open_rejects_log`).

    Pass ``files`` (the listing of ``input_dir``) or ``saved`` (the rows at ``saved_path``) if they
    are already available, to avoid listing or parsing them again.
    """
    if (
        saved_path
        and Location(spark, saved_path).uri() == Location(spark, output_path).uri()
    ):
        raise ValueError(
            "write the new table to another path, so that the saved one stays usable"
        )
    claim_output_path(spark, output_path)
    processed_days = _read_processed_days(spark, saved_path)
    high_watermark = datetime.date.fromisoformat(
        max(processed_days, default="0001-01-01")
    )
    files, rejects_log = files or DailyFiles(spark, input_dir), open_rejects_log(
        spark, _get_work_folder(output_path)
    )
    pending_days = [
        d
        for d in files.days
        if d.day <= end_date and processed_days.get(str(d.day)) != d.fingerprint
    ]
    new_days = [day for day in pending_days if day.day > high_watermark]
    late_files = files.of_days(
        [day for day in pending_days if day.day <= high_watermark]
    )
    rejects_log.append(
        files.unopened_files().union(late_files.refused("day_already_closed"))
    )

    if saved is None:
        saved = load_reported_state(spark, saved_path)
    new_files = files.of_days(new_days)
    with new_files.read(with_presence=True) as parsed:
        rejects_log.append(parsed.rejects)
        training_df = state.update_state_from_file_rows(
            saved, parsed.rows, new_files.reading_groups, survivor_bonus
        )
    _save_with_manifest(training_df, output_path, processed_days, new_days)
    return training_df


def resume_by_quarter(
    spark: SparkSession, input_dir: str, saved_path: str, output_path: str
) -> DataFrame:
    """Run one incremental update per calendar quarter, writing ``<output_path>/through-<last day>``.

    Each update reuses the checkpoint from which the previous update wrote its CSV. The checkpoint
    contains the saved rows without hundreds of empty columns and has no lineage to older files.
    """
    files = DailyFiles(spark, input_dir)
    quarter_ends = {(day.year, (day.month - 1) // 3): day for day, *_ in files.days}
    training_df = saved = None
    for last_day in quarter_ends.values():
        updated_path = f"{output_path}/through-{last_day}"
        training_df = resume_from_files(
            spark,
            input_dir,
            saved_path,
            updated_path,
            last_day,
            files=files,
            saved=saved,
        )
        saved_path = updated_path
        saved = replace_blanks_with_null(training_df)
    return load_state(spark, saved_path) if training_df is None else training_df


def open_rejects_log(spark: SparkSession, work_dir: str) -> CommitTable:
    """Open the table where each run appends its rejected files and lines, with the reason."""
    return CommitTable(spark, f"{work_dir}/rejects", REJECT_SCHEMA)


def _get_work_folder(output_path: str) -> str:
    return f"{output_path.rstrip('/')}.work"


def _read_processed_days(spark: SparkSession, table_path: str | None) -> dict[str, int]:
    """Read a training table's manifest, which maps each processed day to its file fingerprint."""
    if table_path and PROCESSED_DAYS_FILE in Location(spark, table_path).names():
        return json.loads(
            (Location(spark, table_path) / PROCESSED_DAYS_FILE).read_text()
        )
    return {}


def _save_with_manifest(
    df: DataFrame,
    output_path: str,
    processed_days: dict[str, int],
    new_days: list[FileDay],
) -> None:
    save_state(df, output_path)
    manifest = processed_days | {str(day.day): day.fingerprint for day in new_days}
    (Location(df.sparkSession, output_path) / PROCESSED_DAYS_FILE).write_text(
        json.dumps(manifest)
    )


def _find_latest_valid_checkpoint(
    state_table: CommitTable, days: list[FileDay]
) -> tuple[int, DataFrame | None]:
    """Return the day count and drive histories of the latest checkpoint with unchanged inputs."""
    for commit in state_table.history():
        if commit.note["fingerprint"] == compute_fingerprint(
            days[: commit.note["days"]]
        ):
            return commit.note["days"], state_table.read(commit)
    return 0, None
