"""Maintain the failure spell table and compute lifetime statistics from it."""

from pyspark.sql import DataFrame, SparkSession

from spindlecast.operators import lifetimes, spells
from spindlecast.schema import SPELL_COLUMNS, build_schema_ddl
from spindlecast.sources.commit_table import CommitTable
from spindlecast.sources.daily_files import read_status_log
from spindlecast.sources.workspace import checkpointed


def spell_table(spark: SparkSession, path: str) -> CommitTable:
    """Open a spell table. A missing table reads as empty and is created on the first write."""
    return CommitTable(spark, path, build_schema_ddl(SPELL_COLUMNS))


def append_spells(spells_df: DataFrame, path: str) -> DataFrame:
    """Append spells that are not already stored and return the full table."""
    table = spell_table(spells_df.sparkSession, path)
    table.append(
        spells.filter_new_spells(spells_df, table.read()).select(*SPELL_COLUMNS)
    )
    return table.read()


def repair_spells(telemetry_df: DataFrame, path: str) -> DataFrame:
    """Reconcile a spell table with the full telemetry history and return the applied changes."""
    table = spell_table(telemetry_df.sparkSession, path)
    stored_df = table.read()
    changes_df = checkpointed(
        spells.diff_spells(
            stored_df, spells.find_closed_spells(spells.to_status_log(telemetry_df))
        )
    )
    table.replace(spells.apply_spell_changes(stored_df, changes_df))
    return changes_df


def compute_failure_statistics(
    spark: SparkSession,
    input_dir: str,
    table_path: str,
    fraction: float = lifetimes.RETAINED_FRACTION,
) -> DataFrame:
    """Store the spells found in the daily files and return the trimmed mean lifetime per model."""
    stored_df = append_spells(
        spells.find_closed_spells(read_status_log(spark, input_dir)), table_path
    )
    return lifetimes.compute_trimmed_means(stored_df, fraction)
