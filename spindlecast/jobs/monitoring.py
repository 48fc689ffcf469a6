"""Monitor prediction accuracy over time."""

from pyspark.sql import DataFrame

from spindlecast.operators import accuracy
from spindlecast.schema import RUN_KEY
from spindlecast.sources.commit_table import CommitTable

_ACCURACY_SCHEMA = (
    "predictor string, scored_on date, predictions bigint, cases bigint, "
    "mae double, rmse double, bias double"
)


def record_accuracy(
    predictions_df: DataFrame, spells_df: DataFrame, path: str
) -> DataFrame:
    """Upsert accuracy metrics for each run in a prediction log and return the full history.

    Re-evaluating a run after more failures are observed replaces its existing row.
    """
    table = CommitTable(predictions_df.sparkSession, path, _ACCURACY_SCHEMA)
    unchanged_df = table.read().join(
        predictions_df.select(*RUN_KEY).distinct(), list(RUN_KEY), "left_anti"
    )
    table.replace(
        unchanged_df.unionByName(
            accuracy.compute_accuracy_by_run(predictions_df, spells_df)
        )
    )
    return accuracy.with_previous_mae(table.read())
