"""Train, evaluate and update saved lifetime models.

Input paths are CSV, or Parquet if they end in ``.parquet``. A saved model is overwritten only after
the new model has been fitted.
"""

import json
import logging
import math
import time
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.concurrency import map_concurrently
from spindlecast.functions.draws import SEED
from spindlecast.jobs.drive_state import resume_training_table
from spindlecast.ml import boosting, ensembles, selection
from spindlecast.ml.encoding import examples_of
from spindlecast.ml.failure_risk import learn_failure_risk
from spindlecast.ml.model import LifetimeModel
from spindlecast.ml.regressors import SEARCH_SPACES, generate_candidates
from spindlecast.ml.sampled_history import cross_validate_on_histories
from spindlecast.operators import preparation
from spindlecast.operators.accuracy import mean_absolute, root_mean_square
from spindlecast.operators.preparation import (
    get_feature_columns,
    is_test,
    is_train,
    with_split,
)
from spindlecast.operators.profiling import NULL_THRESHOLD, drop_empty_smart_columns
from spindlecast.schema import LABEL, SERIAL, conform_to_schema, require_columns
from spindlecast.sources.commit_table import CommitTable
from spindlecast.sources.filesystem import Location
from spindlecast.sources.tables import (
    claim_output_path,
    infer_numbers,
    is_parquet,
    literal_table,
    read_table,
    write_parquet,
)
from spindlecast.sources.workspace import checkpointed, new_run_folder

SELECTED_COLUMNS_FILE = "_columns.json"

# Time limits are in seconds.
LONG_TIME_LIMIT = 3 * 60 * 60

_log = logging.getLogger(__name__)


class Evaluation(NamedTuple):
    """Predictions for every labelled row, and a summary of the error metrics."""

    predictions: DataFrame
    report: DataFrame


class SavedEnsemble(NamedTuple):
    """The saved blended model, the stack it was selected from, and a leaderboard of all members."""

    model: LifetimeModel
    stack: ensembles.Stack
    leaderboard: DataFrame


def read_training_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a training table and drop its empty SMART columns.

    Training scans the table several times, so CSV input is parsed once and staged as Parquet in
    the shared workspace.
    """
    df = read_table(spark, path)
    require_columns(df, (SERIAL, LABEL), f"the training table at {path}")
    if not is_parquet(path):
        df = infer_numbers(write_parquet(df, new_run_folder(spark, "training-table")))
    return drop_empty_smart_columns(df)


def write_pruned(
    df: DataFrame, output_path: str, null_threshold: float = NULL_THRESHOLD
) -> DataFrame:
    """Write the labelled rows without the serial and sparse columns, and save the column list."""
    pruned_df = write_parquet(
        preparation.prune_columns(df, null_threshold), output_path
    )
    columns_file = Location(df.sparkSession, output_path) / SELECTED_COLUMNS_FILE
    columns_file.write_text(json.dumps(pruned_df.columns))
    return pruned_df


def write_split(df: DataFrame, output_path: str) -> DataFrame:
    """Write all columns to the ``split=train`` and ``split=test`` partitions in one pass."""
    # The writer needs rows sorted by split, which is cheaper before restoring the empty columns.
    sorted_df = with_split(drop_empty_smart_columns(df)).sortWithinPartitions("split")
    return write_parquet(
        conform_to_schema(sorted_df, [*df.columns, "split"]), output_path, ["split"]
    )


def fit(
    spark: SparkSession,
    training_path: str,
    model_path: str,
    time_limit: float = 30,
    null_threshold: float = NULL_THRESHOLD,
) -> DataFrame:
    """Save the regressor with the lowest mean absolute error, and return the leaderboard.

    The hyperparameter search runs until the time limit, or stops early if it no longer improves.
    Patience grows with the time limit: 4 trials without improvement at 30 s, 18 at 600 s.
    """
    claim_output_path(spark, model_path)
    training_df = read_training_table(spark, training_path)
    patience = math.sqrt(time_limit / 2)
    result = selection.select_best_regressor(
        training_df, generate_candidates(), time_limit, null_threshold, patience
    )
    result.winner.save(spark, model_path)
    for name in result.ranking:
        _log.info("%s: validation MAE %.2f", name, result.race.errors[name].mae)
    return result.leaderboard(spark)


def fit_ensemble(
    spark: SparkSession,
    training_path: str,
    model_path: str,
    time_limit: float = 30,
    null_threshold: float = NULL_THRESHOLD,
    folds: int = 4,
) -> SavedEnsemble:
    """Bag and stack a model portfolio within the time limit, and save the lowest-MAE blend."""
    deadline = time.monotonic() + time_limit
    claim_output_path(spark, model_path)
    training_df = read_training_table(spark, training_path)
    features = get_feature_columns(training_df, null_threshold)
    with examples_of(training_df, features, [SERIAL, LABEL]) as (examples, encoding):
        stack = ensembles.grow_stack(examples, SERIAL, folds, deadline)
    model = stack.blend(encoding, "mae")
    model.save(spark, model_path)
    _log.info(
        "blended %s out of %d members", model.notes["weights"], len(stack.members)
    )
    return SavedEnsemble(model, stack, stack.leaderboard(spark, model).orderBy("mae"))


def fit_default(
    spark: SparkSession, training_path: str, model_path: str
) -> LifetimeModel:
    """Fit and save the default regressor on all labelled rows, without model selection."""
    training_df = read_training_table(spark, training_path)
    model = LifetimeModel.fit(training_df, get_feature_columns(training_df))
    model.save(spark, model_path)
    return model


def search_hyperparameters(
    spark: SparkSession,
    training_path: str,
    model_path: str,
    time_limit: float = LONG_TIME_LIMIT,
    families: Sequence[str] = tuple(SEARCH_SPACES),
    patience: float = math.inf,
) -> DataFrame:
    """Sample hyperparameters for each model family, save the best blend, and report all trials.

    The search stops at the time limit, or after ``patience`` trials without improvement.
    """
    claim_output_path(spark, model_path)
    model, report = selection.search_and_blend(
        read_training_table(spark, training_path),
        generate_candidates(families),
        time_limit,
        patience,
    )
    model.save(spark, model_path)
    return report


def evaluate_candidates(
    spark: SparkSession, training_path: str, model_path: str
) -> Evaluation:
    """Select and save a model using 80% of the drives, and test all candidates on the holdout."""
    training_df = read_training_table(spark, training_path)
    model, errors, predictions = selection.evaluate_on_holdout(training_df)
    model.save(spark, model_path)
    leaderboard = [
        {"candidate": name, **errors[name]._asdict()}
        for name in sorted(errors, key=errors.get)
    ]
    _log.info("errors on test drives: %s", leaderboard)
    report = literal_table(
        spark, leaderboard, "candidate string, mae double, rmse double"
    )
    return Evaluation(predictions, report)


def fit_boosted_trees(
    spark: SparkSession, training_path: str, model_path: str | None = None
) -> Evaluation:
    """Fit boosted trees with early stopping, and report the test MAE after each boosting round."""
    training_df = read_training_table(spark, training_path)
    labelled_df = with_split(preparation.filter_labelled(training_df))
    model, best_round, errors = boosting.boost(
        labelled_df, get_feature_columns(training_df)
    )
    if model_path is not None:
        model.save(spark, model_path)
    curve = [
        {"round": round_num, "test_mae": error}
        for round_num, error in enumerate(errors, 1)
    ]
    _log.info("test error by boosting round: %s", curve)
    predictions = model.predict(labelled_df, "prediction").select(
        SERIAL, LABEL, "split", "prediction", F.lit(best_round).alias("best_round")
    )
    return Evaluation(
        predictions, literal_table(spark, curve, "round int, test_mae double")
    )


def fit_on_histories(
    telemetry: DataFrame,
    model_path: str,
    min_days: int = 730,
    sample_rate: float = 0.5,
    folds: int = 5,
    seed: int = SEED,
) -> Evaluation:
    """Cross-validate on history features with sampled negatives, and save the final model."""
    claim_output_path(telemetry.sparkSession, model_path)
    model, predictions = cross_validate_on_histories(
        telemetry, min_days, sample_rate, folds, seed
    )
    if model is not None:
        model.save(telemetry.sparkSession, model_path)
    error = F.col("prediction") - F.col(LABEL)
    report = predictions.agg(
        F.count(error).alias("drives"),
        mean_absolute(error).alias("mae"),
        root_mean_square(error).alias("rmse"),
    )
    return Evaluation(predictions, report)


def fit_failure_risk(telemetry: DataFrame, output_path: str) -> Evaluation:
    """Write the one-month failure probability per healthy drive-day, and report the test error."""
    claim_output_path(telemetry.sparkSession, output_path)
    _, predictions, report = learn_failure_risk(telemetry)
    return Evaluation(write_parquet(predictions, output_path), report)


def retrain(telemetry: DataFrame, state_path: str, output_path: str) -> DataFrame:
    """Update a training table, retrain, and compare against a model fitted on the old table.

    Both models are trained without the test drives. The updated ``training_table``, the new
    ``model`` and the update log (see :func:`open_update_log`) are stored under ``output_path``.
    The result has both predictions for every labelled drive.
    """
    spark = telemetry.sparkSession
    previous_df = read_training_table(spark, state_path)
    updated_df = drop_empty_smart_columns(
        resume_training_table(telemetry, f"{output_path}/training_table", state_path)
    )

    def train(df: DataFrame) -> LifetimeModel:
        return LifetimeModel.fit(
            with_split(df).filter(is_train()), get_feature_columns(df)
        )

    old_model, new_model = map_concurrently(spark, train, [previous_df, updated_df])
    new_model.save(spark, f"{output_path}/model")

    labelled_df = with_split(preparation.filter_labelled(updated_df))
    scored_df = new_model.predict(
        old_model.predict(labelled_df, "old_prediction"), "new_prediction"
    )
    comparison_df = checkpointed(
        scored_df.select(SERIAL, LABEL, "split", "old_prediction", "new_prediction")
    )
    log_entry = comparison_df.agg(
        F.current_timestamp().alias("updated_at"),
        F.count("*").alias("labelled_drives"),
        *(
            mean_absolute(
                F.when(is_test(), F.col(f"{version}_prediction") - F.col(LABEL))
            ).alias(f"{version}_test_mae")
            for version in ("old", "new")
        ),
    )
    open_update_log(spark, output_path).append(log_entry)
    return comparison_df


def open_update_log(spark: SparkSession, output_path: str) -> CommitTable:
    """Open the log table where :func:`retrain` records each update and both models' test MAE."""
    return CommitTable(spark, f"{output_path}/log")
