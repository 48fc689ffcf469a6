"""Queries that train and evaluate lifetime regressors and use them to score drives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.jobs import forecasting, training
from spindlecast.ml import diagnostics, ensembles, selection
from spindlecast.ml.model import LifetimeModel
from spindlecast.ml.remaining_life import train_remaining_life_model
from spindlecast.operators import forecast
from spindlecast.schema import FORECAST_COLUMNS, PREDICTION_COLUMNS
from spindlecast.sources.tables import load, table_path, write_csv
from spindlecast.sources.workspace import new_run_folder

# Stop the hyperparameter search after this many consecutive trials without improvement.
SEARCH_PATIENCE = 24


def fit_lifetime_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank regressors by mean absolute error, save the best and return the leaderboard."""
    return training.fit(
        spark, table_path(sf_dir, "drive_state"), new_run_folder(spark, "model")
    )


def time_budgeted_model_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a random hyperparameter search over all model families and save the best blend.

    The search stops after three hours or on convergence.
    """
    training_path = table_path(sf_dir, "drive_state")
    model_path = new_run_folder(spark, "model")
    return training.search_hyperparameters(
        spark, training_path, model_path, patience=SEARCH_PATIENCE
    )


def fit_saved_ensemble(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bag, stack and blend regressors, then save and reload the blend to score ``scoring_day``."""
    output_dir = new_run_folder(spark, "ensemble")
    training_path = table_path(sf_dir, "drive_state")
    scoring_path = table_path(sf_dir, "scoring_day")
    result = forecasting.fit_and_explain_ensemble(
        spark, training_path, scoring_path, f"{output_dir}/model"
    )
    write_csv(result.report, f"{output_dir}/leaderboard")
    return result.predictions


def train_on_sampled_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-validate a lifetime model on history features.

    Long-lived healthy drives are downsampled to 50%.
    """
    output_dir = new_run_folder(spark, "history-model")
    result = training.fit_on_histories(
        load(spark, sf_dir, "drive_days"), f"{output_dir}/model"
    )
    write_csv(result.report, f"{output_dir}/errors")
    return result.predictions


def failure_risk_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each active drive's one-month failure probability, with out-of-time validation."""
    output_dir = new_run_folder(spark, "failure-risk")
    result = training.fit_failure_risk(
        load(spark, sf_dir, "drive_days"), f"{output_dir}/risks"
    )
    write_csv(result.report, f"{output_dir}/errors")
    return result.predictions


def holdout_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on 80% of the drives and evaluate the selected regressor on the holdout set."""
    output_dir = new_run_folder(spark, "holdout")
    result = training.evaluate_candidates(
        spark, table_path(sf_dir, "drive_state"), f"{output_dir}/model"
    )
    write_csv(result.report, f"{output_dir}/leaderboard")
    return result.predictions


def boosted_trees_early_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit boosted trees with absolute error loss and early stopping on held-out drives."""
    result = training.fit_boosted_trees(spark, table_path(sf_dir, "drive_state"))
    write_csv(result.report, new_run_folder(spark, "boosting-errors"))
    return result.predictions


def model_family_portfolio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit each regressor family on the same split and compare lifetime prediction errors."""
    return selection.compare_families(load(spark, sf_dir, "drive_state"))


def cross_validated_bagging(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run two repeats of 10-fold bagging and return out-of-fold and averaged predictions."""
    return ensembles.cross_validate(load(spark, sf_dir, "drive_state"))


def stacked_ensemble(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stack three levels of regressors on the base level's out-of-fold predictions."""
    return ensembles.compare_levels(load(spark, sf_dir, "drive_state"))


def feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank features by importance for predicting lifetime and flag those dropped by pruning."""
    return diagnostics.compute_feature_importances(load(spark, sf_dir, "drive_state"))


def score_with_saved_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and reload a model, then score all telemetry with the original and reloaded models."""
    model_path = new_run_folder(spark, "model")
    model = training.fit_default(spark, table_path(sf_dir, "drive_state"), model_path)
    scored_df = model.predict(
        load(spark, sf_dir, "drive_days"), "prediction_before_save"
    )
    rescored_df = LifetimeModel.load(spark, model_path).predict(scored_df)
    return rescored_df.select("date", *PREDICTION_COLUMNS, "prediction_before_save")


def predict_and_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score drives with a saved model, adding each drive's forecast quarter and its demand."""
    output_dir = new_run_folder(spark, "prediction")
    training.fit_default(
        spark, table_path(sf_dir, "drive_state"), f"{output_dir}/model"
    )
    scoring_path = table_path(sf_dir, "scoring_day")
    result = forecasting.predict(spark, scoring_path, f"{output_dir}/model", output_dir)
    return forecast.with_demand(result.predictions, result.demand)


def fit_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train, score and forecast in one run.

    ``level`` is 'local' for per-drive predictions and 'global' for aggregate demand.
    """
    predictions, demand = forecasting.fit_predict(
        spark,
        table_path(sf_dir, "drive_state"),
        table_path(sf_dir, "scoring_day"),
        new_run_folder(spark, "prediction"),
    )
    return predictions.select(
        F.lit("local").alias("level"), *PREDICTION_COLUMNS
    ).unionByName(
        demand.select(F.lit("global").alias("level"), *FORECAST_COLUMNS),
        allowMissingColumns=True,
    )


def ensemble_submission(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a bagged and stacked ensemble on the cleaned training table, and fill the template."""
    output_dir = new_run_folder(spark, "submission")
    submission = forecasting.submit_ensemble(
        spark,
        table_path(sf_dir, "drive_state"),
        table_path(sf_dir, "scoring_day"),
        table_path(sf_dir, "submission_template"),
        f"{output_dir}/filled",
    )
    write_csv(submission.leaderboard, f"{output_dir}/leaderboard")
    return submission.filled


def retrain_on_new_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the training table, retrain, and compare the old and new models on held-out drives."""
    return training.retrain(
        load(spark, sf_dir, "drive_days"),
        table_path(sf_dir, "drive_state"),
        new_run_folder(spark, "retraining"),
    )


def telemetry_to_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label raw telemetry, train on it, score the latest day and plan replacements per quarter."""
    return forecasting.plan_from_telemetry(
        load(spark, sf_dir, "drive_days"),
        load(spark, sf_dir, "scoring_day"),
        new_run_folder(spark, "planning"),
    )


def remaining_life_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model on daily readings to predict the actual days remaining until failure."""
    return train_remaining_life_model(load(spark, sf_dir, "drive_days")).predictions
