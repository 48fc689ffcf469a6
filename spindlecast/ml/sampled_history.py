"""Train lifetime models on full drive histories, downsampling the long-lived healthy drives."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast.concurrency import map_concurrently
from spindlecast.functions.draws import SEED, assign_fold
from spindlecast.ml.model import DEFAULT_CANDIDATE, LifetimeModel
from spindlecast.ml.regressors import Candidate
from spindlecast.operators.features import history_features, long_lived_negatives
from spindlecast.operators.labels import compute_lifetime_labels
from spindlecast.schema import ATTRIBUTES, LABEL_COLUMNS, SERIAL
from spindlecast.sources.workspace import checkpointed


class CrossValidationResult(NamedTuple):
    """The model fitted on all ``used`` drives, if any, and each drive's out-of-fold prediction."""

    model: LifetimeModel | None
    drives: DataFrame


def cross_validate_on_histories(
    telemetry_df: DataFrame,
    min_days: int = 730,
    rate: float = 0.5,
    folds: int = 5,
    seed: int = SEED,
    candidate: Candidate = DEFAULT_CANDIDATE,
) -> CrossValidationResult:
    """Cross-validate a regressor on history features.

    Drives that ran over ``min_days`` without failing are sampled at ``rate`` for training (flagged
    ``used``), but all are scored. Day counts are excluded from the features to avoid label leakage.
    """
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    history_df = history_features(telemetry_df).drop("observed_days", "failure_days")
    negatives_df = long_lived_negatives(telemetry_df, min_days, rate, seed).select(
        SERIAL, "sampled"
    )
    history_columns = history_df.drop(SERIAL).columns
    drives_df = checkpointed(
        compute_lifetime_labels(telemetry_df)
        .join(history_df, SERIAL)
        .join(negatives_df, SERIAL, "left")
        .select(
            *LABEL_COLUMNS,
            *history_columns,
            F.col("sampled").isNotNull().alias("long_lived"),
            F.coalesce("sampled", F.lit(True)).alias("used"),
            assign_fold(SERIAL, folds, seed=seed).alias("fold"),
        )
    )
    fold_counts = dict(drives_df.filter("used").groupBy("fold").count().collect())
    # The extra fold at index ``folds`` is empty, so holding it out gives the final model.
    train_counts = [
        sum(fold_counts.values()) - fold_counts.get(fold, 0)
        for fold in range(folds + 1)
    ]

    def fit_excluding_fold(fold: int) -> LifetimeModel | None:
        train_df = drives_df.filter(F.col("used") & (F.col("fold") != fold))
        feature_columns = [*ATTRIBUTES, *history_columns]
        return (
            LifetimeModel.fit(train_df, feature_columns, candidate)
            if train_counts[fold]
            else None
        )

    *fold_models, final_model = map_concurrently(
        telemetry_df.sparkSession, fit_excluding_fold, range(folds + 1)
    )
    with_counts_df = drives_df.withColumn(
        "training_drives", F.get(F.lit(train_counts), "fold").cast("bigint")
    )
    scored_df = with_counts_df.limit(0).withColumn(
        "prediction", F.lit(None).cast("double")
    )
    for fold, model in enumerate(fold_models):
        fold_df = with_counts_df.filter(F.col("fold") == fold)
        fold_df = model.predict(fold_df, "prediction") if model else fold_df
        scored_df = scored_df.unionByName(fold_df, allowMissingColumns=True)
    return CrossValidationResult(final_model, checkpointed(scored_df))
