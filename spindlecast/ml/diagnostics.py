"""Feature importance and feature drift diagnostics for lifetime models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast.functions.missing import finite_or_null_sql
from spindlecast.ml.model import LifetimeModel
from spindlecast.ml.regressors import Candidate
from spindlecast.operators.preparation import (
    get_feature_columns,
    get_non_empty_features,
)
from spindlecast.schema import SMART_TYPES, conform_to_schema
from spindlecast.sources.tables import literal_table

_IMPORTANCE_SCHEMA = (
    "feature string, importance double, position int, survives_pruning boolean"
)


def compute_feature_importances(df: DataFrame) -> DataFrame:
    """Rank all non-empty features by random forest importance (share of variance reduction).

    A high rank with ``survives_pruning`` false marks a useful feature lost to the null threshold.
    """
    model = LifetimeModel.fit(
        df, get_non_empty_features(df), Candidate("random_forest")
    )
    (forest,) = model.regressor.stages
    importances = dict.fromkeys(model.encoding.features, 0.0)
    for name, importance in zip(
        model.encoding.tree_features, forest.featureImportances.toArray()
    ):
        importances[name] += float(importance)
    dense_cols = set(get_feature_columns(df))
    rows = [
        {
            "feature": name,
            "importance": importances[name],
            "position": rank,
            "survives_pruning": name in dense_cols,
        }
        for rank, name in enumerate(
            sorted(importances, key=lambda n: (-importances[n], n)), 1
        )
    ]
    return literal_table(df.sparkSession, rows, _IMPORTANCE_SCHEMA)


def compute_feature_drift(training_df: DataFrame, day_df: DataFrame) -> DataFrame:
    """Compare each SMART feature's coverage and mean between the training set and one day's data.

    ``shift`` is the change in the mean, in training standard deviations. A low ``day_coverage``
    means that scoring mostly uses the imputed value instead of an actual reading.
    """
    reading_cols = [
        name for name in get_feature_columns(training_df) if name in SMART_TYPES
    ]
    if not reading_cols:
        raise ValueError("the training table has no reading to compare")

    def compute_stats(df: DataFrame, prefix: str) -> DataFrame:
        stat_exprs = (
            f"""struct('{name}' AS column_name,
                try_divide(count({finite_or_null_sql(name)}), count(*)) AS {prefix}_coverage,
                avg({finite_or_null_sql(name)}) AS {prefix}_mean,
                stddev_pop({finite_or_null_sql(name)}) AS {prefix}_deviation)"""
            for name in reading_cols
        )
        stats_df = conform_to_schema(df, reading_cols).selectExpr(
            f"array({', '.join(stat_exprs)}) AS moments"
        )
        return stats_df.select(F.inline("moments"))

    shift = F.try_divide(
        F.col("day_mean") - F.col("training_mean"), "training_deviation"
    )
    return (
        compute_stats(training_df, "training")
        .join(compute_stats(day_df, "day"), "column_name")
        .select(
            "column_name",
            *("training_coverage", "day_coverage", "training_mean", "day_mean"),
            shift.alias("shift"),
        )
    )
