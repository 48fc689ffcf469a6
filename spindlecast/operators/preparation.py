"""Preprocess the training table: feature selection, cleaning and train/test splitting by drive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.functions.draws import SEED, TEST_FRACTION, assign_split
from spindlecast.functions.missing import replace_nan_with_null
from spindlecast.operators.profiling import (
    NULL_THRESHOLD,
    get_dense_columns,
    drop_empty_smart_columns,
)
from spindlecast.schema import ATTRIBUTES, LABEL, SERIAL, quoted

MISSING_CATEGORY = "missing"


def filter_labelled(table: DataFrame) -> DataFrame:
    """Keep the rows that have a label."""
    return table.filter(F.col(LABEL).isNotNull())


def get_feature_columns(
    table: DataFrame, null_threshold: float = NULL_THRESHOLD
) -> list[str]:
    """List the columns with a null fraction below the threshold, excluding serial and label."""
    return get_dense_columns(table.drop(SERIAL, LABEL), null_threshold)


def get_non_empty_features(table: DataFrame) -> list[str]:
    """List the columns with at least one non-missing value, excluding serial and label."""
    return get_feature_columns(table, null_threshold=1)


def prune_columns(
    table: DataFrame, null_threshold: float = NULL_THRESHOLD
) -> DataFrame:
    """Select the features and label from the labelled rows, preserving column order."""
    selected = {LABEL, *get_feature_columns(table, null_threshold)}
    return filter_labelled(table).selectExpr(
        *(quoted(name) for name in table.columns if name in selected)
    )


def as_category(name: str) -> Column:
    """Cast a column to string, replacing nulls with ``MISSING_CATEGORY``."""
    return F.coalesce(F.col(quoted(name)).cast("string"), F.lit(MISSING_CATEGORY))


def deduplicate_training_rows(table: DataFrame) -> DataFrame:
    """Drop the serial, cast attributes to categories and deduplicate, counting rows as ``copies``.

    Uncommon SMART columns that are entirely empty cannot distinguish rows and are dropped.
    """
    cleaned_df = replace_nan_with_null(
        drop_empty_smart_columns(table).drop(SERIAL)
    ).withColumns({name: as_category(name) for name in ATTRIBUTES})
    return cleaned_df.groupBy(*map(quoted, cleaned_df.columns)).agg(
        F.count("*").alias("copies")
    )


def with_split(
    table: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column ('train' or 'test'), keeping all rows of a drive in the same split."""
    return table.withColumn("split", assign_split(SERIAL, test_fraction, seed))


def is_train() -> Column:
    return F.col("split") == "train"


def is_test() -> Column:
    return F.col("split") == "test"
