"""Bagged regressors with multi-level stacking and persistence."""

import itertools
import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.concurrency import map_concurrently
from spindlecast.ml import merged_trees
from spindlecast.ml.encoding import INPUTS, TREE_INPUT
from spindlecast.ml.regressors import with_predictions
from spindlecast.schema import quoted
from spindlecast.sources.filesystem import Location
from spindlecast.sources.workspace import checkpointed, session_settings

_INDEX_FILE = "bags.json"


@dataclass(frozen=True)
class BaggedModel:
    """A candidate model fitted once per held-out fold in repeated k-fold cross-validation.

    Above level 0, its inputs include the predictions of the bags named in ``below``. Jointly fitted
    trees are also stored in ``merged``, which makes their average cheaper to compute.
    """

    regressors: dict[str, list[PipelineModel]]
    level: int = 0
    below: tuple[str, ...] = ()
    merged: list | None = None

    def predict(self, df: DataFrame, outputs: Mapping[str, Column]) -> DataFrame:
        """Add the ``outputs`` columns, built from :meth:`average` and :meth:`out_of_fold`."""
        members = {
            f"without_{fold_column}_{fold}": regressor
            for fold_column, regressors in self.regressors.items()
            for fold, regressor in enumerate(regressors)
        }
        return with_predictions(df, members).withColumns(dict(outputs)).drop(*members)

    def average(self) -> Column:
        """Average the predictions of all members. Use this for rows outside the training set."""
        if self.merged:
            return merged_trees.prediction(self.merged, TREE_INPUT)
        return _mean(
            [member for column in self.regressors for member in self._members(column)]
        )

    def out_of_fold(self, *fold_columns: str) -> Column:
        """Average each row's out-of-fold predictions over the given repeats (default: all)."""
        return _mean(
            [
                F.coalesce(
                    *(F.when(F.col(c) == i, m) for i, m in enumerate(self._members(c)))
                )
                for c in fold_columns or self.regressors
            ]
        )

    def _members(self, column: str) -> list[Column]:
        return [
            F.col(f"without_{column}_{fold}")
            for fold in range(len(self.regressors[column]))
        ]


def select_with_dependencies(
    bags: Mapping[str, BaggedModel], names: Iterable[str]
) -> dict[str, BaggedModel]:
    """Return the named bags and their transitive dependencies.

    ``bags`` must be ordered by ascending stack level.
    """
    required = set(names)
    for name in reversed(list(bags)):
        if name in required:
            required.update(bags[name].below)
    return {name: bag for name, bag in bags.items() if name in required}


def with_bag_predictions(df: DataFrame, bags: Mapping[str, BaggedModel]) -> DataFrame:
    """Score encoded rows level by level, adding a prediction column named after each bag."""
    for dependencies, level_bags in itertools.groupby(
        bags.items(), lambda entry: entry[1].below
    ):
        df = with_stacked_inputs(df, dependencies)
        for name, bag in level_bags:
            df = bag.predict(df, {name: bag.average()})
        df = materialize_predictions(restore_base_inputs(df))
    return df


def save_bags(spark: SparkSession, bags: Mapping[str, BaggedModel], path: str) -> None:
    """Save bagged models to a new directory."""
    regressors = [
        r for bag in bags.values() for repeat in bag.regressors.values() for r in repeat
    ]
    map_concurrently(
        spark, lambda i: regressors[i].save(f"{path}/{i}"), range(len(regressors))
    )
    index = [
        (
            name,
            {c: len(models) for c, models in bag.regressors.items()},
            bag.level,
            bag.below,
            bag.merged,
        )
        for name, bag in bags.items()
    ]
    (Location(spark, path) / _INDEX_FILE).write_text(json.dumps(index))


def load_bags(spark: SparkSession, path: str) -> dict[str, BaggedModel]:
    """Load the bagged models written by :func:`save_bags`."""
    index = json.loads((Location(spark, path) / _INDEX_FILE).read_text())
    count = sum(sum(folds.values()) for _, folds, *_ in index)
    models = iter(
        map_concurrently(
            spark, PipelineModel.load, (f"{path}/{i}" for i in range(count))
        )
    )
    return {
        name: BaggedModel(
            {c: [*itertools.islice(models, n)] for c, n in folds.items()},
            level,
            (*dependencies,),
            *merged,
        )
        for name, folds, level, dependencies, *merged in index
    }


def materialize_predictions(scored_df: DataFrame) -> DataFrame:
    """Checkpoint predictions so that the regressors are not serialized into downstream tasks.

    Whole-stage codegen is disabled because fusing dozens of regressors produces a method too large
    for the JVM to compile.
    """
    with session_settings(
        scored_df.sparkSession, {"spark.sql.codegen.wholeStage": False}
    ):
        return checkpointed(scored_df)


def with_stacked_inputs(df: DataFrame, prediction_cols: Sequence[str]) -> DataFrame:
    """Append ``prediction_cols`` to both feature vectors, keeping the originals as ``plain_*``."""
    if not prediction_cols:
        return df
    meta_features = {
        f"below_{index}": F.col(quoted(column))
        for index, column in enumerate(prediction_cols)
    }
    df = df.withColumnsRenamed({name: f"plain_{name}" for name in INPUTS}).withColumns(
        meta_features
    )
    for name in INPUTS:
        df = VectorAssembler(
            inputCols=[f"plain_{name}", *meta_features], outputCol=name
        ).transform(df)
    return df.drop(*meta_features)


def restore_base_inputs(df: DataFrame) -> DataFrame:
    """Restore the original feature vectors after :func:`with_stacked_inputs`."""
    renames = {
        f"plain_{name}": name for name in INPUTS if f"plain_{name}" in df.columns
    }
    return df.drop(*renames.values()).withColumnsRenamed(renames)


def _mean(columns: Sequence[Column]) -> Column:
    return sum(columns[1:], columns[0]) / len(columns)
