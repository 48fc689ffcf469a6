"""Gradient-boosted trees with absolute error loss and early stopping on held-out drives."""

import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast.functions.draws import SEED
from spindlecast.ml.blocks import corrected, error_sums, packed
from spindlecast.ml.encoding import TARGET, TREE_INPUT, examples_of
from spindlecast.ml.model import LifetimeModel
from spindlecast.ml.sign_trees import Bins, SignTree, as_one_model
from spindlecast.operators.preparation import is_test, is_train
from spindlecast.sources.workspace import configure_shared_folder

# Checkpoint interval for residuals. In between, lost partitions are recomputed from lineage.
_TREES_PER_CHECKPOINT = 8


class BoostingResult(NamedTuple):
    """The model truncated to ``best_round``, and the test error of every completed round."""

    model: LifetimeModel
    best_round: int
    test_errors: list[float]


def boost(
    table: DataFrame,
    features: Sequence[str],
    max_rounds: int = 100,
    learning_rate: float = 0.1,
    max_depth: int = 12,
    patience: int = 50,
    seed: int = SEED,
    min_leaf_rows: int = 5,
) -> BoostingResult:
    """Fit boosted trees on the 'train' split, with early stopping on the 'test' split.

    Predictions start at the median. Each tree fits the signs of the residuals (the negative
    gradient of absolute error) and is scaled by the learning rate and the training RMSE. Tree size
    is limited only by ``max_depth`` and ``min_leaf_rows``.
    """
    spark = table.sparkSession
    configure_shared_folder(spark)
    examples = examples_of(
        table, features, ["split"], learn_from=is_train(), inputs=[TREE_INPUT]
    )
    with examples as (encoded_df, encoding):
        median = encoded_df.filter(is_train()).agg(F.median(TARGET)).first()[0]
        bins = Bins.fit(encoded_df.filter(is_train()), encoding.row_count, seed)
        residuals = encoded_df.filter(is_train() | is_test()).select(
            vector_to_array(TREE_INPUT), F.col(TARGET) - median, is_train()
        )
        blocks = residuals.rdd.mapPartitions(partial(packed, cuts=bins.cuts))
        trees, weights, errors, best_round = [], [median], [], 0
        with closing(
            _iter_boosting_rounds(blocks, bins, learning_rate, max_depth, min_leaf_rows)
        ) as rounds:
            while len(errors) < min(max_rounds, best_round + patience):
                tree, weight, test_mae = next(rounds)
                trees.append(tree)
                weights.append(weight)
                errors.append(test_mae)
                best_round = errors.index(min(errors)) + 1

    regressor = as_one_model(spark, trees[:best_round], weights, len(bins.cuts))
    model = LifetimeModel(
        encoding, PipelineModel([regressor]), {"best_round": best_round}
    )
    return BoostingResult(model, best_round, errors)


def _iter_boosting_rounds(
    blocks: RDD, bins: Bins, learning_rate: float, max_depth: int, min_leaf_rows: int
) -> Iterator[tuple[SignTree, float, float]]:
    """Yield each round's tree, weight and test MAE, persisting the blocks on the executors."""
    prev_blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train_rmse, _ = _compute_train_test_errors(blocks)
        for round_num in count(1):
            tree, weight = (
                SignTree(blocks, bins, max_depth, min_leaf_rows),
                learning_rate * train_rmse,
            )
            steps = weight * tree.predictions
            update_residuals = partial(
                corrected, routes=tree.routes(max_depth), steps=steps
            )
            prev_blocks, blocks = blocks, blocks.map(update_residuals).persist(
                StorageLevel.MEMORY_AND_DISK
            )
            if round_num % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            train_rmse, test_mae = _compute_train_test_errors(blocks)
            prev_blocks.unpersist()
            yield tree, weight, test_mae
    finally:
        prev_blocks.unpersist()
        blocks.unpersist()


def _compute_train_test_errors(blocks: RDD) -> tuple[float, float]:
    squared_error_sum, train_count, abs_error_sum, test_count = (
        blocks.map(error_sums).reduce(np.add).tolist()
    )
    return math.sqrt(squared_error_sum / train_count), abs_error_sum / max(
        test_count, 1
    )
