"""Score an additive tree ensemble, evaluating splits shared between trees only once.

A merged node holds a value added to all its rows and a list of splits. Each split has a feature, a
threshold or list of left categories, and two merged child nodes. The structure is JSON-serializable.
"""

import sys
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def merge(trees: Sequence, scale: float, node_id: int = 1) -> list:
    """Merge weighted trees from ``fold_trees`` into a node predicting ``scale`` times their sum."""
    contribution = 0.0
    trees_by_split = defaultdict(list)
    for tree in trees:
        if node_id in tree.splits:
            trees_by_split[tree.splits[node_id][1:]].append(tree)
        else:
            contribution += scale * tree.step(node_id)
    splits = [
        [
            feature,
            group[0].rule(node_id),
            *(merge(group, scale, 2 * node_id + n) for n in (0, 1)),
        ]
        for (feature, _), group in trees_by_split.items()
    ]
    return [contribution, splits]


def prediction(root: list, features_col: str) -> Column:
    """Return the merged trees' predictions for a feature vector column."""

    def predict(inputs: pa.Array) -> pa.Array:
        predictions = np.zeros(len(inputs))
        if len(inputs):
            features = inputs.flatten().to_numpy().reshape(len(inputs), -1).T.copy()
            _accumulate_predictions(root, features, np.arange(len(inputs)), predictions)
        return pa.array(predictions)

    return F.arrow_udf(predict, "double")(vector_to_array(features_col))


def _accumulate_predictions(
    node: list, features: np.ndarray, rows: np.ndarray, predictions: np.ndarray
) -> None:
    contribution, splits = node
    if not len(rows):
        return
    if contribution:
        predictions[rows] += contribution
    for feature, rule, left, right in splits:
        values = features[feature].take(rows)
        if isinstance(rule, list):
            is_left_category = np.bincount(rule, minlength=rule[-1] + 2) > 0
            goes_left = is_left_category.take(values.astype(np.intp), mode="clip")
        else:
            goes_left = values <= rule
        _accumulate_predictions(left, features, rows.compress(goes_left), predictions)
        _accumulate_predictions(right, features, rows.compress(~goes_left), predictions)
