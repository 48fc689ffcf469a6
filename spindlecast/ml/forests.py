"""Train random forests and decision trees identical to MLlib's from pre-binned rows.

Each pass is one Spark job: tasks build partial histograms per node, and a shuffle sends each
node's histograms to the task that chooses its split. Only the splits are collected to the driver.
"""

import json
import math
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession

from spindlecast.ml.forest_draws import FeatureSubsetSampler, get_tree_queue_order
from spindlecast.ml.forest_sums import (
    NodeBatch,
    best_splits,
    node_totals,
    compute_variance,
)
from spindlecast.ml.sign_trees import Bins
from spindlecast.sources.tables import literal_table
from spindlecast.sources.workspace import scratch_folder

# Matches MLlib's 256 MB limit per pass. Changing it would assign different features to nodes.
BINS_PER_PASS = 256 * 2**20 // 24

_BINS_PER_BATCH = 2**19


class _Tree:
    """A tree being trained. ``nodes`` has one record per node; a leaf is its own left child."""

    def __init__(self, width: int):
        fields = [(name, np.intp) for name in ("feature", "left", "depth")]
        bitmap_field = ("right_bins", np.uint8, (math.ceil(width / 8),))
        self.nodes = np.zeros(
            1, [*fields, ("gain", float), ("totals", float, 3), bitmap_field]
        )

    def routes(self, node_ids: np.ndarray) -> tuple:
        """Return the split arrays and depth that a task needs to route rows to ``node_ids``."""
        split_arrays = (
            self.nodes[name].copy() for name in ("feature", "left", "right_bins")
        )
        return *split_arrays, self.nodes["depth"][node_ids].max()

    def split(self, node_ids: np.ndarray, splits: tuple, max_depth: int) -> np.ndarray:
        """Apply splits with positive gain and return the children that can be split further."""
        self.nodes["totals"][node_ids] = splits[3] + splits[4]
        node_ids, gains, features, right_bins, *child_stats = (
            a[splits[0] > 0] for a in (node_ids, *splits)
        )
        children = np.zeros(2 * len(node_ids), self.nodes.dtype)
        children["left"] = len(self.nodes) + np.arange(len(children))
        children["depth"] = self.nodes["depth"][node_ids].repeat(2) + 1
        children["totals"] = np.stack(child_stats, axis=1).reshape(-1, 3)
        self.nodes["gain"][node_ids], self.nodes["feature"][node_ids] = gains, features
        self.nodes["right_bins"][node_ids] = right_bins
        self.nodes["left"][node_ids] = children["left"][::2]
        self.nodes = np.append(self.nodes, children)
        is_impure = (
            np.abs(compute_variance(children["totals"].T)) >= np.finfo(float).eps
        )
        return children["left"][is_impure & (children["depth"] < max_depth)]

    def saved_nodes(self, tree_id: int, bins: Bins) -> pa.Table:
        """Return the nodes in MLlib's saved format, merging sibling leaves with equal predictions."""
        stats = self.nodes["totals"]
        left = self.nodes["left"]
        ids = np.arange(len(self.nodes))
        means = stats[:, 1] / stats[:, 0].clip(1)
        is_leaf, right = left == ids, left + (left > ids)
        for _ in range(self.nodes["depth"].max()):
            is_leaf |= is_leaf[left] & is_leaf[right] & (means[left] == means[right])
        features = np.where(is_leaf, -1, self.nodes["feature"])
        num_bins = bins.sizes
        rules = []
        goes_right = np.unpackbits(self.nodes["right_bins"], axis=1)
        for node_id, (feature, first_right_bin) in enumerate(
            zip(features.tolist(), goes_right.argmax(1).tolist())
        ):
            if feature in bins.nominal:
                rules.append(
                    np.flatnonzero(
                        goes_right[node_id, : num_bins[feature]] == 0
                    ).tolist()
                )
            else:
                rules.append(
                    [] if feature < 0 else [bins.cuts[feature][first_right_bin - 1]]
                )
        num_categories = np.where(
            np.isin(features, list(bins.nominal)), np.take(num_bins, features), -1
        )
        to_int32 = partial(pa.array, type=pa.int32())
        double_list_type = pa.list_(pa.float64())
        split_data = {
            "featureIndex": to_int32(features),
            "leftCategoriesOrThreshold": pa.array(rules, double_list_type),
            "numCategories": to_int32(num_categories),
        }
        node_data = {
            "id": to_int32(ids),
            "prediction": means,
            "impurity": compute_variance(stats.T),
            "impurityStats": pa.FixedSizeListArray.from_arrays(stats.flatten(), 3).cast(
                double_list_type
            ),
            "rawCount": stats[:, 0].astype(np.int64),
            "gain": np.where(is_leaf, -1, self.nodes["gain"]),
            "leftChild": to_int32(np.where(is_leaf, -1, left)),
            "rightChild": to_int32(np.where(is_leaf, -1, right)),
            "split": pa.record_batch(split_data).to_struct_array(),
        }
        tree_ids = to_int32(np.full(len(ids), tree_id))
        return pa.table(
            {
                "treeID": tree_ids,
                "nodeData": pa.record_batch(node_data).to_struct_array(),
            }
        )


def grow_forest(
    spark: SparkSession, blocks: RDD, bins: Bins, params: Mapping[str, object]
) -> RandomForestRegressionModel:
    """Train a forest from MLlib params. Decision tree params produce a single-tree forest."""
    num_bins = np.array(bins.sizes)
    width = max(bins.sizes)
    num_features = len(bins.cuts)
    # MLlib allocates maxBins bins even for a feature with only one category.
    num_bins[[feature for feature in bins.nominal if num_bins[feature] == 1]] = params[
        "maxBins"
    ]
    strategy = params.get("featureSubsetStrategy", "1.0")
    subset_size = math.ceil(
        num_features / 3 if strategy == "onethird" else num_features * float(strategy)
    )
    sampler = FeatureSubsetSampler(num_features, subset_size, params["seed"])
    trees = [_Tree(width) for _ in range(params.get("numTrees", 1))]
    batch_size = max(1, _BINS_PER_BATCH // (subset_size * width))

    # Stack of (tree ID, node ID) pairs, most recently added first.
    pending = np.array([(tree_id, 0) for tree_id in reversed(range(len(trees)))])
    while len(pending):
        feature_subsets = sampler.peek(len(pending))
        num_selected = max(
            1,
            num_bins[feature_subsets]
            .sum(axis=1)
            .cumsum()
            .searchsorted(BINS_PER_PASS, "right"),
        )
        # The first node over the limit discards its subset and samples a new one in a later pass.
        sampler.skip(min(num_selected + 1, len(pending)))
        (tree_ids, node_ids), routes, batches = pending[:num_selected].T, {}, []
        for tree_id in get_tree_queue_order(spark, np.unique(tree_ids).tolist()):
            indices = np.flatnonzero(tree_ids == tree_id)
            routes[tree_id] = trees[tree_id].routes(node_ids[indices])
            for chunk in np.split(indices, range(batch_size, len(indices), batch_size)):
                batches.append(
                    NodeBatch(tree_id, node_ids[chunk], feature_subsets[chunk])
                )
        splits = _find_splits(
            blocks, bins, routes, batches, params["minInstancesPerNode"]
        )
        children = []
        for batch_id, batch in enumerate(batches):
            child_ids = trees[batch.tree].split(
                batch.nodes, splits[batch_id], params["maxDepth"]
            )
            children.append(
                np.column_stack([np.full_like(child_ids, batch.tree), child_ids])
            )
        pending = np.vstack([np.vstack(children)[::-1], pending[num_selected:]])
    return _to_mllib_model(spark, trees, bins, params)


def _find_splits(
    blocks: RDD,
    bins: Bins,
    routes: dict[int, tuple],
    batches: list[NodeBatch],
    min_leaf_rows: int,
) -> dict[int, tuple]:
    shared_kwargs = {"batches": batches, "width": max(bins.sizes)}
    choose_splits = partial(
        best_splits,
        nominal=list(bins.nominal),
        min_leaf_rows=min_leaf_rows,
        **shared_kwargs,
    )
    histograms_rdd = blocks.flatMap(
        partial(node_totals, routes=routes, **shared_kwargs)
    )
    num_cells = sum(batch.offered.size for batch in batches) * shared_kwargs["width"]
    splits_rdd = histograms_rdd.partitionBy(
        math.ceil(num_cells / _BINS_PER_BATCH / 2)
    ).mapPartitions(choose_splits)
    splits = splits_rdd.collectAsMap()
    splits_rdd.cleanShuffleDependencies()
    return splits


def _to_mllib_model(
    spark: SparkSession,
    trees: Sequence[_Tree],
    bins: Bins,
    params: Mapping[str, object],
) -> RandomForestRegressionModel:
    """Save and reload the trees, since MLlib only accepts external trees in its saved format."""

    def build_metadata(
        class_name: str, model_params: Mapping[str, object], **extra_fields: int
    ) -> str:
        id_fields = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": class_name,
        }
        param_maps = {
            "paramMap": {"impurity": "variance", **model_params},
            "defaultParamMap": {},
        }
        return json.dumps(
            id_fields
            | param_maps
            | extra_fields
            | {"timestamp": 0, "sparkVersion": spark.version}
        )

    tree_param_names = params.keys() - {
        "numTrees",
        "featureSubsetStrategy",
        "bootstrap",
    }
    tree_metadata = build_metadata(
        "DecisionTreeRegressionModel", {name: params[name] for name in tree_param_names}
    )
    forest_metadata = build_metadata(
        "RandomForestRegressionModel",
        params,
        numFeatures=len(bins.cuts),
        numTrees=len(trees),
    )
    tree_rows = [
        {"treeID": tree_id, "metadata": tree_metadata, "weights": 1.0}
        for tree_id in range(len(trees))
    ]
    nodes = pa.concat_tables(
        tree.saved_nodes(tree_id, bins) for tree_id, tree in enumerate(trees)
    )
    with scratch_folder(spark, "forest") as path:
        literal_table(spark, [{"value": forest_metadata}], "value string").write.text(
            f"{path}/metadata"
        )
        tree_metadata_df = literal_table(
            spark, tree_rows, "treeID int, metadata string, weights double"
        )
        tree_metadata_df.write.parquet(f"{path}/treesMetadata")
        spark.createDataFrame(nodes).write.parquet(f"{path}/data")
        return RandomForestRegressionModel.load(path)
