"""Executor-side forest training: aggregate binned rows into node histograms and choose splits.

Each histogram cell holds a row count, target sum and sum of squared targets. These statistics are
exact for integer targets, so the chosen splits do not depend on aggregation order.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Small enough for a batch to stay in the CPU cache during routing and aggregation.
_ROW_BATCH_SIZE = 8192


class Block(NamedTuple):
    """Bin indices, targets and per-tree bootstrap counts (``times``) for a block of rows."""

    bins: np.ndarray
    targets: np.ndarray
    times: np.ndarray | None = None


class NodeBatch(NamedTuple):
    """Nodes of one tree whose histograms are shuffled together, with their candidate features."""

    tree: int
    nodes: np.ndarray
    offered: np.ndarray


def binned(
    batches: Iterable[list[np.ndarray]], cuts: Sequence[Sequence[float]]
) -> Iterator[tuple]:
    """Yield one (bins, targets) tuple for the whole partition, even if it is empty."""
    dtype = np.min_scalar_type(max(map(len, cuts)))
    parts = [(np.empty((0, len(cuts)), dtype), np.empty(0))]
    for inputs, targets in batches:
        bins = np.column_stack(list(map(np.searchsorted, cuts, inputs.T)))
        parts.append((bins.astype(dtype), targets[:, 0].copy()))
    yield tuple(map(np.concatenate, zip(*parts)))


def tallied(
    batches: Iterable[list[np.ndarray]],
) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Count a partition's sorted sample IDs, producing a (first ID, counts) pair per batch."""
    yield [
        (ids[0, 0], np.bincount(ids[:, 0] - ids[0, 0]).astype(np.uint8))
        for (ids,) in batches
    ]


def resampled(pair: tuple[Block, list[tuple[int, np.ndarray]]], trees: int) -> Block:
    """Attach bootstrap counts to a partition's block, one for each tree and row."""
    block, count_batches = pair
    bootstrap_counts = np.zeros(len(block.targets) * trees, np.uint8)
    for start, counts in count_batches:
        segment = bootstrap_counts[start : start + len(counts)]
        segment += counts[: len(segment)]
    return block._replace(times=bootstrap_counts.reshape(-1, trees).T.copy())


def joined(blocks: Iterable[Block]) -> Iterator[Block]:
    """Concatenate blocks into a single block."""
    if columns := list(zip(*blocks)):
        bins, targets, bootstrap_counts = columns
        bootstrap_counts = (
            None if bootstrap_counts[0] is None else np.hstack(bootstrap_counts)
        )
        yield Block(np.vstack(bins), np.concatenate(targets), bootstrap_counts)


def node_totals(
    block: Block, routes: Mapping[int, tuple], batches: Sequence[NodeBatch], width: int
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """Aggregate by node, candidate feature and bin. Yield (batch ID, (non-empty bitmap, stats))."""
    for tree_id, (features, left, right_bins, depth) in routes.items():
        bootstrap_counts = (
            np.ones(len(block.targets), np.uint8)
            if block.times is None
            else block.times[tree_id]
        )
        rows = np.flatnonzero(bootstrap_counts > 0)
        node_ids = _route_rows_to_nodes(
            block.bins, rows, features, left, right_bins, depth
        )
        for batch_id, batch in enumerate(batches):
            if batch.tree == tree_id:
                slot_by_node = np.full(len(left), -1)
                slot_by_node[batch.nodes] = np.arange(len(batch.nodes))
                node_slots = slot_by_node.take(node_ids)
                in_batch = node_slots >= 0
                rows_and_slots = rows.compress(in_batch), node_slots.compress(in_batch)
                for histogram in _totals(
                    block, bootstrap_counts, *rows_and_slots, batch.offered, width
                ):
                    yield batch_id, histogram


def best_splits(
    parts: Iterable[tuple[int, tuple[np.ndarray, np.ndarray]]],
    batches: Sequence[NodeBatch],
    width: int,
    nominal: Sequence[int],
    min_leaf_rows: int,
) -> Iterator[tuple[int, tuple]]:
    """Merge partial histograms from :func:`node_totals` and yield each batch's best splits."""
    histograms = {}
    for batch_id, (bitmap, partial_stats) in parts:
        if batch_id not in histograms:
            histograms[batch_id] = np.zeros((3, batches[batch_id].offered.size * width))
        cells = np.flatnonzero(np.unpackbits(bitmap).view(bool))
        for acc, values in zip(histograms[batch_id], partial_stats):
            acc[cells] += values
    for batch_id, histogram in histograms.items():
        feature_subsets = batches[batch_id].offered
        yield batch_id, _find_best_splits(
            histogram.reshape(3, *feature_subsets.shape, -1),
            feature_subsets,
            nominal,
            min_leaf_rows,
        )


def compute_variance(stats: np.ndarray) -> np.ndarray:
    """Compute target variance from the count, sum and sum of squares along the first axis."""
    counts = stats[0].clip(1)
    return (stats[2] - stats[1] * stats[1] / counts) / counts


def _route_rows_to_nodes(
    bins: np.ndarray,
    rows: np.ndarray,
    features: np.ndarray,
    left: np.ndarray,
    right_bins: np.ndarray,
    depth: int,
) -> np.ndarray:
    goes_right = np.unpackbits(right_bins, axis=1)
    node_ids = np.zeros(len(rows), np.intp)
    for start in range(0, len(rows), _ROW_BATCH_SIZE):
        chunk = slice(start, start + _ROW_BATCH_SIZE)
        row_offsets = rows[chunk] * bins.shape[1]
        nodes = node_ids[chunk]
        for _ in range(depth):
            split_bins = _take_unchecked(
                bins, row_offsets + _take_unchecked(features, nodes)
            )
            nodes = _take_unchecked(left, nodes) + _take_unchecked(
                goes_right, nodes * goes_right.shape[1] + split_bins
            )
        node_ids[chunk] = nodes
    return node_ids


def _totals(
    block: Block,
    bootstrap_counts: np.ndarray,
    rows: np.ndarray,
    node_slots: np.ndarray,
    feature_subsets: np.ndarray,
    width: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Accumulate rows into node histograms, using one complex addition per row and feature.

    The real part packs both the count and the sum, with the sum scaled by a power of two larger
    than any count. If this would lose precision, the rows are recursively split in half.
    """
    weights = _take_unchecked(bootstrap_counts, rows)
    targets = _take_unchecked(block.targets, rows)
    count = int(weights.sum())
    scale = 2.0 ** count.bit_length()
    if len(rows) > 1 and count * scale * (np.abs(targets).max() + 1) > 2**53:
        for half in zip(np.array_split(rows, 2), np.array_split(node_slots, 2)):
            yield from _totals(block, bootstrap_counts, *half, feature_subsets, width)
        return
    histogram = np.zeros(feature_subsets.size * width, complex)
    features_by_slot = feature_subsets.T.astype(np.intp, order="C")
    for start in range(0, len(rows), _ROW_BATCH_SIZE):
        chunk = slice(start, start + _ROW_BATCH_SIZE)
        chunk_slots = node_slots[chunk]
        weighted_targets = weights[chunk] * targets[chunk]
        packed_stats = np.empty(len(chunk_slots), complex)
        packed_stats.real, packed_stats.imag = (
            weights[chunk] + scale * weighted_targets,
            weighted_targets * targets[chunk],
        )
        row_offsets = rows[chunk] * block.bins.shape[1]
        node_offsets = chunk_slots * (len(features_by_slot) * width)
        for feature_slot, features in enumerate(features_by_slot):
            cells = node_offsets + _take_unchecked(
                block.bins, row_offsets + _take_unchecked(features, chunk_slots)
            )
            np.add.at(histogram[feature_slot * width :], cells, packed_stats)
    non_empty = histogram.real != 0
    histogram = histogram.compress(non_empty)
    target_sums = np.floor(histogram.real / scale)
    yield np.packbits(non_empty), np.array(
        [histogram.real - target_sums * scale, target_sums, histogram.imag]
    )


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Look up indices known to be in range. Skipping the bounds check is twice as fast."""
    return values.take(indices, mode="wrap")


def _find_best_splits(
    histogram: np.ndarray,
    feature_subsets: np.ndarray,
    nominal: Sequence[int],
    min_leaf_rows: int,
) -> tuple[np.ndarray, ...]:
    """Return each node's first minimum-variance split: gain, feature, right bins, child stats."""
    bin_order = np.tile(np.arange(histogram.shape[3]), (*feature_subsets.shape, 1))
    is_nominal = np.isin(feature_subsets, nominal)
    nominal_stats = histogram[:, is_nominal]
    means = np.where(
        nominal_stats[0] > 0, nominal_stats[1] / nominal_stats[0].clip(1), np.inf
    )
    bin_order[is_nominal] = means.argsort(axis=1, kind="stable")
    histogram[:, is_nominal] = np.take_along_axis(
        nominal_stats, bin_order[is_nominal][None], axis=2
    )

    cumulative = histogram.cumsum(axis=3).reshape(3, len(feature_subsets), -1)
    parent = cumulative[:, :, -1]
    cells = np.flatnonzero(histogram[0] > 0)
    cell_nodes = cells // cumulative.shape[2]
    left = cumulative.reshape(3, -1).take(cells, axis=1)
    right = parent.take(cell_nodes, axis=1) - left
    counts = parent[0].take(cell_nodes)
    gain = compute_variance(parent).take(cell_nodes) - left[
        0
    ] / counts * compute_variance(left)
    gain -= right[0] / counts * compute_variance(right)
    gains = np.zeros(cumulative.shape[1:])
    gains.put(cells, np.where(np.minimum(left[0], right[0]) >= min_leaf_rows, gain, 0))

    nodes = np.arange(len(feature_subsets))
    best = gains.argmax(axis=1)
    feature_slot, split_index = np.divmod(best, histogram.shape[3])
    right_bins = np.packbits(
        bin_order[nodes, feature_slot].argsort(axis=1) > split_index[:, None], axis=1
    )
    left = cumulative[:, nodes, best]
    return (
        gains[nodes, best],
        feature_subsets[nodes, feature_slot],
        right_bins,
        left.T,
        (parent - left).T,
    )
