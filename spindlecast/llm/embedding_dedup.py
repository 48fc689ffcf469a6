"""Find near-duplicate embeddings with lattice LSH, verified by double-precision cosine similarity.

Identical vectors are deduplicated into one node. In every hash table, each node is assigned to its
home cell and its probed cells, and is compared with all nodes assigned to its home cell. A pair may
collide in many cells, but is counted only in the first. Tasks can determine that locally, so they
return counts and spanning star graphs, and pairs are never shuffled. Skewed cells are split into
tiles for comparison.

A very large group of near duplicates would still have quadratic cost. However, vectors within half
the threshold angle of a pivot all match each other, so such a *clique* only needs to be counted.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast.llm.components import union_sets, with_component_ids
from spindlecast.llm.e8 import LatticeHash
from spindlecast.llm.staging import materialize_parquet
from spindlecast.llm.tiles import partition_into_tiles, rebatch_by_tile
from spindlecast.llm.workers import Batches, map_batches
from spindlecast.operators.skew import look_up
from spindlecast.sources.workspace import scratch_folder

CELL_ROWS = 500
TILE_ROWS = 4096
MAX_PIVOTS = 256

_PAIR_BATCH_SIZE = 2**20
_HASH_BATCH_SIZE = 2048


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    cell_rows: int = CELL_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the match count ``n_links``, ``component_id`` and ``kept`` flag for each ``vec_id``.

    Two ``embedding`` values match only if their cosine similarity is at least ``threshold``. A pair
    exactly at the threshold is found with probability ``recall`` at any input size, and more
    similar pairs almost always. ``component_id`` is the minimum id in the connected component of
    matches, and that vector is kept.

    Vectors that are null, empty or zero, or contain a null or non-finite value, never match, nor
    do vectors of different dimensions. Duplicate rows match each other, and the threshold is
    inclusive. A null id is never kept. Other columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "the threshold must be above 0 up to 1, and the recall between 0 and 1"
        )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    # Two hashes give 128 bits, enough to avoid collisions between distinct vectors.
    digests = {
        name: F.when(is_valid, F.xxhash64(F.lit(name), "embedding"))
        for name in ("a", "b")
    }
    hashed_df = embeddings.select(
        F.col("vec_id").cast("long"), "embedding"
    ).withColumns(digests)

    with scratch_folder(embeddings.sparkSession, "lattice") as staging_dir:
        distinct_df = (
            hashed_df.filter(is_valid)
            .groupBy("a", "b", "embedding")
            .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        )
        nodes = materialize_parquet(
            distinct_df.withColumn("node", F.monotonically_increasing_id()), staging_dir
        )
        lattice = LatticeHash.tuned(nodes.count() / cell_rows, threshold, recall)
        matches = _link_similar_nodes(nodes, lattice, threshold, tile_rows, staging_dir)
        match_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
        node_results = with_component_ids(
            nodes.drop("embedding"), matches.select("hub", "node")
        )
        node_results = node_results.join(match_counts, "node", "left").selectExpr(
            "a", "b", "copies - 1 + zeroifnull(partners) AS n_links", "component_id"
        )
        result_df = look_up(hashed_df.drop("embedding"), node_results, "a", "b")

    component_id = F.coalesce("component_id", "vec_id")
    return result_df.select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _link_similar_nodes(
    nodes: DataFrame,
    lattice: LatticeHash,
    threshold: float,
    tile_rows: int,
    staging_dir: str,
) -> DataFrame:
    """Return each matched ``node``, its ``hub`` and its ``partners`` count, per tile or clique."""
    vectors = nodes.select("node", "copies", "embedding")
    if pivots := _select_pivots(vectors, lattice, tile_rows):
        vectors = materialize_parquet(
            _with_cliques(vectors, pivots, threshold), staging_dir
        )
    else:
        vectors = vectors.withColumn("clique", F.lit(None).cast("long"))

    def find_matches(table: int) -> DataFrame:
        hashed_df = _with_cells(vectors, lattice, table)
        entries = hashed_df.select("*", F.posexplode("cells").alias("place", "bucket"))
        entries = entries.withColumn("at_home", F.col("place") == 0).drop(
            "cells", "place"
        )
        link_batches = partial(_link_tiles, lattice, threshold)
        table_matches = map_batches(
            partition_into_tiles(entries, tile_rows),
            link_batches,
            "node long, hub long, partners long",
        )
        return materialize_parquet(table_matches, staging_dir)

    # The number of hash tables grows with the input. Process them one at a time, so that only one
    # table's cells and replicated vectors are on disk at once.
    matches = reduce(DataFrame.union, map(find_matches, range(lattice.tables)))
    if not pivots:
        return matches
    members = vectors.select("node", "copies", "clique").dropna()
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("hub"), F.sum("copies").alias("size")
    )
    clique_matches = look_up(members, cliques, "clique").selectExpr(
        "node", "hub", "size - copies"
    )
    return matches.union(clique_matches)


def _select_pivots(
    vectors: DataFrame, lattice: LatticeHash, tile_rows: int
) -> list[list[float]]:
    """Sample one pivot vector from each of the first hash table's most skewed home cells.

    Pivots are only a performance optimisation.
    """
    by_home_cell = _with_cells(vectors, replace(lattice, probes=0), table=0).groupBy(
        F.col("cells")[0]
    )
    skewed_cells = (
        by_home_cell.agg(
            F.count("*").alias("rows"),
            F.min_by("node", F.hash("embedding")).alias("node"),
        )
        .filter(F.col("rows") > tile_rows)
        .orderBy(F.desc("rows"))
        .head(MAX_PIVOTS)
    )
    pivot_ids = [row.node for row in skewed_cells]
    embedding_by_node = dict(
        vectors.filter(F.col("node").isin(pivot_ids))
        .select("node", "embedding")
        .collect()
    )
    return [embedding_by_node[node] for node in pivot_ids]


def _with_cells(vectors: DataFrame, lattice: LatticeHash, table: int) -> DataFrame:
    """Add each vector's ``cells`` in one hash table: its home cell, then its probed cells."""

    def assign_cells(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_dimension(batches):
            cells = lattice.cells(_normalize_vectors(batch["embedding"]), table)
            offsets = np.arange(len(batch) + 1) * cells.shape[1]
            yield batch.append_column(
                "cells", pa.ListArray.from_arrays(offsets, cells.ravel())
            )

    return map_batches(
        vectors, assign_cells, f"{vectors.schema.toDDL()}, cells array<long>"
    )


def _with_cliques(
    vectors: DataFrame, pivots: Sequence[list], threshold: float
) -> DataFrame:
    """Add ``clique``, the index of the first pivot within half the threshold angle, or null."""
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    def assign_cliques(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_dimension(batches):
            unit_vectors, clique = _normalize_vectors(batch["embedding"]), pa.nulls(
                len(batch), pa.int64()
            )
            if pivot_indices := [
                i
                for i, pivot in enumerate(pivots)
                if len(pivot) == unit_vectors.shape[1]
            ]:
                is_near = (
                    unit_vectors
                    @ _normalize_vectors(pa.array([pivots[i] for i in pivot_indices])).T
                    >= half_angle_cosine
                )
                clique = pa.array(
                    np.take(pivot_indices, is_near.argmax(axis=1)),
                    mask=~is_near.any(axis=1),
                )
            yield batch.append_column("clique", clique)

    return map_batches(
        vectors, assign_cliques, f"{vectors.schema.toDDL()}, clique long"
    )


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    """L2-normalise vectors of equal dimension, rescaling first to avoid overflow when squaring."""
    values = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _split_by_dimension(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = pc.list_value_length(batch["embedding"]).to_numpy()
        for dimension in np.unique(dimensions):
            group = batch.filter(dimensions == dimension)
            for start in range(0, len(group), _HASH_BATCH_SIZE):
                yield group.slice(start, _HASH_BATCH_SIZE)


def _link_tiles(
    lattice: LatticeHash, threshold: float, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in rebatch_by_tile(batches):
        for start, end in pairwise(offsets):
            tile = batch.slice(start, end - start)
            if len(tile) > 1 and tile["at_home"].true_count:
                yield _link_tile(tile, lattice, threshold)


def _link_tile(
    tile: pa.RecordBatch, lattice: LatticeHash, threshold: float
) -> pa.RecordBatch:
    unit_vectors = _normalize_vectors(tile["embedding"])
    copies = tile["copies"].to_numpy()
    roots = np.arange(len(tile))
    match_counts = np.zeros(len(tile), np.int64)
    for left, right in _find_similar_pairs(tile, unit_vectors, threshold):
        is_first_collision = (
            _find_first_collisions(lattice, unit_vectors, left, right)
            == tile["bucket"][0].as_py()
        )
        left = left[is_first_collision]
        right = right[is_first_collision]
        np.add.at(match_counts, left, copies[right])
        np.add.at(match_counts, right, copies[left])
        union_sets(roots, left, right)
    nodes = tile["node"].to_numpy()
    matched = np.flatnonzero(match_counts)
    return pa.record_batch(
        {
            "node": nodes[matched],
            "hub": nodes[roots[matched]],
            "partners": match_counts[matched],
        }
    )


def _find_similar_pairs(
    tile: pa.RecordBatch, unit_vectors: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each similar pair once, in bounded batches.

    At least one vector of a pair must be in its home cell. Pairs within a clique are skipped.
    """
    side = tile["side"].to_numpy()
    is_home = tile["at_home"].to_numpy(zero_copy_only=False)
    clique = tile["clique"].fill_null(-1).to_numpy()
    for current_side in np.unique(side):
        home_indices = np.flatnonzero(is_home & (side == current_side))
        candidates = np.flatnonzero(side == -current_side)
        candidate_matrix = unit_vectors[candidates].T
        batch_size = _PAIR_BATCH_SIZE // max(len(candidates), 1) + 1
        for start in range(0, len(home_indices), batch_size):
            batch_indices = home_indices[start : start + batch_size]
            row, column = np.divmod(
                np.flatnonzero(
                    unit_vectors[batch_indices] @ candidate_matrix >= threshold
                ),
                len(candidates),
            )
            left = batch_indices[row]
            right = candidates[column]
            no_shared_clique = (clique[left] < 0) | (clique[left] != clique[right])
            should_emit = no_shared_clique & (~is_home[right] | (left < right))
            yield left[should_emit], right[should_emit]


def _find_first_collisions(
    lattice: LatticeHash, unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's lowest colliding cell id in the first hash table where it collides.

    Each table is computed only for pairs that have not collided yet; similar pairs collide early.
    """
    first_cells = np.zeros(len(left), np.int64)
    pending = np.arange(len(left))
    cells = np.zeros((1 + lattice.probes, len(unit_vectors)), np.int64)
    for table in range(lattice.tables):
        if not len(pending):
            break
        needs_hash = np.zeros(len(unit_vectors), bool)
        needs_hash[left] = needs_hash[right] = True
        cells[:, needs_hash] = lattice.cells(unit_vectors[needs_hash], table).T
        left_cells = cells[:, left]
        right_cells = cells[:, right]
        in_left_home = (right_cells == left_cells[0]).any(axis=0)
        in_right_home = (left_cells == right_cells[0]).any(axis=0)
        use_left = in_left_home & ~(in_right_home & (right_cells[0] < left_cells[0]))
        first_cells[pending] = np.where(use_left, left_cells[0], right_cells[0])
        no_collision = ~(in_left_home | in_right_home)
        pending = pending[no_collision]
        left = left[no_collision]
        right = right[no_collision]
    return first_cells
