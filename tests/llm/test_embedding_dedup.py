import math

import numpy as np
import pytest

from spindlecast.llm import e8, queries
from spindlecast.llm.embedding_dedup import find_near_duplicates
from spindlecast.llm.tiles import partition_into_tiles
from spindlecast.sources.tables import load
from tests.llm.samples import label_connected_components, with_conflicting_columns


def make_embeddings_df(spark, vectors, ids=None):
    rows = list(zip(ids or range(len(vectors)), vectors))
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=unit_vectors.shape)
    noise = normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * noise


def brute_force_dedup(vectors):
    adjacency = (normalize(vectors) @ normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = label_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), components[i], components[i] == i)
        for i in components
    ]


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = e8.find_nearest_points(points)
    assert (
        len(e8.NEIGHBOR_OFFSETS) == 240
        and ((e8.NEIGHBOR_OFFSETS**2).sum(axis=1) == 2).all()
    )
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        nearest % 1 == nearest[:, :1] % 1
    ).all()
    assert ((points - nearest) @ e8.NEIGHBOR_OFFSETS.T <= 1 + 1e-9).all()


@pytest.mark.parametrize("cells", [10, 2000, 10**6])
def test_pairs_at_threshold_collide_across_cell_counts(cells):
    rng = np.random.default_rng(1)
    lattice = e8.LatticeHash.tuned(cells, 0.9, 0.99)
    left = normalize(rng.normal(size=(1000, 64)))
    right = make_vectors_at_cosine(rng, left, 0.9)
    collided = np.zeros(1000, bool)
    for table_index in range(lattice.tables):
        left_cells = lattice.cells(left, table_index)
        right_cells = lattice.cells(right, table_index)
        collided |= (
            (left_cells == right_cells[:, :1]) | (right_cells == left_cells[:, :1])
        ).any(axis=1)
    assert collided.mean() >= 0.975


def test_high_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(2)
    base = normalize(rng.normal(size=(1000, 64)))
    above = make_vectors_at_cosine(rng, base[:500], 0.900001)
    below = make_vectors_at_cosine(rng, base[500:], 0.899999)
    vectors = np.vstack([base, above, below])
    rows = sorted(
        find_near_duplicates(
            make_embeddings_df(spark, vectors.tolist()), cell_rows=20
        ).collect()
    )
    exact_counts = [n_links for _, n_links, _, _ in brute_force_dedup(vectors)]
    assert all(row.n_links <= n_links for row, n_links in zip(rows, exact_counts))
    assert sum(row.n_links for row in rows) >= 0.97 * sum(exact_counts) > 0


def test_dense_cluster_of_exact_and_near_duplicates_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    center = normalize(rng.normal(size=(1, 32))).repeat(300, axis=0)
    loose = make_vectors_at_cosine(rng, center, 0.985)
    tight = make_vectors_at_cosine(rng, center, 0.999)
    duplicates = [loose[:1].repeat(200, axis=0), tight[:5], 7 * loose[:20]]
    vectors = np.vstack([loose, tight, *duplicates, rng.normal(size=(300, 32))])
    rng.shuffle(vectors)
    rows = find_near_duplicates(
        make_embeddings_df(spark, vectors.tolist()), tile_rows=64
    ).collect()
    assert sorted(map(tuple, rows)) == brute_force_dedup(vectors)


def test_clique_members_are_tiled_only_against_non_members(spark):
    entries_df = spark.range(1010).selectExpr(
        "id node", "7L bucket", "if(id < 1000, 3L, NULL) clique"
    )
    rows = partition_into_tiles(entries_df, tile_rows=20).collect()
    assert len(rows) == 1000 + 10 * (50 + 1)
    non_member_tiles = {row.tile for row in rows if row.node == 1005}
    assert {row.node for row in rows if row.tile in non_member_tiles} == set(
        range(1010)
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    valid = [
        [1.0, 2.0],
        [1e300, 2e300],
        [1e-300, 2e-300],
        [1.0, 2.0, 0.0],
        [-1.0, -2.0],
    ]
    rows = find_near_duplicates(
        with_conflicting_columns(make_embeddings_df(spark, invalid + invalid + valid))
    ).collect()
    matched = [(12, 2, 12, True), (13, 2, 12, False), (14, 2, 12, False)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 15, 16)]
    assert sorted(map(tuple, rows)) == sorted(matched + singletons)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = find_near_duplicates(
        make_embeddings_df(spark, [[1.0]] * 3, [4, 4, None])
    ).collect()
    assert sorted(map(tuple, rows), key=str) == [(4, 2, 4, True)] * 2 + [
        (None, 2, 4, False)
    ]
    assert find_near_duplicates(make_embeddings_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, fleet):
    rows = sorted(load(spark, fleet, "embeddings").collect())
    expected = brute_force_dedup(np.array([row.embedding for row in rows]))
    assert (
        sorted(map(tuple, queries.embedding_duplicates(spark, fleet).collect()))
        == expected
    )
