import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from spindlecast.llm import queries, simhash
from spindlecast.llm.components import with_component_ids
from spindlecast.operators import skew
from spindlecast.sources.tables import load
from tests.llm.samples import (
    documents,
    make_edge_case_texts,
    generate_text,
    label_connected_components,
    with_conflicting_columns,
    tokenize,
)


def reference_fingerprint(text):
    words = tokenize(text)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, radius=4):
    pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return label_connected_components(fingerprints, pairs)


def flip_random_bits(rng, value, n_bits):
    return value ^ sum(2**bit for bit in rng.sample(range(64), n_bits))


def test_edge_case_fingerprints_and_components_match_reference(spark):
    texts = make_edge_case_texts()
    rows = simhash.near_duplicates(
        with_conflicting_columns(documents(spark, texts))
    ).collect()
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in enumerate(texts)
    }
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == fingerprints
    assert {row.doc_id: row.component_id for row in rows} == reference_components(
        fingerprints
    )
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2] == 0
        and fingerprints[5] == fingerprints[6]
    )


def test_query_matches_brute_force_comparison(spark, fleet):
    docs = load(spark, fleet, "documents").collect()
    fingerprints = {row.doc_id: reference_fingerprint(row.text) for row in docs}
    components = reference_components(fingerprints)
    expected = {
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    }
    assert (
        set(map(tuple, queries.simhash_duplicates(spark, fleet).collect())) == expected
    )
    assert len(set(components.values())) < len(set(fingerprints.values()))


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 9])
def test_bit_sliced_comparison_matches_hamming_distance(radius):
    rng = random.Random(radius)
    values = [
        flip_random_bits(rng, 2**64 - 12345, rng.randrange(7)) for _ in range(300)
    ]
    start = np.array([rng.randrange(300) for _ in values])
    end = np.array([rng.randrange(301) for _ in values])
    batches = simhash.find_similar_pairs(
        np.array(values, np.uint64), start, end, radius
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (i, j)
        for i, value in enumerate(values)
        for j in range(start[i], end[i])
        if (value ^ values[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("nodes", [1, 10**8, 10**11, 10**13])
def test_at_least_one_key_matches_after_four_bit_flips(nodes):
    masks = simhash.select_key_masks(nodes, 4, 1000)
    rng = random.Random(nodes)
    for flipped_bits in (flip_random_bits(rng, 0, 4) for _ in range(3000)):
        assert any(not mask & flipped_bits for mask in masks)


def test_components_match_reference_with_skewed_buckets_and_chains(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(1)
    values = [flip_random_bits(rng, 2**63 + 77, rng.randrange(6)) for _ in range(400)]
    for _ in range(100):
        values.append(flip_random_bits(rng, values[-1], 4))
    values += [rng.getrandbits(64) for _ in range(100)] + [5] * 300
    rng.shuffle(values)
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = spark.createDataFrame(
        list(enumerate(signed_values)), "doc_id long, fingerprint long"
    )
    rows = simhash.link_fingerprints(fingerprints_df, tile_rows=32).collect()
    assert {r.doc_id: r.component_id for r in rows} == reference_components(
        dict(enumerate(values))
    )


def test_long_chains_are_connected_across_partitions(spark):
    nodes_df = spark.range(30_000).selectExpr("id AS node", "30000 - id AS first_id")
    edges_df = (
        spark.range(1, 30_000)
        .filter("id != 10000")
        .selectExpr("id - 1 AS hub", "id AS node")
    )
    sizes_df = with_component_ids(nodes_df, edges_df).groupBy("component_id").count()
    assert dict(sizes_df.collect()) == {20_001: 10_000, 1: 20_000}


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_deduplication_keeps_one_row_per_component_and_preserves_schema(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    long_text = generate_text(1, 3000)
    short_text = generate_text(2, 50)
    texts = [
        long_text + " end",
        long_text,
        long_text,
        short_text,
        short_text,
        None,
        "",
        generate_text(3, 50),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids=[4, 7, 9, 2, 2, 6, 5, None])
    )
    docs_df = docs_df.selectExpr("*", "map('id', doc_id) AS meta")
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted((row.doc_id for row in deduped_df.collect()), key=str) == [
        2,
        4,
        5,
        None,
    ]


def test_empty_input_produces_no_components(spark):
    components_df = simhash.near_duplicates(documents(spark, []))
    assert (
        components_df.columns == ["doc_id", "fingerprint", "component_id"]
        and not components_df.collect()
    )
