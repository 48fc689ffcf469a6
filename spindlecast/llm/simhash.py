"""Near-duplicate detection with SimHash, using bit slicing to compare 64 fingerprints at a time.

1. Each text is hashed to a 64-bit fingerprint, and equal fingerprints are deduplicated to one node.
2. The bits are split into bands. Two fingerprints within the Hamming radius differ in at most that
   many bands, so bucketing by every combination of the remaining number of bands finds every edge.
3. Within a bucket, 64 fingerprints are stored as 64 bit planes. One XOR compares a bit across all
   of them, carry-save counters track the distances, and a block is pruned once all exceed the radius.
4. Tasks emit spanning star graphs instead of all pairs, which are merged into connected components.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spindlecast.llm import spans
from spindlecast.llm.components import EDGE_SCHEMA, union_sets, with_component_ids
from spindlecast.llm.staging import materialize_parquet
from spindlecast.llm.tiles import partition_into_tiles, rebatch_by_tile
from spindlecast.llm.workers import Batches, map_batches, iter_text_slices, select_texts
from spindlecast.operators.skew import LookupTable, look_up
from spindlecast.sources.workspace import scratch_folder

HASH_SEED = 42
TILE_ROWS = 4096

_BITS = 64
_ALL_LANES_MASK = np.uint64(2**_BITS - 1)
_BLOCK_BATCH_SIZE = 2**14

# Visit bit planes in strided order, since the key bits are identical within a bucket.
_BIT_GROUPS = np.arange(_BITS).reshape(8, 8).T.tolist()


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, the strict bitwise majority of the shingle hashes.

    Words are runs of non-whitespace bytes with A-Z lowercased. Each shingle's words are joined by
    a single space and hashed with XXH64, including repeated shingles. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint zero.
    """

    def fingerprint_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            fingerprints = _compute_majority_bits(
                *_hash_shingles(batch["text"], shingle_words)
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": fingerprints}
            )

    return map_batches(
        select_texts(docs), fingerprint_batches, "doc_id long, fingerprint long"
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int = 4, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each row's connected component.

    Edges connect fingerprints within Hamming distance ``radius``, and the result is exact. Rows
    with a null id are linked normally but never supply the component id, so ``component_id`` is
    null only when every id in the component is null.
    """
    if not 0 <= radius < _BITS:
        raise ValueError(f"the radius must be from 0 to {_BITS - 1} bits")
    fingerprints = materialize_parquet(
        fingerprints.select("doc_id", F.col("fingerprint").alias("node"))
    )
    with scratch_folder(fingerprints.sparkSession, "simhash") as folder:
        grouped = fingerprints.dropna(subset="node").groupBy("node")
        nodes = materialize_parquet(
            grouped.agg(F.min("doc_id").alias("first_id")), folder
        )
        masks = select_key_masks(nodes.count(), radius, tile_rows // 4)
        bucketed = nodes.select("node", F.explode(F.lit(masks)).alias("mask")).select(
            "node",
            F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask"))).alias("bucket"),
        )
        edges = map_batches(
            partition_into_tiles(bucketed, tile_rows),
            partial(_link_tiles, radius),
            EDGE_SCHEMA,
        )
        components = with_component_ids(nodes, edges).drop("first_id")
        return look_up(fingerprints, components, "node").withColumnRenamed(
            "node", "fingerprint"
        )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``.

    Null and empty texts have fingerprint zero and share a component. Long texts are not truncated,
    and a bit set in exactly half of the shingle hashes is 0. Duplicate rows are preserved, other
    columns are ignored, and empty input returns no rows.
    """
    return link_fingerprints(compute_fingerprints(docs, shingle_words), radius)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Rows that share an id are kept or dropped together, and exact copies of a kept row are
    deduplicated. Rows with a null id cannot be distinguished by id and are always kept.
    """
    is_canonical = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    duplicate_lookup = LookupTable(
        near_duplicates(docs, shingle_words, radius)
        .groupBy("doc_id")
        .agg(F.max(is_canonical).alias("kept"), F.count("*").alias("rows"))
        .filter("NOT kept OR rows > 1"),
        "doc_id",
    )
    flagged = duplicate_lookup.onto(
        docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("doc"))
    )
    unique_docs = flagged.filter(F.col("kept").isNull()).select("doc.*")
    if duplicate_lookup.answers.filter("kept").isEmpty():
        return unique_docs
    # Serialize to JSON so that rows with map columns can be compared.
    shared_id_docs = flagged.filter("kept").withColumn("content", F.to_json("doc"))
    return unique_docs.union(shared_id_docs.dropDuplicates(["content"]).select("doc.*"))


def select_key_masks(num_nodes: int, radius: int, bucket_rows: int) -> list[int]:
    """Choose bit masks such that any two fingerprints within the radius match under at least one.

    Keys are lengthened, at the cost of more masks, until a bucket holds about ``bucket_rows``
    unrelated fingerprints or the key covers half of the bits.
    """
    key_bands = 1
    while (
        key_bands < radius
        and num_nodes / 2 ** (_BITS * key_bands / (key_bands + radius)) > bucket_rows
    ):
        key_bands += 1
    bounds = [_BITS * i // (key_bands + radius) for i in range(key_bands + radius + 1)]
    band_masks = [2**high - 2**low for low, high in pairwise(bounds)]
    masks = [sum(selected) for selected in combinations(band_masks, key_bands)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all texts and the per-text offsets into them."""
    data, offsets = spans.flatten_bytes(texts)
    non_whitespace = ~spans.is_whitespace(data)
    starts, ends = spans.find_runs(non_whitespace, offsets)
    text_offsets = np.searchsorted(starts, offsets)
    # Normalize to one space after each word so that every shingle is a contiguous span.
    word_offsets = spans.sizes_to_offsets(ends - starts + 1)
    is_word_byte = np.ones(word_offsets[-1], bool)
    is_word_byte[word_offsets[1:] - 1] = False
    normalized = np.full(word_offsets[-1], ord(" "), np.uint8)
    normalized[is_word_byte] = spans.lower_ascii(data)[non_whitespace]

    word_counts = np.diff(text_offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    text_idx, shingle_idx = spans.expand_segments(shingle_counts)
    start_word = text_offsets[text_idx] + shingle_idx
    end_word = np.minimum(start_word + shingle_words, text_offsets[text_idx + 1])
    content = normalized.tobytes()
    bounds = zip(
        memoryview(word_offsets[start_word]), memoryview(word_offsets[end_word] - 1)
    )
    hashes = (xxh64_intdigest(content[start:end], HASH_SEED) for start, end in bounds)
    return np.fromiter(hashes, "<u8", len(start_word)), spans.sizes_to_offsets(
        shingle_counts
    )


def _compute_majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    fingerprints = np.zeros(len(offsets) - 1, np.uint64)
    thresholds = (np.diff(offsets) // 2).astype(np.uint32)[:, None]
    # Count bits i and i + 32 together, in the low and high halves of one 64-bit sum.
    for bit in np.arange(32, dtype=np.uint64):
        bit_counts = spans.sum_segments((hashes >> bit) & np.uint64(2**32 + 1), offsets)
        is_majority = bit_counts.view(np.uint32).reshape(-1, 2) > thresholds
        fingerprints |= is_majority.astype(np.uint32).view(np.uint64).ravel() << bit
    return fingerprints.view(np.int64)


def _link_tiles(radius: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Link the fingerprints in each tile and yield one star graph per connected component."""
    for batch, offsets in rebatch_by_tile(batches):
        nodes = batch["node"].to_numpy()
        side = batch["side"].to_numpy()
        positions = np.arange(len(batch))
        tile_idx, _ = spans.expand_segments(np.diff(offsets))
        end = offsets[tile_idx + 1]
        right_start = end - spans.sum_segments(side > 0, offsets)[tile_idx]
        start = np.select([side == 0, side < 0], [positions + 1, right_start], end)
        roots = positions.copy()
        for left, right in find_similar_pairs(
            nodes.view(np.uint64), start, end, radius
        ):
            union_sets(roots, left, right)
        is_leaf = roots != positions
        yield pa.record_batch({"hub": nodes[roots[is_leaf]], "node": nodes[is_leaf]})


def find_similar_pairs(
    fingerprints: np.ndarray, start: np.ndarray, end: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs ``i``, ``start[i] <= j < end[i]`` within the radius."""
    planes = _to_bit_planes(fingerprints)
    block_counts = np.where(start < end, (end - 1) // _BITS - start // _BITS + 1, 0)
    for low, high in pairwise(
        spans.compute_batch_bounds(block_counts, _BLOCK_BATCH_SIZE)
    ):
        query_idx, block_offset = spans.expand_segments(block_counts[low:high])
        query_idx += low
        block_idx = start[query_idx] // _BITS + block_offset
        skip_low = np.maximum(start[query_idx] - block_idx * _BITS, 0).astype(np.uint64)
        skip_high = np.maximum((block_idx + 1) * _BITS - end[query_idx], 0).astype(
            np.uint64
        )
        lanes = (_ALL_LANES_MASK << skip_low) & (_ALL_LANES_MASK >> skip_high)
        matches, lanes = _filter_within_radius(
            planes, fingerprints[query_idx], block_idx, lanes, radius
        )
        match_idx, lane_idx = np.nonzero(_unpack_bits(lanes))
        yield query_idx[matches][match_idx], block_idx[matches][
            match_idx
        ] * _BITS + lane_idx


def _filter_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    block_idx: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with one block. Return the matching query indices and their lane masks."""
    # Bias the counters so that a lane overflows when its Hamming distance exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    bias = 2**counter_bits - 1 - radius
    counters = np.zeros((counter_bits, len(queries)), np.uint64)
    counters[[digit for digit in range(counter_bits) if bias >> digit & 1]] = (
        _ALL_LANES_MASK
    )
    candidates = np.arange(len(queries))
    for bit_group in _BIT_GROUPS:
        mismatches = [
            planes[bit][block_idx] ^ -(queries >> bit & 1) for bit in bit_group
        ]
        for first, second in zip(mismatches[::2], mismatches[1::2]):
            partial_sum = first ^ second
            carry = (first & second) | (partial_sum & counters[0])
            counters[0] ^= partial_sum
            for digit in counters[1:]:
                digit ^= carry
                carry &= ~digit
            lanes = lanes & ~carry
        active = np.flatnonzero(lanes)
        candidates, queries, block_idx = (
            candidates[active],
            queries[active],
            block_idx[active],
        )
        lanes = lanes[active]
        counters = counters.take(active, axis=1)
    return candidates, lanes


def _to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose blocks of 64: bit ``j`` of ``planes[b][k]`` is bit ``b`` of value ``64k + j``."""
    bits = _unpack_bits(np.pad(values, (0, -len(values) % _BITS)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, _BITS)
