"""Pack tokenized documents into few training sequences, splitting only those that exceed capacity.

Spark aggregates the pieces into a length histogram, from which ``cutting_plan`` computes pattern
counts. Each piece is then ranked among pieces of the same length, and its sequence and offset are
derived from that rank. The packing is therefore global, although no task sees all pieces.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlecast.llm import cutting_plan, spans
from spindlecast.llm.staging import materialize_parquet
from spindlecast.llm.tokenizing import (
    SegmentCache,
    read_tokenizer,
    make_segment_encoder,
)
from spindlecast.llm.workers import Batches, map_batches, select_texts
from spindlecast.operators.skew import look_up
from spindlecast.sources.tables import nested_literal, literal_table

SEQUENCE_CAPACITY = 1024


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Only a document's first piece may be shorter. Each output row has ``doc_id``, a zero-based
    ``piece`` index, its ``start`` in the document's token ids, its ``length``, and ``ids`` encoded
    as little-endian unsigned 32-bit integers.

    A null or empty text yields one piece containing ``end_id``, and long texts are never truncated.
    Every input row yields its own pieces, including duplicates and rows with a null id. Empty input
    returns no rows. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    # The broadcast size is bounded by the size of the vocabulary file.
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def tokenize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        cache = SegmentCache(make_segment_encoder(broadcast_tokenizer.value))
        for batch in batches:
            encoded, segment_offsets = cache.look_up(batch["text"])
            token_offsets = encoded.offsets.to_numpy().astype(np.int64)[segment_offsets]
            ids = np.insert(encoded.flatten().to_numpy(), token_offsets[1:], end_id)
            doc_lengths = np.diff(token_offsets) + 1
            doc_idx, piece_idx = spans.expand_segments(
                (doc_lengths - 1) // capacity + 1
            )
            end = (doc_lengths[doc_idx] - 1) % capacity + 1 + piece_idx * capacity
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": spans.split_to_binary(
                        ids.astype("<u4"), spans.sizes_to_offsets(length)
                    ),
                }
            )

    texts = select_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to any DataFrame with a ``length`` from 1 to ``capacity``.

    Existing columns with those names are replaced, and any other length raises ``ValueError``.
    Sequences are numbered from 0 and filled contiguously from offset 0. Duplicate rows are placed
    separately, pieces of equal length are placed in hash order, and empty input returns no rows.
    """
    pieces = materialize_parquet(pieces.drop("sequence_id", "offset"))
    histogram = _compute_length_histogram(pieces, capacity)
    # Salt the n pieces of each length into about sqrt(n) buckets to keep window partitions small.
    num_buckets = nested_literal(
        [math.isqrt(count) + 1 for count in histogram.tolist()], "array<long>"
    )
    rows = pieces.select(F.col("length").cast("int"), F.struct("*").alias("row"))
    # Spark can only hash maps as text. Equal hashes imply equal rows, so tie order is irrelevant.
    has_maps = "map<" in pieces.schema.simpleString()
    rows = rows.withColumn("draw", F.xxhash64(F.to_json("row") if has_maps else "row"))
    rows = rows.withColumn("lot", F.pmod("draw", num_buckets[F.col("length")]))

    bucket_sizes = rows.groupBy("length", "lot").count()
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - F.col("count")
    join_key = (F.col("lot") * (capacity + 1) + F.col("length")).alias("key")
    ranked = look_up(
        rows.select("*", join_key),
        bucket_sizes.select(join_key, rank_offset.alias("earlier")),
        "key",
    )
    rank_in_bucket = F.row_number().over(Window.partitionBy("key").orderBy("draw")) - 1
    ranked = ranked.withColumn("rank", F.col("earlier") + rank_in_bucket)

    # The capacity bounds the number of patterns, and therefore the broadcast size.
    slots = literal_table(
        pieces.sparkSession,
        _assign_slots(cutting_plan.solve_cutting_stock(histogram), capacity),
        "length int, first_rank long, end_rank long, times long, first_sequence long, at long",
    )
    return (
        ranked.join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV times AS sequence_id",
            "at + (rank - first_rank) % times * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length_bin = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_bin).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _assign_slots(
    patterns: dict[cutting_plan.Pattern, int], capacity: int
) -> list[dict]:
    """Assign each (pattern, length) pair the next contiguous range of ranks for that length."""
    slots = []
    next_rank = [0] * (capacity + 1)
    first_sequence = 0
    for pattern, count in patterns.items():
        offset = 0
        for length, multiplicity in pattern:
            slots.append(
                {
                    "length": length,
                    "first_rank": next_rank[length],
                    "end_rank": next_rank[length] + count * multiplicity,
                    "times": multiplicity,
                    "first_sequence": first_sequence,
                    "at": offset,
                }
            )
            next_rank[length] += count * multiplicity
            offset += length * multiplicity
        first_sequence += count
    return slots
