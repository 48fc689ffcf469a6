"""Corpus-wide n-gram counts for every token, without shuffling a row per token.

Texts are stored as *blocks* of about a million hashed tokens. For each order, a block's distinct
n-grams and their training counts are partitioned by hash range into *shards*, with one request row
per shard. Each shard sums the counts and returns the totals to each block in request order.

Pre-aggregating by block limits skew: a shard receives an n-gram at most once per block, however
frequent it is. The number of shards scales with the corpus, and no counts are pruned or broadcast.
N-grams are identified by 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.llm import spans
from spindlecast.llm.staging import materialize_parquet
from spindlecast.llm.workers import Batches, map_batches, iter_text_slices, select_texts

SHARD_TOKENS = 2**20

_BEGIN, _END = np.uint64(1), np.uint64(2)
_GROUPS_PER_TASK = 4
_BLOCK_SCHEMA = (
    "doc_ids array<long>, training array<boolean>, sizes array<long>, words binary, codes binary, "
    "tokens long, training_tokens long, training_docs long"
)
_REQUEST_SCHEMA = "block long, shard long, grams binary, small binary, large binary"
_RESPONSE_SCHEMA = (
    "block long, shard long, small binary, large binary, shard_grams long"
)


@dataclass(frozen=True)
class CorpusTotals:
    """Document, token and distinct token counts for the training set."""

    docs: int
    tokens: int
    distinct_tokens: int


@dataclass(frozen=True)
class Block:
    """Complete documents as one array of token hashes. Each document ends with the end token."""

    doc_ids: pa.Array
    training: np.ndarray
    offsets: np.ndarray
    tokens: np.ndarray

    @classmethod
    def read(cls, rows: pa.Table | pa.RecordBatch, index: int) -> "Block":
        offsets = spans.sizes_to_offsets(rows["sizes"][index].values.to_numpy())
        byte_planes = pa.decompress(
            rows["codes"][index].as_buffer(), 4 * offsets[-1], "zstd"
        )
        codes = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(4, -1)
            .T.copy()
            .view("<i4")
            .ravel()
        )
        dictionary = np.frombuffer(rows["words"][index].as_py(), "<u8")
        is_training = rows["training"][index].values.to_numpy(zero_copy_only=False)
        return cls(
            rows["doc_ids"][index].values, is_training, offsets, dictionary[codes]
        )

    def per_token(self, doc_values: np.ndarray) -> np.ndarray:
        return np.repeat(doc_values, np.diff(self.offsets))

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token within each document, starting with ``fill_value``."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def grams(self, order: int) -> np.ndarray:
        """Hash the n-gram ending at each token, left-padding each text with begin markers."""
        hashes = self.tokens
        for _ in range(order - 1):
            hashes = spans.mix64(
                self.previous(hashes, _BEGIN) * spans.GOLDEN_GAMMA + self.tokens
            )
        return hashes


class NgramCounts:
    """Tokenized documents with the training counts of all their n-grams up to ``order``.

    Tokens are runs of non-whitespace bytes with ASCII letters lowercased, plus one end token per
    text. Intermediate tables are written under ``folder``, which must outlive this object.
    """

    def __init__(
        self,
        docs: DataFrame,
        training: Column,
        order: int,
        folder: str,
        shard_tokens: int,
    ):
        texts = select_texts(docs, F.coalesce(training, F.lit(False)).alias("training"))
        blocks = map_batches(texts, _make_blocks, _BLOCK_SCHEMA)
        self._blocks = materialize_parquet(
            blocks.withColumn("block", F.monotonically_increasing_id()), folder
        )
        sums = (
            self._blocks.groupBy()
            .sum("tokens", "training_tokens", "training_docs")
            .first()
        )
        total_tokens, training_tokens, training_docs = (value or 0 for value in sums)

        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        self._shards = max(
            total_tokens // shard_tokens + 1, _GROUPS_PER_TASK * parallelism
        )
        self._tasks = self._shards // _GROUPS_PER_TASK
        # Materialize one order at a time, highest first, so their shuffle files never coexist.
        responses_by_order = {
            n: materialize_parquet(self._answers(n), folder)
            for n in range(order, 0, -1)
        }
        shard_vocab_sizes = (
            responses_by_order[1].select("shard", "shard_grams").distinct()
        )
        distinct_tokens = shard_vocab_sizes.agg(F.sum("shard_grams")).first()[0] or 0
        self.totals = CorpusTotals(training_docs, training_tokens, distinct_tokens)
        self._order = order
        self._counts = reduce(
            DataFrame.union,
            (
                table.withColumn("order", F.lit(n))
                for n, table in responses_by_order.items()
            ),
        )

    def map_blocks(
        self, func: Callable[[Block, np.ndarray, np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Call ``func(block, counts, ranks)`` for every block.

        Both arrays have shape (orders, tokens). ``counts`` holds the training count of the n-gram
        ending at each token, and ``ranks`` holds its index among the block's distinct n-grams.
        """
        orders = range(1, self._order + 1)

        def apply_with_counts(blocks: pa.Table, responses: pa.Table) -> pa.Table:
            block = Block.read(blocks, 0)
            responses = responses.sort_by("shard")
            counts = np.empty((len(orders), len(block.tokens)), np.int64)
            ranks = np.empty(counts.shape, np.int32)
            for n in orders:
                ranks[n - 1] = np.unique(block.grams(n), return_inverse=True)[1]
                order_responses = responses.filter(responses["order"].to_numpy() == n)
                counts[n - 1] = _unpack_counts(order_responses)[ranks[n - 1]]
            return func(block, counts, ranks)

        grouped_blocks, grouped_counts = (
            table.repartition(self._tasks, "block").groupBy("block")
            for table in (self._blocks, self._counts)
        )
        return grouped_blocks.cogroup(grouped_counts).applyInArrow(
            apply_with_counts, schema
        )

    def _answers(self, order: int) -> DataFrame:
        requests = map_batches(
            self._blocks,
            partial(_build_count_requests, order, self._shards),
            _REQUEST_SCHEMA,
        )
        requests_by_shard = requests.repartition(self._tasks, "shard").groupBy("shard")
        return requests_by_shard.applyInArrow(_resolve_count_requests, _RESPONSE_SCHEMA)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes of all texts and the token count of each text."""
    data, offsets = spans.flatten_bytes(texts)
    starts, ends = spans.find_runs(~spans.is_whitespace(data), offsets)
    word_hashes = spans.hash_spans(spans.lower_ascii(data), starts, ends)
    word_offsets = np.searchsorted(starts, offsets)
    return np.insert(word_hashes, word_offsets[1:], _END), np.diff(word_offsets) + 1


def _make_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        hashed_slices = [
            _hash_tokens(text_slice["text"]) for text_slice in iter_text_slices([batch])
        ]
        tokens, doc_lengths = map(np.concatenate, zip(*hashed_slices))
        is_training = batch["training"].to_numpy(zero_copy_only=False)
        encoded = pa.array(tokens).dictionary_encode()
        # Group bytes by significance (byte stream split), which compresses much better.
        byte_planes = (
            encoded.indices.to_numpy()
            .astype("<i4")
            .view(np.uint8)
            .reshape(-1, 4)
            .T.tobytes()
        )
        row = {
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "training": [is_training],
            "sizes": [doc_lengths],
            "words": [encoded.dictionary.to_numpy().astype("<u8").tobytes()],
            "codes": [pa.compress(byte_planes, "zstd", asbytes=True)],
            "tokens": [len(tokens)],
            "training_tokens": [doc_lengths[is_training].sum()],
            "training_docs": [is_training.sum()],
        }
        yield pa.record_batch(row)


def _build_count_requests(
    order: int, shards: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams, sorted by hash, with their local training counts."""
    for batch in batches:
        for index, block_id in enumerate(batch["block"].to_pylist()):
            block = Block.read(batch, index)
            ngrams, ranks = np.unique(block.grams(order), return_inverse=True)
            counts = np.bincount(
                ranks[block.per_token(block.training)], minlength=len(ngrams)
            )
            shard_ids = ((ngrams >> 32) * shards >> 32).astype(np.int64)
            offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=-1))
            yield pa.record_batch(
                {
                    "block": np.full(len(offsets) - 1, block_id),
                    "shard": shard_ids[offsets[:-1]],
                    "grams": spans.split_to_binary(ngrams, offsets),
                    **_pack_counts(counts, offsets),
                }
            )


def _resolve_count_requests(questions: pa.Table) -> pa.Table:
    """Replace the per-block counts in one shard's requests with corpus-wide totals."""
    ngram_bytes, offsets = spans.flatten_bytes(questions["grams"])
    ngrams, ranks = np.unique(ngram_bytes.view(np.uint64), return_inverse=True)
    totals = np.zeros(len(ngrams), np.int64)
    np.add.at(totals, ranks, _unpack_counts(questions))
    return pa.table(
        {
            "block": questions["block"],
            "shard": questions["shard"],
            **_pack_counts(totals[ranks], offsets // 8),
            "shard_grams": np.full(len(questions), np.count_nonzero(totals)),
        }
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Pack each count into one byte, storing the rare counts >= 255 in an overflow array."""
    overflow_indices = np.flatnonzero(counts >= 255)
    return {
        "small": spans.split_to_binary(
            np.minimum(counts, 255).astype(np.uint8), offsets
        ),
        "large": spans.split_to_binary(
            counts[overflow_indices], np.searchsorted(overflow_indices, offsets)
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = spans.flatten_bytes(rows["small"])[0].astype(np.int64)
    counts[counts == 255] = spans.flatten_bytes(rows["large"])[0].view(np.int64)
    return counts
