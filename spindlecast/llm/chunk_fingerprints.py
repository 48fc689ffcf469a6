"""Document fingerprinting with content-defined chunking.

A rolling gear hash covers a 16-byte window, and a chunk ends where the hash's top bits are zero.
Boundaries therefore depend on the content, so an insertion only changes the chunks around it.
Chunking is *normalised*: it requires more zero bits before the normal size and fewer after it,
which concentrates chunk sizes around that size.

A fingerprint is the sorted set of a text's chunks, each encoded as a long with the digest in the
high 48 bits and the length in the low 16. Fingerprints can be compared in SQL without the texts.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType
from xxhash import xxh3_64_intdigest

from spindlecast.llm import spans
from spindlecast.llm.workers import SLICE_BYTES, Batches, map_batches

_HASH_BITS = 16
_NORMALISATION_BITS = 2
_LENGTH_MASK = 2**16 - 1
GEAR_TABLE = spans.mix64(
    np.arange(1, 257, dtype=np.uint64) * spans.GOLDEN_GAMMA
).astype(np.uint16)


@dataclass(frozen=True)
class ChunkSizes:
    """Chunk sizes in UTF-8 bytes. Only a text's last chunk may be shorter than ``smallest``."""

    smallest: int = 16
    normal: int = 32
    largest: int = 256

    def __post_init__(self):
        if not _HASH_BITS <= self.smallest <= self.normal <= self.largest <= 2**14:
            raise ValueError(
                "chunk sizes must rise from at least 16 to at most 16384 bytes"
            )


def compute_fingerprints(
    df: DataFrame,
    text_columns: Mapping[str, str] | None = None,
    keep: Sequence[str] = ("doc_id",),
    sizes: ChunkSizes = ChunkSizes(),
) -> DataFrame:
    """Return the columns in ``keep``, followed by a fingerprint of each text column.

    ``text_columns`` maps output columns to source columns, by default ``fingerprint`` to ``text``.
    Null or empty text has an empty fingerprint, and chunks are deduplicated within each text.
    Texts are never truncated, and identical texts get identical fingerprints. There is one output
    row per input row, even with nulls or duplicates in ``keep``; other columns are ignored.
    """
    text_columns = text_columns or {"fingerprint": "text"}
    fields = [StructField(name, ArrayType(LongType())) for name in text_columns]
    schema = StructType([*df.select(*keep).schema, *fields])

    def fingerprint_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            fingerprints = [
                _compute_chunk_sets(batch[name], sizes) for name in text_columns
            ]
            yield pa.record_batch(
                [*batch.columns[: len(keep)], *fingerprints], schema.names
            )

    sources = (
        F.col(source).cast("string").alias(name)
        for name, source in text_columns.items()
    )
    return map_batches(df.select(*keep, *sources), fingerprint_batches, schema)


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the fraction of bytes in ``query`` whose chunks are also in ``reference`` (0 to 1).

    An empty fingerprint scores 1 against itself and 0 against any other. Null input returns null.
    """
    shared_bytes = _sum_chunk_bytes(F.array_intersect(query, reference))
    both_empty = (F.array_size(query) + F.array_size(reference) == 0).cast("double")
    return F.coalesce(F.try_divide(shared_bytes, _sum_chunk_bytes(query)), both_empty)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Encode a full fingerprint as a hexadecimal string with 16 digits per chunk."""
    return F.array_join(
        F.transform(fingerprint, lambda chunk: F.lpad(F.hex(chunk), 16, "0")), ""
    )


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, sizes: ChunkSizes
) -> list[int]:
    """Return all chunk boundaries in concatenated texts, including the end of every text."""
    hashes = GEAR_TABLE[data]
    # Doubling the window four times is equivalent to the gear hash's shift-and-add over 16 bytes.
    for window in (1, 2, 4, 8):
        hashes[window:] += hashes[:-window] << window
    base_threshold = 2**_HASH_BITS // sizes.normal
    find_strict = (hashes < base_threshold >> _NORMALISATION_BITS).tobytes().find
    find_loose = (hashes < base_threshold << _NORMALISATION_BITS).tobytes().find

    min_offset = sizes.smallest - 1
    normal_size = sizes.normal
    max_size = sizes.largest
    boundaries = [pos := 0]
    for end in offsets[1:].tolist():
        while pos < end:
            pos = (
                find_strict(1, pos + min_offset, pos + normal_size) + 1
                or find_loose(1, pos + normal_size, pos + max_size) + 1
                or pos + max_size
            )
            boundaries.append(pos)
        boundaries[-1] = pos = end
    return boundaries


def _compute_chunk_sets(texts: pa.Array, sizes: ChunkSizes) -> pa.Array:
    chunk_sets = []
    for low, high in pairwise(
        spans.compute_batch_bounds(np.diff(spans.flatten_bytes(texts)[1]), SLICE_BYTES)
    ):
        data, offsets = spans.flatten_bytes(texts[low:high])
        boundaries, content = (
            find_chunk_boundaries(data, offsets, sizes),
            data.tobytes(),
        )
        digests = [
            xxh3_64_intdigest(content[start:end]) for start, end in pairwise(boundaries)
        ]
        boundaries = np.array(boundaries)
        chunks = np.array(digests, np.uint64).view(np.int64) & ~_LENGTH_MASK | np.diff(
            boundaries
        )
        chunks_per_text = np.split(chunks, np.searchsorted(boundaries, offsets[1:-1]))
        chunk_sets.extend(map(np.unique, chunks_per_text))
    return pa.array(chunk_sets, pa.list_(pa.int64()))


def _sum_chunk_bytes(fingerprint: Column | str) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        fingerprint, zero, lambda acc, chunk: acc + chunk.bitwiseAND(_LENGTH_MASK)
    )
