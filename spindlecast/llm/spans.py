"""Vectorized helpers for strings in Arrow's layout: one contiguous byte buffer plus offsets."""

import numpy as np
import pyarrow as pa

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def flatten_bytes(strings: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of a string or binary array's concatenated bytes, and its value offsets."""
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    strings = strings.cast(pa.large_binary())
    if strings.null_count:
        strings = strings.fill_null(b"")
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a numeric array at the given offsets into one binary value per segment."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment."""
    segment_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_idx,
        np.arange(len(segment_idx)) - sizes_to_offsets(sizes)[segment_idx],
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to zero."""
    dtype = np.int64 if values.dtype.kind in "bi" else values.dtype
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def compute_batch_bounds(sizes: np.ndarray, target_size: int) -> list[int]:
    """Return batch boundaries such that no batch exceeds the target by more than its last item."""
    batch_idx = sizes_to_offsets(sizes)[:-1] // target_size
    return [*np.flatnonzero(np.diff(batch_idx, prepend=-1)).tolist(), len(sizes)]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII bytes A-Z."""
    return data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of true values in ``mask``. No run crosses an offset."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that spreads 64-bit integers uniformly."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def read_leading_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes from each start offset as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    sizes = ends - starts
    hashes = (
        mix64(read_leading_bytes(data, starts, sizes))
        + sizes.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(sizes > 8)
    extra_lane_counts = (sizes[long_spans] - 1) // 8
    span_idx, lane_idx = expand_segments(extra_lane_counts)
    lane_starts = starts[long_spans][span_idx] + 8 * (lane_idx + 1)
    lanes = read_leading_bytes(
        data, lane_starts, ends[long_spans][span_idx] - lane_starts
    )
    lane_hashes = mix64(lanes + (lane_idx + 1).astype(np.uint64) * GOLDEN_GAMMA)
    hashes[long_spans] += sum_segments(lane_hashes, sizes_to_offsets(extra_lane_counts))
    return mix64(hashes)
