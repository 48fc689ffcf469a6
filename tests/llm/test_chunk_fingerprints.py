from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from spindlecast.llm import chunk_fingerprints, spans
from spindlecast.llm.chunk_fingerprints import (
    ChunkSizes,
    fingerprint_to_hex,
    containment,
    compute_fingerprints,
)
from tests.llm.samples import (
    documents,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)

SIZES = ChunkSizes()


def reference_chunks(text):
    """Chunk text with a byte-by-byte gear hash, resetting the hash at each chunk boundary."""
    data = (text or "").encode()
    chunks = []
    start = 0
    rolling_hash = 0
    gear_table = chunk_fingerprints.GEAR_TABLE.tolist()
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + gear_table[byte]) % 2**16
        size = end - start
        threshold = 2**16 // SIZES.normal * (0.25 if size <= SIZES.normal else 4)
        if (
            size >= SIZES.smallest
            and rolling_hash < threshold
            or size == SIZES.largest
            or end == len(data)
        ):
            chunks.append(data[start:end])
            start, rolling_hash = end, 0
    return chunks


def compute_containment(spark, pairs):
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    pairs_df = spark.createDataFrame(rows, "n int, a string, b string")
    fingerprints_df = compute_fingerprints(
        pairs_df, {"left": "a", "right": "b"}, keep=["n"]
    )
    return [
        row[1]
        for row in sorted(
            fingerprints_df.select("n", containment("left", "right")).collect()
        )
    ]


def test_chunk_boundaries_match_reference_gear_hash():
    texts = make_edge_case_texts()[:-1] + [
        generate_text(seed, 30 * seed) for seed in range(30)
    ]
    data, offsets = spans.flatten_bytes(pa.array(texts))
    boundaries = chunk_fingerprints.find_chunk_boundaries(data, offsets, SIZES)
    chunks = [data[start:end].tobytes() for start, end in pairwise(boundaries)]
    assert chunks == [chunk for text in texts for chunk in reference_chunks(text)]
    sizes = np.array(
        [len(chunk) for chunk in reference_chunks(generate_text(0, 20_000))]
    )
    assert sizes.std() < sizes.mean() / 3


def test_containment_is_fraction_of_shared_chunk_bytes(spark):
    text = generate_text(1, 2000)
    other = generate_text(2, 2000)
    inserted = text[:4000] + "!" + text[4000:]
    edits = [text, "shifted " + text, inserted, other + text, text[:6000], other]
    chunks = set(reference_chunks(text))
    expected = [
        sum(map(len, chunks & set(reference_chunks(e)))) / sum(map(len, chunks))
        for e in edits
    ]
    actual = compute_containment(spark, [(text, edit) for edit in edits])
    assert actual == pytest.approx(expected)
    assert actual[0] == 1 and min(actual[:4]) > 0.95 and actual[5] < 0.01
    assert actual[4] == pytest.approx(6000 / len(text), abs=0.03)


def test_empty_texts_match_only_other_empty_texts(spark):
    assert compute_containment(
        spark, [(None, ""), ("", "x"), ("x", None), ("x", "x")]
    ) == [1, 0, 0, 1]


def test_fingerprints_are_independent_of_row_position(spark):
    texts = make_edge_case_texts()
    docs_df = with_conflicting_columns(
        documents(spark, texts + texts[::-1], [*range(12), *reversed(range(12))])
    )
    rows = (
        compute_fingerprints(docs_df)
        .select("doc_id", fingerprint_to_hex("fingerprint"))
        .collect()
    )
    assert len(rows) == 24 and len(set(rows)) == 12
    for (_, fingerprint_hex), text in zip(sorted(set(rows)), texts):
        assert len(fingerprint_hex) == 16 * len(set(reference_chunks(text)))
    assert compute_fingerprints(documents(spark, [])).collect() == []
    assert compute_fingerprints(documents(spark, [None], [None])).collect() == [
        (None, [])
    ]
