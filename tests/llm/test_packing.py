import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spindlecast.llm import cutting_plan, packing, queries
from spindlecast.llm.tokenizing import resolve_tokenizer_path
from spindlecast.sources.tables import load
from tests.llm.samples import documents, make_edge_case_texts, with_conflicting_columns


def check_layout(rows, capacity):
    """Assert that sequences are contiguous and within capacity, and return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24)
)
def test_plan_places_every_piece_exactly_once(counts):
    placed_counts = [0] * (len(counts) + 1)
    for pattern, n_sequences in cutting_plan.solve_cutting_stock(
        np.array([0, *counts])
    ).items():
        assert n_sequences > 0 and sum(
            length * n_pieces for length, n_pieces in pattern
        ) <= len(counts)
        for length, n_pieces in pattern:
            placed_counts[length] += n_pieces * n_sequences
    assert placed_counts[1:] == counts


def test_linear_program_outperforms_best_fit_decreasing():
    demand = np.bincount([52, 27, 26, 22, 23, 23] * 600, minlength=101)
    assert cutting_plan.pack_best_fit_decreasing(demand, Counter()).total() > 1100
    assert sum(cutting_plan.solve_cutting_stock(demand).values()) <= 1051
    _, pattern_counts = cutting_plan.solve_relaxation(demand)
    assert pattern_counts.sum() == pytest.approx(1050, rel=0.01)


def test_edge_case_texts_round_trip_through_packing(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    texts = make_edge_case_texts()
    docs_df = with_conflicting_columns(documents(spark, texts))
    pieces_df = packing.tokenize_into_pieces(docs_df, path, end_id=2, capacity=64)
    packed_df = packing.pack_pieces(pieces_df, capacity=64)
    rows = sorted(packed_df.collect())
    check_layout(rows, 64)
    assert all(row.length == 64 for row in rows if row.piece)
    sequences = packing.assemble_sequences(packed_df).collect()
    tokens_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequences
    }
    tokens_by_doc = defaultdict(list)
    for row in rows:
        assert row.start == len(tokens_by_doc[row.doc_id])
        tokens_by_doc[row.doc_id] += tokens_by_sequence[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(path)
    assert list(tokens_by_doc.values()) == [
        [*tokenizer.encode(text or "").ids, 2] for text in texts
    ]


def test_packs_every_piece_with_skewed_lengths_and_duplicate_rows(spark):
    pieces_df = spark.range(3000).selectExpr(
        "nullif(id % 700, 5) AS doc_id",
        "if(id % 3 = 0, id % 20 + 1, 7) AS length",
        "'x' AS rank",
    )
    rows = packing.pack_pieces(pieces_df.selectExpr("*", "-1 AS offset"), 20).collect()
    assert Counter(row[:3] for row in rows) == Counter(map(tuple, pieces_df.collect()))
    check_layout(rows, 20)


def test_packing_preserves_map_columns(spark):
    pieces_df = spark.range(40).selectExpr(
        "id % 4 + 1 AS length", "map('number', id) AS notes"
    )
    rows = packing.pack_pieces(pieces_df, 5).collect()
    assert sorted(row.notes["number"] for row in rows) == list(range(40))
    assert check_layout(rows, 5) == 20


@pytest.mark.parametrize("length", ["0", "21", "CAST(NULL AS int)"])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="no length"):
        packing.pack_pieces(spark.range(1).selectExpr(f"{length} AS length"), 20)


def test_query_sequence_count_is_near_optimal(spark, fleet):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    docs = load(spark, fleet, "documents").collect()
    tokens_by_doc = {
        row.doc_id: np.array([*tokenizer.encode(row.text).ids, 2], "<u4")
        for row in docs
    }
    rows = queries.packed_pieces(spark, fleet).collect()
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(row.length for row in rows) == total_tokens
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            tokens_by_doc[row.doc_id][row.start :][: row.length]
        )
    best_fit_count = cutting_plan.pack_best_fit_decreasing(
        np.bincount([row.length for row in rows]), Counter()
    ).total()
    assert check_layout(rows, 1024) <= min(best_fit_count, 1.01 * total_tokens / 1024)


def test_empty_input_produces_no_sequences(spark):
    assert queries.pack_documents(documents(spark, [])).collect() == []
