import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindlecast.llm import queries
from spindlecast.llm.language_model import score_texts
from spindlecast.sources.tables import load
from tests.llm.samples import (
    documents,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
    tokenize,
)

END_TOKEN = " end"


def trigrams(text):
    tokens = [" begin", " begin", *tokenize(text), END_TOKEN]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count_ngrams(texts):
    ngram_counts = Counter(
        ngram[start:]
        for text in texts
        for ngram in trigrams(text)
        for start in range(3)
    )
    context_counts = Counter()
    for ngram, count in ngram_counts.items():
        context_counts[ngram[:-1]] += count
    return ngram_counts, context_counts


def reference_scores(training_texts, texts):
    """Score texts with a local deleted interpolation model, fitted on unaggregated token events."""
    ngram_counts, context_counts = count_ngrams(training_texts)
    uniform_prob = 1 / (sum(len(ngram) == 1 for ngram in ngram_counts) + 1)

    def build_event(trigram, excluded_ngrams, excluded_contexts):
        estimates, bucket = [uniform_prob], (0, 0)
        for ngram in (trigram[2:], trigram[1:], trigram):
            context_count = context_counts[ngram[:-1]] - excluded_contexts[ngram[:-1]]
            if context_count:
                estimates.append(
                    (ngram_counts[ngram] - excluded_ngrams[ngram]) / context_count
                )
                bucket = (len(ngram), context_count.bit_length())
        return bucket, estimates

    events, weights = defaultdict(list), {}
    for text in training_texts:
        doc_counts = count_ngrams([text])
        for bucket, estimates in (
            build_event(ngram, *doc_counts) for ngram in trigrams(text)
        ):
            events[bucket].append(estimates)
    for bucket, estimates in events.items():
        weights[bucket], estimates = np.ones(bucket[0] + 1), np.array(estimates)
        for _ in range(200):
            joint = weights[bucket] * estimates
            weights[bucket] = 1 + (joint / joint.sum(axis=1, keepdims=True)).sum(axis=0)

    def score(text):
        text_events = (
            build_event(ngram, Counter(), Counter()) for ngram in trigrams(text)
        )
        return sum(
            math.log10(np.average(p, weights=weights.get(bucket)))
            for bucket, p in text_events
        )

    return [score(text) for text in texts]


def check_unigram_columns(rows, texts, is_training):
    counts = Counter(
        t
        for doc_id in texts
        if is_training(doc_id)
        for t in [*tokenize(texts[doc_id]), END_TOKEN]
    )
    total = counts.total()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        tokens = [*tokenize(texts[row.doc_id]), END_TOKEN]
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens),
            n_known,
            total,
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-9)
        assert -math.inf < row.score < 0


def test_scores_match_reference_implementation(spark):
    texts = [generate_text(seed, seed, vocabulary=30) for seed in range(120)] + [
        None,
        generate_text(5, 5, 30),
    ]
    scores_df = score_texts(
        documents(spark, texts), F.col("doc_id") % 5 != 0, shard_tokens=100
    )
    expected = reference_scores(
        [text for doc_id, text in enumerate(texts) if doc_id % 5], texts
    )
    assert [row.score for row in sorted(scores_df.collect())] == pytest.approx(
        expected, rel=0.01
    )


def test_edge_case_texts_have_exact_token_counts(spark):
    texts = make_edge_case_texts()
    rows = score_texts(
        with_conflicting_columns(documents(spark, texts)), F.col("doc_id") % 2 == 1
    ).collect()
    check_unigram_columns(rows, dict(enumerate(texts)), lambda doc_id: doc_id % 2)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, fleet):
    texts = {row.doc_id: row.text for row in load(spark, fleet, "documents").collect()}
    rows = queries.language_model_scores(spark, fleet).collect()
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    check_unigram_columns(rows, texts, lambda doc_id: doc_id not in held_out_ids)
    held_out_rows = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


def test_scores_are_independent_of_other_held_out_texts_and_partitioning(spark):
    texts = [generate_text(seed, 40, 50) for seed in range(40)]
    expected = score_texts(
        documents(spark, texts, partitions=1), F.col("doc_id") < 30
    ).collect()
    extended_df = documents(spark, texts + [texts[35]] * 40, partitions=5)
    actual = sorted(score_texts(extended_df, F.col("doc_id") < 30).collect())[:40]
    assert [row.score for row in actual] == pytest.approx(
        [row.score for row in sorted(expected)]
    )


def test_duplicate_rows_and_null_ids_are_all_counted(spark):
    rows = score_texts(
        documents(spark, ["a b"] * 3, ids=[1, 1, None]), order=2
    ).collect()
    assert Counter((row.doc_id, row.train_tokens) for row in rows) == {
        (1, 9): 2,
        (None, 9): 1,
    }


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = score_texts(
        documents(spark, ["a b"]), F.lit(None).cast("boolean")
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
    assert score_texts(documents(spark, [])).collect() == []
