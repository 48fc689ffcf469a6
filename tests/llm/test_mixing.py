from collections import Counter

import pytest
from pyspark.sql import functions as F

from spindlecast.llm import queries
from spindlecast.llm.mixing import TemperatureTarget, sample_mixture, count_word_tokens
from spindlecast.llm.topics import classify_topic
from spindlecast.sources.tables import load
from tests.llm.samples import (
    documents,
    make_edge_case_texts,
    uses_python_workers,
    with_conflicting_columns,
    tokenize,
)

TARGETS = {
    "source": {"web": 2, "books": 1, "news": 1},
    "lang": TemperatureTarget(0),
    "topic": TemperatureTarget(1),
}


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents in which one source dominates, and language depends on source."""
    return spark.range(40_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 8 THEN 'books' "
        "WHEN id % 10 < 9 THEN 'news' ELSE 'spam' END AS source",
        "if(id % 7 < if(source = 'web', 5, 3), 'en', NULL) AS lang",
        "if(id % 3 = 0, 'law', 'art') AS topic",
        "10 + id % 13 * if(source = 'books', 5, 1) AS size",
    )


def compute_shares(rows, column, weight_fn):
    totals = Counter()
    for row in rows:
        totals[row[column]] += weight_fn(row)
    return {name: value / totals.total() for name, value in totals.items() if value}


def test_sample_matches_all_three_target_marginals(corpus):
    mixed_df = sample_mixture(corpus, TARGETS, 0.15, tokens=F.col("size"))
    rows = mixed_df.collect()
    target_shares = {
        "source": {"web": 0.5, "books": 0.25, "news": 0.25},
        "lang": {"en": 0.5, None: 0.5},
        "topic": compute_shares(rows, "topic", lambda row: row.size),
    }
    for column, target in target_shares.items():
        expected_shares = compute_shares(
            rows, column, lambda row: row.size * row.keep_probability
        )
        sampled_shares = compute_shares(
            rows, column, lambda row: row.size * row.sampled
        )
        assert expected_shares == pytest.approx(target, abs=1e-5)
        assert sampled_shares == pytest.approx(target, abs=0.025)
    assert compute_shares(rows, "sampled", lambda row: row.size)[True] == pytest.approx(
        0.15, abs=0.01
    )
    assert not uses_python_workers(mixed_df)
    repartitioned_df = sample_mixture(
        corpus.repartition(7), TARGETS, 0.15, tokens=F.col("size")
    )
    assert sorted(repartitioned_df.collect()) == sorted(rows)


def test_undersized_class_is_fully_sampled_and_shortfall_is_redistributed(corpus):
    mixed_df = sample_mixture(
        corpus, {"source": {"web": 1, "news": 1}}, 0.4, tokens=F.lit(1)
    )
    probabilities = dict(
        mixed_df.select("source", "keep_probability").distinct().collect()
    )
    assert probabilities == pytest.approx(
        {"news": 1, "web": 0.5, "books": 0, "spam": 0}, abs=1e-4
    )


def test_distributed_raking_matches_local_raking(corpus):
    targets = {"source": TemperatureTarget(0.5), "topic": TemperatureTarget(0)}

    def compute_probabilities(local_cells):
        mixed_df = sample_mixture(
            corpus, targets, 0.2, tokens=F.col("size"), local_cells=local_cells
        )
        cells_df = mixed_df.select(*targets, "keep_probability").distinct()
        return [row.keep_probability for row in sorted(cells_df.collect())]

    assert compute_probabilities(0) == pytest.approx(compute_probabilities(1000))


def test_rows_with_null_ids_are_sampled_independently(corpus):
    null_id_df = corpus.selectExpr(
        "bigint(NULL) AS doc_id", "string(doc_id) AS text", "source"
    )
    mixed_df = sample_mixture(null_id_df, {"source": TemperatureTarget(1)}, 0.3)
    assert mixed_df.filter("sampled").count() == pytest.approx(
        0.3 * corpus.count(), rel=0.03
    )


def test_output_includes_every_edge_case_row(spark):
    texts = [*make_edge_case_texts(), "x", "x"]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [*range(len(texts) - 2), 3, None])
    )
    rows = queries.mix_documents(docs_df).withColumn("n", count_word_tokens()).collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    assert all(
        0 < r.keep_probability <= 1 and r.n == len(tokenize(r.text)) + 1 for r in rows
    )
    assert {(row.cell, row.topic) for row in rows} == {("extra", "general")}
    assert len({row.sampled for row in rows if row.doc_id == 3}) == 1
    assert queries.mix_documents(documents(spark, [])).collect() == []


def test_selects_topic_with_most_keyword_matches(spark):
    texts = [
        None,
        "a tokenless text",
        "License: API, token",
        "the price, the price of a theorem",
    ]
    topics = documents(spark, texts).select("doc_id", classify_topic()).collect()
    assert [topic for _, topic in sorted(topics)] == [
        "general",
        "general",
        "software",
        "commerce",
    ]


def test_query_balances_sources(spark, large_fleet):
    rows = queries.mixed_sample(spark, large_fleet).collect()
    expected = compute_shares(
        rows, "source", lambda row: row.n_tokens * row.keep_probability
    )
    assert expected == pytest.approx(
        dict.fromkeys(expected, 1 / len(expected)), rel=1e-3
    )
    assert compute_shares(rows, "sampled", lambda row: row.n_tokens)[
        True
    ] == pytest.approx(0.5, abs=0.03)


def test_mixed_sample_matches_mix_documents(spark, fleet):
    report_df = queries.mixed_sample(spark, fleet)
    mixed_df = queries.mix_documents(load(spark, fleet, "documents"))
    expected_df = mixed_df.withColumn("n_tokens", count_word_tokens()).select(
        report_df.columns
    )
    assert sorted(report_df.collect()) == sorted(expected_df.collect())
