import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindlecast.llm import noisy_or, queries, toxicity
from spindlecast.sources.tables import load
from tests.llm.samples import (
    documents,
    make_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)

# Nonsense words used as placeholders for real insults.
INSULTS = ("grobnik", "Zwarf", "plöxx")


def make_toxic_text(seed):
    words = generate_text(seed, 60).split()
    words.insert(random.Random(seed).randrange(60), INSULTS[seed % 3])
    return " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [
        make_toxic_text(seed) if seed % 5 == 0 else generate_text(seed, 60)
        for seed in range(500)
    ]
    labels = [(seed, int(seed % 5 == 0)) for seed in range(500)]
    edge_case_labels = [
        (1, None),
        (2, 7),
        (None, 1),
        (9999, 1),
        (5, 1),
        (5, 0),
        (500, 0),
        (501, 0),
    ]
    return with_conflicting_columns(
        documents(spark, [*texts, None, ""])
    ), make_labels_df(spark, labels + edge_case_labels)


@pytest.fixture(scope="module")
def model(corpus):
    return toxicity.train(*corpus)


def test_model_trained_on_document_labels_locates_toxic_sentence(spark, model):
    text = f"{generate_text(1000, 9000)}\nÜké né. You “GROBNIK” there! {generate_text(1001, 9000)}"
    docs_df = documents(spark, [text, generate_text(1002, 300), None])
    (row,) = toxicity.find_toxic_sentences(docs_df, model).collect()
    assert (row.doc_id, row.sentence) == (0, "You “GROBNIK” there! ")
    assert row.start == text.index("You") and row.score > 0.9


def test_sentence_scores_combine_by_noisy_or(spark, model):
    weak_model = toxicity.ToxicityModel(
        model.features, model.weights / 2, model.bias, model.leak
    )
    docs_df = documents(spark, ["", "grobnik.", "zwarf.", "grobnik. zwarf."])
    rows = sorted(toxicity.score(docs_df, weak_model).collect())
    baseline, first, second, both = (1 - row.score for row in rows)
    assert both == pytest.approx(first * second / baseline) and both < min(
        first, second
    )


def test_save_and_load_preserves_scores(spark, corpus, model, tmp_path):
    model.save(spark, f"{tmp_path}/model.json")
    loaded_model = toxicity.ToxicityModel.load(spark, f"{tmp_path}/model.json")
    before, after = (
        toxicity.score(corpus[0], m).collect() for m in (model, loaded_model)
    )
    assert sorted(before) == sorted(after)


def test_edge_case_texts_are_non_toxic_and_schema_is_preserved(spark, model):
    texts = [
        *make_edge_case_texts(),
        "x",
        "x",
        make_toxic_text(2000),
        make_toxic_text(2000),
    ]
    n_clean = len(texts) - 2
    docs_df = with_conflicting_columns(
        documents(spark, texts, [*range(n_clean - 2), 3, None, 50, 50])
    )
    scores = toxicity.score(docs_df, model).collect()
    assert len(scores) == len(texts) and all(0 <= row.score <= 1 for row in scores)
    assert [row.doc_id for row in scores if row.score >= toxicity.THRESHOLD] == [50, 50]
    clean_df = toxicity.drop_toxic(docs_df, model)
    assert clean_df.dtypes == docs_df.dtypes
    expected_df = docs_df.filter("NOT doc_id <=> 50")
    assert sorted(clean_df.collect(), key=str) == sorted(expected_df.collect(), key=str)


def test_training_respects_limits(corpus, monkeypatch):
    calls, original_fit = [], noisy_or.fit
    monkeypatch.setattr(
        noisy_or, "fit", lambda *args: calls.append(args) or original_fit(*args)
    )
    toxicity.train(
        *corpus, toxicity.TrainingLimits(documents=200, candidates=30, hits=100)
    )
    ((bags, n_features, _),) = calls
    assert (
        0 < len(bags.toxic) < 200
        and n_features <= 30
        and 50 < len(bags.feature_of_hit) <= 100
    )


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    untrained_model = toxicity.train(empty_df, make_labels_df(spark, []))
    assert toxicity.score(empty_df, untrained_model).collect() == []
    assert (
        toxicity.score(documents(spark, [make_toxic_text(0)]), untrained_model)
        .first()
        .score
        < 0.05
    )


def test_held_out_labels_do_not_leak_into_training(corpus):
    docs_df, labels_df = corpus
    relabelled_df = labels_df.withColumn(
        "toxic", F.when(queries.held_out(4), 1).otherwise(F.col("toxic"))
    )
    original_model, relabelled_model = (
        queries.train_toxicity_model(docs_df, df) for df in (labels_df, relabelled_df)
    )
    assert np.array_equal(original_model.features, relabelled_model.features)
    assert original_model.weights == pytest.approx(relabelled_model.weights)


def test_held_out_precision_and_recall_meet_thresholds(spark, large_fleet):
    labels_df = load(spark, large_fleet, "labels")
    scores_df = queries.toxicity_scores(spark, large_fleet).join(labels_df, "doc_id")
    held_out_rows = scores_df.filter("held_out").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in held_out_rows)
    true_positives = sum(row.predicted * row.toxic for row in held_out_rows)
    assert true_positives >= 0.85 * sum(row.toxic for row in held_out_rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in held_out_rows)
