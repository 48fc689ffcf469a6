"""Model outputs have no fixed expected values, so these tests check accuracy and consistency."""

import itertools
import math
import os
import time
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spindlecast.functions.horizons import RUSSIAN_LABELS
from spindlecast.jobs import training
from spindlecast.ml import boosting, encoding, regressors, selection
from spindlecast.ml.encoding import examples_of
from spindlecast.ml.model import LifetimeModel
from spindlecast.ml.regressors import (
    ENSEMBLE_FAMILIES,
    SEARCH_SPACES,
    Candidate,
    generate_candidates,
)
from spindlecast.operators.preparation import is_test, with_split
from spindlecast.plans import drive_state, models, streams
from spindlecast.schema import LABEL, PREDICTION, SERIAL
from spindlecast.sources.tables import load, table_path
from tests.support import assert_same_rows, collect_rows, sql, make_df

PRODUCT_COLUMNS = ["capacity_bytes", "model"]


def mae(pdf, prediction, label=LABEL):
    return (prediction - pdf[label]).dropna().abs().mean()


def rmse(pdf, prediction):
    return math.sqrt(((prediction - pdf[LABEL]).dropna() ** 2).mean())


def split_train_test(pdf):
    assert pdf.groupby(SERIAL, dropna=False).split.nunique().max() == 1
    return pdf[pdf.split == "train"], pdf[pdf.split == "test"]


def collect_labelled_results(result_df, data_dir):
    """Collect to pandas, asserting finite numeric values and one row per labelled state row."""
    expected = sql(
        data_dir, f"SELECT {SERIAL}, {LABEL} FROM drive_state WHERE {LABEL} IS NOT NULL"
    )
    assert_same_rows(collect_rows(result_df.select(SERIAL, LABEL)), expected.fetchall())
    pdf = result_df.toPandas()
    assert np.isfinite(pdf.select_dtypes("number")).all().all()
    return pdf


def assert_pending_sectors_shorten_life(data_dir, pdf, prediction_col):
    pending_flags = sql(
        data_dir,
        "SELECT row_id, coalesce(smart_197_raw, 0) > 0 AS ailing FROM scoring_day",
    )
    scored = pending_flags.df().merge(pdf, on="row_id", validate="one_to_one")
    assert np.isfinite(scored[prediction_col]).all()
    assert (
        scored[scored.ailing][prediction_col].mean()
        < scored[~scored.ailing][prediction_col].mean()
    )


def assert_ailing_drives_score_lower(data_dir, table, pdf, join_keys):
    select_clause = (
        f"SELECT {', '.join(join_keys)}, bool_or(smart_197_raw > 0) IS TRUE AS ailing"
    )
    pending_flags = pd.DataFrame(
        sql(data_dir, f"{select_clause} FROM {table} GROUP BY ALL").fetchall(),
        columns=[*join_keys, "ailing"],
    )
    means = pdf.merge(pending_flags, on=join_keys).groupby("ailing")[PREDICTION].mean()
    assert means[True] < means[False]


def bucketize_days(days):
    return pd.cut(
        days, [-np.inf, 90, 180, 270, 360, np.inf], labels=RUSSIAN_LABELS
    ).astype(str)


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic drives labelled with power-on days, plus 2000 if they have no pending sectors."""
    return spark.range(600).selectExpr(
        f"string(id DIV 2) AS {SERIAL}",
        "if(id % 7 = 0, NULL, 'HD' || id % 3) AS model",
        "24 * (id % 100) AS smart_9_raw",
        "id % 3 AS smart_197_raw",
        f"id % 100 + if(id % 3 = 0, 2000, 0) AS {LABEL}",
    )


def test_leaderboard(spark, fleet):
    leaderboard = (
        models.fit_lifetime_model(spark, fleet).toPandas().sort_values("position")
    )
    state_pdf = sql(fleet, "FROM drive_state").df()
    assert (
        list(leaderboard.is_best) == [True] + [False] * (len(leaderboard) - 1)
        and len(leaderboard) >= 4
    )
    assert leaderboard.validation_mae.is_monotonic_increasing
    assert leaderboard.validation_mae.min() <= 0.7 * leaderboard.baseline_mae.min()
    assert set(leaderboard.labelled_rows) == {state_pdf[LABEL].count()}
    assert set(leaderboard.feature_count) == {(state_pdf.isna().mean() < 0.5).sum() - 2}


def test_zero_time_limit_still_evaluates_two_candidates(planted):
    assert sorted(selection.select_best_regressor(planted, time_limit=0).ranking) == [
        "linear",
        "median_tree",
    ]


def test_longer_time_limit_evaluates_more_candidates(planted):
    with examples_of(planted, ["smart_9_raw", "smart_197_raw"], [SERIAL]) as (
        examples_df,
        _,
    ):
        short_search, long_search = (
            selection.run_search(
                examples_df, generate_candidates(["linear"]), time.monotonic() + seconds
            )
            for seconds in (0, 5)
        )
    assert len(long_search.errors) > len(short_search.errors) == 2
    names = [
        candidate.name for candidate in itertools.islice(generate_candidates(), 20_000)
    ]
    assert len(set(names)) == 20_000


class SlowEstimator(Candidate):
    """Candidate that runs single-partition Spark jobs for two minutes before fitting."""

    def fit(self, df):
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline:
            df.sparkSession.range(10**9, numPartitions=1).agg(
                F.max(F.hash("id"))
            ).first()
        return super().fit(df)


def test_fit_is_cancelled_after_deadline(planted, monkeypatch):
    monkeypatch.setattr(regressors, "GRACE_SECONDS", 0)
    candidates = [Candidate("linear"), SlowEstimator("tree")]
    with examples_of(planted, ["smart_9_raw"]) as (examples_df, _):
        assert examples_df.count() == 600
        fitted = regressors.fit_candidates(
            examples_df, candidates, time.monotonic() + 2, at_least=1
        )
        assert list(fitted) == ["linear"]
        with pytest.raises(Exception, match="maxDepth"):
            invalid_candidate = Candidate("tree", {"maxDepth": -1})
            regressors.fit_candidates(
                examples_df, [invalid_candidate], time.monotonic() + 60, at_least=0
            )


def test_search_blends_only_models_fitted_before_deadline(planted, monkeypatch):
    monkeypatch.setattr(regressors, "GRACE_SECONDS", 0)
    candidates = [Candidate("linear"), Candidate("median_tree"), SlowEstimator("tree")]
    _, report = selection.search_and_blend(planted, candidates, time_limit=8)
    assert {row.candidate for row in report.collect()} == {
        "blend",
        "linear",
        "median_tree",
    }


def test_best_model_is_fitted_on_all_labelled_rows(planted):
    mean_predictor = Candidate("tree", {"maxDepth": 0})
    best_model = selection.select_best_regressor(planted, [mean_predictor]).winner
    pdf = best_model.predict(planted).toPandas()
    assert np.allclose(pdf[PREDICTION], pdf[LABEL].mean())
    _, _, scored_df = selection.evaluate_on_holdout(planted, [mean_predictor])
    train, _ = split_train_test(scored_df.toPandas())
    assert np.allclose(train.prediction, train[LABEL].mean())


@pytest.mark.parametrize(
    ("candidate", "base"),
    [
        (Candidate("linear"), 1024),
        (Candidate("median_tree"), 1024),
        (Candidate("tree", {"maxDepth": 16}), 16),
    ],
)
def test_fits_high_cardinality_categorical_feature(spark, monkeypatch, candidate, base):
    monkeypatch.setattr(encoding, "CODE_BASE", base)
    drives_df = spark.range(3000).selectExpr(
        "'HD' || id % 250 AS model", f"pmod(hash(id % 250), 2000) AS {LABEL}"
    )
    pdf = (
        LifetimeModel.fit(drives_df, ["model"], candidate).predict(drives_df).toPandas()
    )
    assert mae(pdf, pdf[PREDICTION]) < 0.01 * mae(pdf, pdf[LABEL].median())


def test_holdout(spark, fleet):
    train, test = split_train_test(
        collect_labelled_results(models.holdout_evaluation(spark, fleet), fleet)
    )
    assert mae(test, test.prediction) <= 0.7 * mae(test, train[LABEL].median())
    for split_pdf in (train, test):
        assert np.allclose(split_pdf.split_mae, mae(split_pdf, split_pdf.prediction))
        assert np.allclose(split_pdf.split_rmse, rmse(split_pdf, split_pdf.prediction))


def test_holdout_labels_do_not_leak_into_predictions(planted):
    def collect_predictions(df):
        candidates = selection.DEFAULT_CANDIDATES[:2]
        _, _, scored_df = selection.evaluate_on_holdout(df, candidates)
        return collect_rows(scored_df.select(SERIAL, "prediction"))

    relabelled_df = with_split(planted).withColumn(
        LABEL, F.when(is_test(), 0).otherwise(F.col(LABEL))
    )
    assert_same_rows(
        collect_predictions(relabelled_df.drop("split")), collect_predictions(planted)
    )


def test_boosting(spark, fleet):
    train, test = split_train_test(
        collect_labelled_results(models.boosted_trees_early_stop(spark, fleet), fleet)
    )
    assert test.best_round.nunique() == 1 and 1 <= test.best_round.min() <= 100
    assert mae(test, test.prediction) <= 0.7 * mae(test, train[LABEL].median())


def test_boosting_stops_early_and_keeps_best_round(spark, planted, tmp_path):
    split_df = with_split(planted)
    model, best_round, errors = boosting.boost(
        split_df,
        ["smart_9_raw", "smart_197_raw"],
        learning_rate=1.0,
        max_depth=2,
        patience=2,
    )
    assert len(errors) == best_round + 2 < 100
    assert errors[best_round - 1] == min(errors) < errors[0]
    model.save(spark, str(tmp_path))
    test = (
        LifetimeModel.load(spark, str(tmp_path))
        .predict(split_df.where(is_test()))
        .toPandas()
    )
    assert mae(test, test[PREDICTION]) == pytest.approx(min(errors))


def test_extra_boosting_rounds_do_not_rescan_feature_vectors(
    spark, planted, monkeypatch
):
    read_counter = spark.sparkContext.accumulator(0)

    @contextmanager
    def instrumented_examples_of(*args, **kwargs):
        count_read = F.udf(
            lambda: read_counter.add(1) or True, "boolean"
        ).asNondeterministic()
        with examples_of(*args, **kwargs) as (examples_df, feature_encoding):
            yield examples_df.where(count_read()), feature_encoding

    def count_rows_read(rounds):
        initial_count = read_counter.value
        boosting.boost(
            with_split(planted), ["smart_9_raw"], max_rounds=rounds, max_depth=2
        )
        return read_counter.value - initial_count

    monkeypatch.setattr(boosting, "examples_of", instrumented_examples_of)
    assert count_rows_read(3) == count_rows_read(1) >= 600


def test_model_families(spark, fleet):
    train, test = split_train_test(
        collect_labelled_results(models.model_family_portfolio(spark, fleet), fleet)
    )
    errors = {family: rmse(test, test[family]) for family in ENSEMBLE_FAMILIES}
    assert set(test.best_family) == {min(errors, key=errors.get)}
    assert max(errors.values()) <= 0.8 * rmse(test, train[LABEL].mean())
    with pytest.raises(ValueError, match="unknown family"):
        Candidate("neural_net")


def test_bagging(spark, fleet):
    pdf = collect_labelled_results(models.cross_validated_bagging(spark, fleet), fleet)
    assert set(pdf.fold_1) == set(pdf.fold_2) == set(range(10))
    assert (
        (pdf.groupby(SERIAL, dropna=False)[["fold_1", "fold_2"]].nunique() == 1)
        .all()
        .all()
    )
    assert np.allclose(pdf.oof_prediction, (pdf.oof_1 + pdf.oof_2) / 2)
    assert rmse(pdf, pdf.bagged_prediction) < rmse(pdf, pdf.oof_prediction)
    assert rmse(pdf, pdf.oof_prediction) <= 0.8 * pdf[LABEL].std()


def test_stacking(spark, fleet):
    pdf = collect_labelled_results(models.stacked_ensemble(spark, fleet), fleet)
    errors = [rmse(pdf, pdf[f"level_{level}"]) for level in range(4)]
    assert max(errors) <= 0.8 * pdf[LABEL].std()
    assert set(pdf.best_level) == {np.argmin(errors)}


def test_examples_are_repartitioned_by_estimated_size(spark, planted, monkeypatch):
    monkeypatch.setattr(encoding, "_BYTES_PER_TASK", 10_000)
    with examples_of(planted, ["smart_9_raw", "smart_197_raw"]) as (
        examples_df,
        feature_encoding,
    ):
        num_partitions = examples_df.rdd.getNumPartitions()
        parallelism = spark.sparkContext.defaultParallelism
        assert examples_df.count() == 600
    assert 600 * feature_encoding.row_bytes() / num_partitions <= 10_000
    assert num_partitions <= parallelism or num_partitions % parallelism == 0


def test_saved_blend_matches_search_report(spark, fleet, tmp_path):
    state_path = table_path(fleet, "drive_state")
    report = training.search_hyperparameters(
        spark, state_path, str(tmp_path), patience=4
    ).toPandas()
    blend = report.set_index("candidate").loc["blend"]
    assert report.candidate.is_unique and set(report.family) == {
        *SEARCH_SPACES,
        "blend",
    }
    assert report.weight.sum() == pytest.approx(1)
    assert blend.validation_mae == pytest.approx(report.validation_mae.min())
    holdout_df = with_split(load(spark, fleet, "drive_state")).where(is_test())
    scored_df = (
        LifetimeModel.load(spark, str(tmp_path))
        .predict(holdout_df)
        .select(LABEL, PREDICTION)
    )
    pdf = scored_df.toPandas()
    assert mae(pdf, pdf[PREDICTION]) == pytest.approx(blend.test_mae)


def test_age_and_error_counters_dominate_feature_importance(spark, fleet):
    importances = (
        models.feature_importance(spark, fleet).toPandas().set_index("feature")
    )
    assert importances.importance.sum() == pytest.approx(1)
    assert importances.importance.filter(regex="smart_(5|9|197|198)_").sum() > 0.7
    assert not importances.survives_pruning["smart_231_raw"]


def test_save_and_load_preserves_predictions(spark, fleet):
    pdf = models.score_with_saved_model(spark, fleet).toPandas()
    assert len(pdf) == load(spark, fleet, "drive_days").count()
    assert pdf[PREDICTION].nunique() > 10
    assert (pdf[PREDICTION] == pdf.prediction_before_save).all()
    assert_ailing_drives_score_lower(fleet, "drive_days", pdf, [SERIAL, "date"])


@pytest.mark.parametrize("family", ["linear", "median_tree"])
def test_non_finite_values_and_unseen_categories_are_treated_as_missing(
    spark, planted, family
):
    model = LifetimeModel.fit(
        planted, ["model", "smart_9_raw", "smart_197_raw"], Candidate(family)
    )
    edge_cases = [
        ("new", None),
        ("newer", math.nan),
        ("it's", math.inf),
        ("", -math.inf),
    ]
    scored_df = model.predict(
        make_df(spark, "model string, smart_9_raw double", edge_cases)
    )
    (prediction,) = {row[PREDICTION] for row in scored_df.collect()}
    assert math.isfinite(prediction)


def test_saved_model_is_fully_overwritten_only_after_successful_fit(
    spark, planted, tmp_path
):
    path = str(tmp_path / "model")
    LifetimeModel.fit(planted, ["smart_197_raw"]).save(spark, path)
    LifetimeModel.fit(planted, ["smart_9_raw"], Candidate("linear")).save(spark, path)
    assert len(os.listdir(f"{path}/stages")) == 1
    for name, invalid_df in (
        ("unlabelled", planted.drop(LABEL)),
        ("empty", planted.limit(0)),
    ):
        invalid_df.write.parquet(f"{tmp_path}/{name}.parquet")
        with pytest.raises(ValueError):
            training.fit(spark, f"{tmp_path}/{name}.parquet", path)
    assert LifetimeModel.load(spark, path).encoding.features == ["smart_9_raw"]


@pytest.mark.parametrize(
    ("stop_at", "survivor"), [(1, "smart_197_raw"), (2, "smart_9_raw")]
)
def test_interrupted_save_leaves_loadable_model(
    spark, planted, tmp_path, monkeypatch, stop_at, survivor
):
    path = str(tmp_path / "model")
    write_counter = itertools.count(1)
    original_save = encoding.FeatureEncoding.save
    old_model, new_model = (
        LifetimeModel.fit(planted, [feature], Candidate("linear"))
        for feature in ("smart_197_raw", "smart_9_raw")
    )
    old_model.save(spark, path)

    def save_or_interrupt(*args):
        if next(write_counter) == stop_at:
            raise InterruptedError
        return original_save(*args)

    monkeypatch.setattr(encoding.FeatureEncoding, "save", save_or_interrupt)
    with pytest.raises(InterruptedError):
        new_model.save(spark, path)
    assert LifetimeModel.load(spark, path).encoding.features == [survivor]
    old_model.save(spark, path)
    assert LifetimeModel.load(spark, path).encoding.features == ["smart_197_raw"]


def test_sampled_history(spark, large_fleet, tmp_path):
    telemetry_df = load(spark, large_fleet, "drive_days")
    result_df, report = training.fit_on_histories(telemetry_df, str(tmp_path))
    expected_labels = sql(
        large_fleet, f"SELECT {SERIAL}, {LABEL} FROM ({drive_state.LIFETIME_LABEL_SQL})"
    )
    assert_same_rows(
        collect_rows(result_df.select(SERIAL, LABEL)), expected_labels.fetchall()
    )
    pdf = result_df.toPandas()
    long_lived = pdf[pdf.long_lived]
    assert abs(long_lived.used.sum() - len(long_lived) / 2) <= 2 * math.sqrt(
        len(long_lived)
    )
    assert pdf[~pdf.long_lived].used.all()
    sampled_in_fold = pdf.groupby("fold").used.transform("sum")
    assert (pdf.training_drives == pdf.used.sum() - sampled_in_fold).all()
    assert report.first().mae == pytest.approx(mae(pdf, pdf.prediction))
    assert report.first().mae <= 0.7 * mae(pdf, pdf[LABEL].median())
    saved_encoding = LifetimeModel.load(spark, str(tmp_path)).encoding
    assert (
        saved_encoding.row_count == pdf.used.sum() and len(saved_encoding.features) == 9
    )


def test_failure_risk(spark, large_fleet):
    result_df = models.failure_risk_model(spark, large_fleet)
    expected = sql(
        large_fleet,
        """WITH days AS (
            SELECT serial_number, date, bool_or(failure = 1) IS TRUE AS failed,
                max(date) OVER () - date AS age
            FROM drive_days WHERE serial_number IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2
        ), ahead AS (
            SELECT *, bool_or(failed) OVER (PARTITION BY serial_number ORDER BY age
                RANGE BETWEEN 30 PRECEDING AND CURRENT ROW) AS fails_soon FROM days)
        SELECT CASE WHEN age >= 90 THEN 'train' WHEN age >= 60 THEN 'gap' WHEN age >= 30 THEN 'test'
            ELSE 'open' END, if(age >= 30, fails_soon, NULL), count(*)
        FROM ahead WHERE NOT failed GROUP BY 1, 2""",
    )
    assert_same_rows(
        collect_rows(result_df.groupBy("split", "fails_soon").count()),
        expected.fetchall(),
    )
    pdf = result_df.selectExpr(
        "split", "double(fails_soon) AS outcome", "risk"
    ).toPandas()
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    assert pdf.risk.between(0, 1).all()
    model_brier, baseline_brier = (
        ((test.outcome - r) ** 2).mean() for r in (test.risk, train.outcome.mean())
    )
    assert model_brier <= 0.85 * baseline_brier


@pytest.mark.parametrize(
    "query", [models.failure_risk_model, models.train_on_sampled_history]
)
def test_training_on_empty_telemetry_returns_no_rows(spark, empty_fleet, query):
    assert query(spark, empty_fleet).collect() == []


def test_forecast_attaches_quarterly_demand_to_each_drive(spark, fleet):
    result_df = models.predict_and_forecast(spark, fleet)
    expected = sql(
        fleet, "SELECT row_id, serial_number, model, capacity_bytes FROM scoring_day"
    )
    assert_same_rows(
        collect_rows(result_df.select(expected.columns)), expected.fetchall()
    )
    pdf = result_df.toPandas()
    assert_pending_sectors_shorten_life(fleet, pdf, PREDICTION)
    assert (pdf.time_interval == bucketize_days(pdf[PREDICTION])).all()
    counts = pdf.groupby([*PRODUCT_COLUMNS, "time_interval"]).row_id.transform("count")
    assert pdf.disk_count.equals(counts.where(pdf[PREDICTION] <= 360))


def test_global_forecast_aggregates_local_predictions(spark, fleet):
    pdf = models.fit_predict(spark, fleet).toPandas()
    local_pdf = pdf[pdf.level == "local"]
    global_pdf = pdf[pdf.level == "global"]
    assert len(local_pdf) == load(spark, fleet, "scoring_day").count()
    assert_ailing_drives_score_lower(fleet, "scoring_day", local_pdf, [SERIAL])
    in_horizon = local_pdf[local_pdf[PREDICTION] <= 360]
    expected = (
        in_horizon.groupby([*PRODUCT_COLUMNS, bucketize_days(in_horizon[PREDICTION])])
        .size()
        .to_dict()
    )
    assert expected
    assert (
        global_pdf.set_index([*PRODUCT_COLUMNS, "time_interval"]).disk_count.to_dict()
        == expected
    )


def test_retraining(spark, fleet, tmp_path):
    telemetry_df = load(spark, fleet, "drive_days")
    result_df = training.retrain(
        telemetry_df, table_path(fleet, "drive_state"), str(tmp_path)
    )
    from_clause = (
        f"FROM ({drive_state.RESUME_TRAINING_TABLE_SQL}) WHERE {LABEL} IS NOT NULL"
    )
    expected = sql(fleet, f"SELECT {SERIAL}, {LABEL} {from_clause}").fetchall()
    assert_same_rows(collect_rows(result_df.select(SERIAL, LABEL)), expected)
    train, test = split_train_test(result_df.toPandas())
    old_mae = mae(test, test.old_prediction)
    new_mae = mae(test, test.new_prediction)
    assert new_mae < min(old_mae, mae(test, train[LABEL].median()))
    log_df = training.open_update_log(spark, str(tmp_path)).read()
    assert_same_rows(
        collect_rows(log_df.select("old_test_mae", "new_test_mae")),
        [(old_mae, new_mae)],
    )


def test_remaining_life(spark, large_fleet):
    result_df = models.remaining_life_model(spark, large_fleet)
    expected = sql(
        large_fleet,
        """SELECT serial_number, d.date, min(f.date - d.date) AS days_left
        FROM drive_days d JOIN (FROM drive_days WHERE failure = 1) f USING (serial_number)
        WHERE f.date >= d.date GROUP BY ALL HAVING days_left > 0""",
    )
    assert_same_rows(
        collect_rows(result_df.select(expected.columns)), expected.fetchall()
    )
    train, test = split_train_test(result_df.toPandas())
    baseline_mae = mae(test, train.days_left.median(), "days_left")
    assert mae(test, test.prediction, "days_left") < baseline_mae


def test_streaming_scores_are_lower_for_failed_drives(spark, fleet):
    outcomes = sql(
        fleet,
        """SELECT serial_number, (max(date) FILTER (failure = 1) = max(date)) IS TRUE AS failed
        FROM drive_days WHERE serial_number IS NOT NULL AND date IS NOT NULL GROUP BY 1""",
    )
    scores = outcomes.df().merge(
        streams.stream_score_drives(spark, fleet).toPandas(), how="outer"
    )
    assert (
        scores[scores.failed][PREDICTION].mean()
        < scores[~scores.failed][PREDICTION].mean()
    )
