"""Check approximate aggregates, fits and random splits against values computed without Spark."""

import math
from collections import defaultdict

import numpy as np
import pytest
from spindlecast.operators import lifetimes
from spindlecast.plans import fleet as fleet_plans
from spindlecast.plans import forecasts, telemetry, training_data
from spindlecast.plans import lifetimes as lifetime_plans
from spindlecast.schema import SERIAL, SPELL_COLUMNS
from spindlecast.sources.tables import load
from tests.support import (
    assert_same_rows,
    day,
    collect_as_dict,
    collect_rows,
    sql,
    make_df,
)

SPELL_LENGTHS_SQL = (
    "SELECT model, list(failure_date - start_date) FROM failure_info GROUP BY model"
)


@pytest.fixture(params=["odd_fleet", "large_fleet"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(values, estimate, probability):
    values = np.asarray(values)
    assert estimate in values
    assert (values < estimate).mean() <= probability + 0.01
    assert (values <= estimate).mean() >= probability - 0.01


def assert_near_quantiles(values, row):
    for estimate, probability in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
        assert_near_quantile(values, estimate, probability)


def weibull_by_bisection(lengths):
    scaled = np.asarray(lengths) / max(lengths)
    logs, low, high = np.log(scaled), 1e-3, 1e9
    for _ in range(200):
        shape = math.sqrt(low * high)
        shape_too_small = (
            np.average(logs, weights=scaled**shape) - 1 / shape < logs.mean()
        )
        low, high = (shape, high) if shape_too_small else (low, shape)
    scale = max(lengths) * float(np.mean(scaled**shape)) ** (1 / shape)
    return len(lengths), shape, scale, scale * math.log(10) ** (1 / shape)


def test_lifetime_percentiles_are_within_one_percent_rank_error(spark, folder):
    lengths = dict(sql(folder, SPELL_LENGTHS_SQL).fetchall())
    rows = lifetime_plans.approx_lifetime_percentiles(spark, folder).collect()
    assert {row.model: row.spells for row in rows} == {
        m: len(v) for m, v in lengths.items()
    }
    for row in rows:
        assert_near_quantiles(lengths[row.model], row)


def test_trimmed_means_are_exact_for_approximate_cutoff(spark, folder):
    lengths = dict(sql(folder, SPELL_LENGTHS_SQL).fetchall())
    rows = collect_rows(lifetime_plans.approx_trimmed_mean_by_model(spark, folder))
    cutoff = rows[0][2]
    assert_near_quantile(np.concatenate(list(lengths.values())), cutoff, 0.9)
    expected = []
    for model, values in lengths.items():
        retained = [value for value in values if value <= cutoff]
        expected.append(
            (
                model,
                len(values),
                cutoff,
                len(retained),
                np.mean(retained) if retained else None,
            )
        )
    assert_same_rows(rows, expected)


def test_reading_quantiles_are_within_one_percent_rank_error(spark, folder):
    unpivot_sql = (
        "UNPIVOT (SELECT model, COLUMNS('_raw$') FROM drive_days) ON COLUMNS('_raw$')"
    )
    grouped = sql(
        folder, f"SELECT model, name, list(value) FROM ({unpivot_sql}) GROUP BY ALL"
    ).fetchall()
    readings = {(model, name): values for model, name, values in grouped}
    rows = telemetry.approx_reading_quantiles(spark, folder).collect()
    assert len(rows) == len(readings)
    for row in rows:
        values = readings[row.model, row.column_name]
        assert row.readings == len(values)
        assert (row.min_value, row.max_value) == (min(values), max(values))
        assert_near_quantiles(values, row)


def test_fleet_sizes_are_within_five_percent(spark, folder):
    exact_counts = sql(
        folder,
        """SELECT model, date_trunc('month', date)::DATE AS month, count(*),
            count(DISTINCT serial_number)
        FROM drive_days WHERE COLUMNS(['serial_number', 'date', 'model']) IS NOT NULL
        GROUP BY CUBE (model, month)""",
    ).fetchall()
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(fleet_plans.approx_fleet_size(spark, folder))
    }
    assert len(estimates) == len(exact_counts)
    for row in exact_counts:
        assert abs(estimates[row[:3]] - row[3]) <= max(2, 0.05 * row[3])


def test_weibull_fits_maximise_likelihood(spark, folder):
    positive_lengths = {
        m: [v for v in values if v > 0]
        for m, values in sql(folder, SPELL_LENGTHS_SQL).fetchall()
    }
    expected = [
        (m, *weibull_by_bisection(v))
        for m, v in positive_lengths.items()
        if len(set(v)) >= 5
    ]
    assert expected
    assert_same_rows(
        collect_rows(lifetime_plans.weibull_lifetime_fit(spark, folder)), expected
    )


def test_weibull_fits_converge_for_extreme_shapes(spark):
    lengths = {
        "narrow": [9000, 9001, 9002, 9003, 9004],
        "wide": [1] * 300 + [2, 3, 4, 900_000],
    }
    rows = [
        ("s", model, day(1), day(1 + n))
        for model, values in lengths.items()
        for n in values
    ]
    fits_df = lifetimes.fit_weibull(make_df(spark, SPELL_COLUMNS, rows))
    assert_same_rows(
        collect_rows(fits_df),
        [(m, *weibull_by_bisection(v)) for m, v in lengths.items()],
    )


def test_greedy_weights_match_exhaustive_search_at_each_step(spark, folder):
    errors = defaultdict(dict)
    for serial, scored_on, predictor, error in sql(
        folder,
        """SELECT serial_number, scored_on, predictor,
            avg(predicted_days_to_failure) - min(failure_date - scored_on)
        FROM (FROM prediction_log WHERE isfinite(predicted_days_to_failure))
        JOIN failure_info USING (serial_number) WHERE failure_date >= scored_on GROUP BY ALL""",
    ).fetchall():
        errors[serial, scored_on][predictor] = error
    predictors = sorted(
        sql(folder, "SELECT DISTINCT predictor FROM prediction_log").df().predictor
    )
    complete_cases = [case for case in errors.values() if len(case) == len(predictors)]
    residuals = {
        name: np.array([case[name] for case in complete_cases]) for name in predictors
    }

    selected, expected = [], []
    for step in range(1, 21):
        residual_sum = sum(residuals[name] for name in selected)
        error, name = min(
            (np.abs(residual_sum + residuals[n]).mean() / step, n) for n in predictors
        )
        selected.append(name)
        expected.append(
            (step, name, selected.count(name) / step, float(error), len(complete_cases))
        )
    assert_same_rows(
        collect_rows(forecasts.greedy_ensemble_weights(spark, folder)), expected
    )


def test_split_holds_out_twenty_percent_of_drives_with_all_their_rows(spark, folder):
    split_df = training_data.train_test_split(spark, folder)
    expected = sql(
        folder, "SELECT serial_number, model, hard_live_cost FROM drive_state"
    )
    assert_same_rows(collect_rows(split_df.drop("split")), expected.fetchall())
    splits = list(
        collect_as_dict(
            split_df.select(SERIAL, "split").distinct(), SERIAL, "split"
        ).values()
    )
    assert abs(splits.count("test") - len(splits) / 5) <= 2 * math.sqrt(len(splits))


def test_encoding_indexes_categories_and_imputes_missing_values(spark, folder):
    state_pdf = sql(folder, "SELECT COLUMNS('^smart_')::DOUBLE FROM drive_state").df()
    dense_columns = list(state_pdf.columns[state_pdf.isna().mean() < 0.5])
    raw_readings = sql(
        folder, "SELECT COLUMNS('^smart_')::DOUBLE FROM scoring_day ORDER BY row_id"
    ).df()
    raw_readings = raw_readings.reindex(columns=dense_columns).to_numpy()
    encoded_pdf = (
        training_data.encode_features(spark, folder).toPandas().sort_values("row_id")
    )

    readings = np.stack(encoded_pdf.readings)
    missing_mask = np.isnan(raw_readings)
    assert (readings[~missing_mask] == raw_readings[~missing_mask]).all()
    assert list(encoded_pdf.filled_count) == list(missing_mask.sum(axis=1))
    assert set(encoded_pdf.reading_count) == {len(dense_columns)}
    for index, name in enumerate(dense_columns):
        imputed_values = set(readings[missing_mask[:, index], index])
        assert len(imputed_values) <= 1 and imputed_values <= set(state_pdf[name])

    for column, prefix in (("model", "model"), ("capacity_bytes", "capacity")):
        categories = sql(
            folder,
            f"SELECT coalesce({column}::VARCHAR, 'missing') AS c FROM drive_state",
        )
        is_known = encoded_pdf[column].isin(categories.df().c)
        assert list(encoded_pdf[f"{prefix}_known"]) == list(is_known)
        pairs = set(
            zip(
                encoded_pdf[column].where(is_known, None), encoded_pdf[f"{prefix}_code"]
            )
        )
        assert len(pairs) == len(dict(pairs)) == len({code for _, code in pairs})
