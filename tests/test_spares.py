import numpy as np
import pytest

from spindlecast.operators.spares import plan_spares
from tests.support import collect_as_dict, make_df


def make_spares_plan(spark, rows):
    """Build a spares plan from (model, drive count, observed drive-days, failures) tuples."""
    models_df = make_df(
        spark, "model string, drives long, drive_day_count long, failures long", rows
    )
    return plan_spares(
        models_df.select("model", "drives"), models_df.drop("drives").dropna()
    )


@pytest.mark.parametrize("most_days", [3_000, 1_000_000])
def test_spares_cover_demand_in_about_95_percent_of_simulated_fleets(spark, most_days):
    rng, num_models = np.random.default_rng(0), 4000
    failure_rates = 0.001 * rng.lognormal(0, 0.6, num_models)
    drive_counts = rng.integers(100, 2000, num_models)
    drive_days = (most_days ** rng.random(num_models)).astype(int)
    columns = (
        drive_counts.tolist(),
        drive_days.tolist(),
        rng.poisson(failure_rates * drive_days).tolist(),
    )
    spares = collect_as_dict(
        make_spares_plan(spark, zip(map(str, range(num_models)), *columns)),
        "model",
        "spares",
    )
    demand = rng.poisson(failure_rates * drive_counts * 90)
    assert (
        0.92
        <= np.mean([spares[str(i)] >= demand[i] for i in range(num_models)])
        <= 0.98
    )


def test_short_history_has_little_effect_on_spares_estimate(spark):
    rows = [("known", 35, 10**6, 1000), ("unlucky", 35, 9, 1), ("lucky", 35, 10, 0)]
    rows += [("other", 1, 10**6, 1000), ("new", 35, None, None)]
    spares = collect_as_dict(make_spares_plan(spark, rows), "model", "spares")
    # The known rate gives 3.15 expected failures, and the 95th percentile of Poisson(3.15) is 6.
    assert spares["known"] == 6
    assert 6 <= spares["lucky"] <= spares["new"] <= spares["unlucky"] <= 8


def test_spares_estimate_is_null_without_any_history(spark):
    assert collect_as_dict(
        make_spares_plan(spark, [("new", 5, None, None)]), "model", "spares"
    ) == {"new": None}
