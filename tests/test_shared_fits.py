"""Candidates fitted on shared binned data must match the predictions of standalone MLlib fits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spindlecast.ml import forest_sums
from spindlecast.ml.encoding import TARGET, examples_of
from spindlecast.ml.regressors import Candidate, with_predictions
from spindlecast.ml.shared_fits import CachingFitter
from spindlecast.schema import LABEL, SERIAL


@pytest.fixture(scope="module")
def drives(spark):
    """Synthetic drives with noisy labels, sized for three partitions and sampled bin thresholds."""
    return spark.range(14_000).selectExpr(
        f"string(id DIV 2) AS {SERIAL}",
        "if(id % 7 = 0, NULL, 'HD' || id % 41) AS model",
        "4000 AS capacity_bytes",
        "pmod(hash(id, 1), 5000) AS smart_9_raw",
        "if(id % 11 = 0, NULL, pmod(hash(id, 2), 60) - 10) AS smart_194_raw",
        "id % 3 AS smart_197_raw",
        "0 AS smart_5_raw",
        f"pmod(hash(id, 1), 5000) DIV 24 + 9 * (id % 41) + pmod(hash(id, 3), 90)"
        f" + if(id % 3 = 0, 2000, 0) AS {LABEL}",
    )


@pytest.fixture(scope="module")
def rows(drives):
    with examples_of(drives, drives.columns[1:-1]) as examples:
        assert examples.rows.count() == 14_000
        yield examples.rows


def largest_difference(df, candidate, **mllib_overrides):
    mllib_model = Candidate(
        candidate.family, {**candidate.settings, **mllib_overrides}
    ).fit(df)
    with CachingFitter(df) as fitter:
        scored_df = with_predictions(
            df, {"own": mllib_model, "shared": fitter.fit(candidate)}
        )
    return scored_df.agg(F.max(F.abs(F.col("own") - F.col("shared")))).first()[0]


@pytest.mark.parametrize(
    "candidate",
    [
        Candidate("median_tree", {"maxDepth": 12, "minInstancesPerNode": 2}),
        Candidate(
            "random_forest", {"maxDepth": 9, "numTrees": 40, "minInstancesPerNode": 1}
        ),
        Candidate("extra_trees"),
    ],
    ids=lambda candidate: candidate.family,
)
def test_caching_fitter_trees_match_mllib(rows, candidate):
    assert largest_difference(rows, candidate) == 0


def test_caching_fitter_boosting_matches_mllib_within_tolerance(rows):
    assert (
        largest_difference(rows, Candidate("boosted_trees", {"stepSize": 0.5})) < 1e-6
    )


def test_node_totals_are_exact_for_many_large_mixed_sign_targets():
    bins = (np.arange(60_001) % 2).astype(np.uint8)[:, None]
    block = forest_sums.Block(bins, np.where(bins[:, 0], 2.0**24 - 1, 1 - 2.0**24))
    root = np.zeros(1, np.intp)
    routes = {0: (root, root, np.zeros((1, 1), np.uint8), 0)}
    partial_totals = forest_sums.node_totals(
        block, routes, [forest_sums.NodeBatch(0, root, root[None])], 2
    )
    counts, sums, _ = sum(totals for _, (_, totals) in partial_totals).tolist()
    assert counts == [30_001, 30_000]
    assert sums == [30_001 * (1 - 2**24), 30_000 * (2**24 - 1)]


def test_fractional_targets_fall_back_to_standalone_fit(rows, monkeypatch):
    monkeypatch.setattr(Candidate, "fit", lambda *_: "own fit")
    with CachingFitter(rows.withColumn(TARGET, F.col(TARGET) / 3)) as fitter:
        assert fitter.fit(Candidate("extra_trees")) == "own fit"
