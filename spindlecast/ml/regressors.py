"""Regressor families and utilities for fitting and scoring multiple candidates.

Every fit is a distributed MLlib job. Fits are submitted concurrently, because a tree fit is a long
series of short jobs that leaves most of a cluster idle between them.
"""

import itertools
import math
import random
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.concurrency import map_concurrently, run_with_deadline
from spindlecast.functions.draws import SEED
from spindlecast.ml.encoding import LINEAR_INPUT, TARGET, TREE_INPUT
from spindlecast.operators.accuracy import mean_absolute, root_mean_square
from spindlecast.operators.profiling import SKETCH_ACCURACY
from spindlecast.schema import quoted

OUTPUT_COLUMN = "regressor_output"

_TREE_PARAMS = {
    "featuresCol": TREE_INPUT,
    "seed": SEED,
    "maxDepth": 7,
    "minInstancesPerNode": 5,
}
_FOREST_PARAMS = {**_TREE_PARAMS, "numTrees": 16, "featureSubsetStrategy": "0.5"}
_GBT_PARAMS = {
    **_TREE_PARAMS,
    "maxDepth": 4,
    "stepSize": 0.3,
    "maxIter": 100,
    "validationTol": 0.005,
}

# Boosting holds out about one in N rows and stops early when their error no longer improves.
_EARLY_STOPPING_MODULUS = 8

# Extra time for fits still running at the deadline, so nearly finished work is not discarded.
GRACE_SECONDS = 60


class ModelFamily(NamedTuple):
    """An MLlib estimator and its default parameters, which a candidate can override."""

    estimator: type[Estimator]
    defaults: dict[str, object]


MODEL_FAMILIES = {
    "linear": ModelFamily(
        LinearRegression, {"featuresCol": LINEAR_INPUT, "regParam": 1.0}
    ),
    "tree": ModelFamily(DecisionTreeRegressor, _TREE_PARAMS),
    "median_tree": ModelFamily(
        DecisionTreeRegressor, _TREE_PARAMS | {"minInstancesPerNode": 10}
    ),
    "boosted_trees": ModelFamily(GBTRegressor, _GBT_PARAMS),
    "random_forest": ModelFamily(RandomForestRegressor, _FOREST_PARAMS),
    "extra_trees": ModelFamily(
        RandomForestRegressor,
        _FOREST_PARAMS | {"bootstrap": False, "featureSubsetStrategy": "onethird"},
    ),
}
ENSEMBLE_FAMILIES = ("linear", "boosted_trees", "random_forest", "extra_trees")
METRICS = {"mae": mean_absolute, "rmse": root_mean_square}

_FOREST_SEARCH_SPACE = {
    "maxDepth": (5, 14),
    "numTrees": (16, 96),
    "minInstancesPerNode": (1, 32),
    "featureSubsetStrategy": ("0.2", "1.0"),
}

# Hyperparameter bounds for random search. The cheapest families come first.
SEARCH_SPACES = {
    "median_tree": {"maxDepth": (4, 18), "minInstancesPerNode": (2, 128)},
    "linear": {"regParam": (0.001, 1000.0)},
    "random_forest": _FOREST_SEARCH_SPACE,
    "boosted_trees": {
        "maxDepth": (3, 8),
        "stepSize": (0.08, 0.5),
        "minInstancesPerNode": (2, 64),
    },
    "extra_trees": _FOREST_SEARCH_SPACE,
}


@dataclass(frozen=True)
class Candidate:
    """A candidate regressor: a model family and overrides for its default MLlib parameters.

    A 'median_tree' predicts each leaf's median, which minimises absolute error. The survivor bonus
    makes the labels bimodal, and a mean would fall between the two modes.
    """

    family: str
    settings: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self):
        if self.family not in MODEL_FAMILIES:
            raise ValueError(
                f"unknown family {self.family!r}; choose from {', '.join(MODEL_FAMILIES)}"
            )

    @property
    def name(self) -> str:
        return " ".join(
            [self.family, *(f"{key}={value}" for key, value in self.settings.items())]
        )

    @property
    def all_settings(self) -> dict[str, object]:
        return {**MODEL_FAMILIES[self.family].defaults, **self.settings}

    @property
    def description(self) -> str:
        """Format all hyperparameters, including the family's defaults, as ``key=value`` pairs."""
        params = self.all_settings
        return " ".join(
            f"{key}={value}" for key, value in params.items() if key != "featuresCol"
        )

    @property
    def input(self) -> str:
        """Return the name of the feature vector column this regressor trains on."""
        return MODEL_FAMILIES[self.family].defaults["featuresCol"]

    @property
    def is_searchable(self) -> bool:
        """Return whether the family and its hyperparameters are within the search space."""
        search_space = SEARCH_SPACES.get(self.family, {})
        in_range = all(
            name in search_space
            and search_space[name][0] <= value <= search_space[name][1]
            for name, value in self.settings.items()
        )
        is_fraction = not self.settings.get("featureSubsetStrategy", "").isdigit()
        return bool(search_space) and in_range and is_fraction

    def fit(self, df: DataFrame) -> PipelineModel:
        """Fit the regressor on encoded rows."""
        estimator = MODEL_FAMILIES[self.family].estimator
        params = self.all_settings
        if self.family == "boosted_trees":
            df = df.withColumn("watched", is_early_stopping_row())
            if df.agg(F.min("watched") != F.max("watched")).first()[0]:
                params["validationIndicatorCol"] = "watched"
            else:
                # Too few distinct rows for a validation split, so a single tree is enough.
                params["maxIter"] = 1
        if self.input == TREE_INPUT:
            params.setdefault("maxBins", get_max_bins(df))
        model = estimator(labelCol=TARGET, predictionCol=OUTPUT_COLUMN, **params).fit(
            df
        )
        if self.family == "median_tree":
            return with_leaf_medians(model, df)
        return PipelineModel([model])


class ErrorMetrics(NamedTuple):
    """Mean absolute and root mean squared error; both are infinite for empty input."""

    mae: float
    rmse: float


def get_max_bins(df: DataFrame) -> int:
    """Return the highest categorical feature cardinality, or MLlib's default ``maxBins`` if larger."""
    nominal_attrs = (
        df.schema[TREE_INPUT].metadata["ml_attr"].get("attrs", {}).get("nominal", [])
    )
    return max([32, *(attr["num_vals"] for attr in nominal_attrs)])


def is_early_stopping_row() -> Column:
    """Return a predicate for the validation rows that boosting holds out for early stopping."""
    return F.hash(TREE_INPUT) % _EARLY_STOPPING_MODULUS == 0


def generate_candidates(
    families: Sequence[str] = tuple(SEARCH_SPACES), seed: int = SEED
) -> Iterator[Candidate]:
    """Yield each family's defaults, then unique log-uniform samples, cycling through the families.

    Stops only after 1000 consecutive samples produce no new candidate.
    """
    yield from map(Candidate, families)
    rng = random.Random(seed)
    seen = set()
    failed_attempts = 0

    def sample_log_uniform(low, high):
        value = float(low) * (float(high) / float(low)) ** rng.random()
        return (
            round(value) if isinstance(low, int) else type(low)(float(f"{value:.3g}"))
        )

    for family in itertools.cycle(families):
        search_space = SEARCH_SPACES.get(family, {})
        candidate = Candidate(
            family,
            {
                name: sample_log_uniform(*bounds)
                for name, bounds in search_space.items()
            },
        )
        failed_attempts = (
            failed_attempts + 1 if candidate.name in seen or not search_space else 0
        )
        if failed_attempts == 1000:
            return
        if not failed_attempts:
            seen.add(candidate.name)
            yield candidate


def fit_candidates(
    df: DataFrame,
    candidates: Sequence[Candidate],
    deadline: float = math.inf,
    at_least: int = 2,
    fitter: Callable[[Candidate], PipelineModel] | None = None,
) -> dict[str, PipelineModel]:
    """Fit candidates concurrently, submitted in order. The first ``at_least`` always finish.

    The rest are skipped after the ``time.monotonic`` deadline, or cancelled ``GRACE_SECONDS`` later.
    If given, ``fitter`` replaces ``Candidate.fit`` and must already be bound to the training data.
    """

    def fit_with_deadline(index: int) -> PipelineModel | None:
        fit = (
            partial(fitter, candidates[index])
            if fitter
            else partial(candidates[index].fit, df)
        )
        if index < at_least:
            return fit()
        before_deadline = time.monotonic() < deadline
        return (
            run_with_deadline(df.sparkSession, deadline + GRACE_SECONDS, fit)
            if before_deadline
            else None
        )

    regressors = map_concurrently(
        df.sparkSession, fit_with_deadline, range(len(candidates))
    )
    return {
        c.name: regressor
        for c, regressor in zip(candidates, regressors)
        if regressor is not None
    }


def with_predictions(
    df: DataFrame, regressors: Mapping[str, PipelineModel]
) -> DataFrame:
    """Add a prediction column named after each regressor. All are computed in a single pass."""
    for name, regressor in regressors.items():
        df = regressor.transform(df).withColumnRenamed(OUTPUT_COLUMN, name)
    return df


def evaluate_predictions(
    scored_df: DataFrame, prediction_columns: Iterable[str]
) -> dict[str, ErrorMetrics]:
    """Compute the MAE and RMSE of each prediction column against the target in a single pass."""
    residuals = {
        name: F.col(quoted(name)) - F.col(TARGET) for name in prediction_columns
    }
    metric_exprs = (
        F.array(mean_absolute(r), root_mean_square(r)) for r in residuals.values()
    )
    return {
        name: ErrorMetrics(*(math.inf if error is None else error for error in metrics))
        for name, metrics in zip(residuals, scored_df.agg(*metric_exprs).first())
    }


def with_leaf_medians(
    tree: DecisionTreeRegressionModel, df: DataFrame
) -> PipelineModel:
    """Wrap a tree in a pipeline that predicts the median target of each leaf."""
    tree = tree.setLeafCol("leaf").setPredictionCol("")
    median = F.percentile_approx(TARGET, 0.5, SKETCH_ACCURACY)
    leaf_medians = dict(tree.transform(df).groupBy("leaf").agg(median).collect())
    medians_sql = ", ".join(
        f"{leaf_medians[leaf]!r}D" for leaf in range(len(leaf_medians))
    )
    statement = f"SELECT * EXCEPT (leaf), array({medians_sql})[int(leaf)] AS {OUTPUT_COLUMN} FROM __THIS__"
    return PipelineModel([tree, SQLTransformer(statement=statement)])
