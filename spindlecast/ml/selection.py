"""Select regressors by their error on held-out drives.

Validation drives are held out only for selection. The selected model is refitted with them included.
"""

import itertools
import math
import time
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.functions.draws import TEST_FRACTION, uniform_draw
from spindlecast.ml.blending import FINALISTS, best_weights, blended, select_greedily
from spindlecast.ml.encoding import TARGET, examples_of
from spindlecast.ml.model import LifetimeModel
from spindlecast.ml.regressors import (
    ENSEMBLE_FAMILIES,
    Candidate,
    ErrorMetrics,
    fit_candidates,
    evaluate_predictions,
    generate_candidates,
    with_predictions,
)
from spindlecast.ml.shared_fits import CachingFitter
from spindlecast.operators.preparation import (
    get_feature_columns,
    is_test,
    is_train,
    get_non_empty_features,
    with_split,
)
from spindlecast.operators.profiling import NULL_THRESHOLD
from spindlecast.schema import LABEL, SERIAL, quoted
from spindlecast.sources.tables import literal_table
from spindlecast.sources.workspace import checkpointed

DEFAULT_CANDIDATES = tuple(itertools.islice(generate_candidates(), 4))

# Fit and evaluate in batches of this size, so query plans do not grow with the candidate count.
CANDIDATES_PER_ROUND = 4

# Minimum relative reduction in the best validation MAE that counts as an improvement.
_MIN_IMPROVEMENT = 0.01

_SPLIT_COLUMNS = (SERIAL, LABEL, "split")
_LEADERBOARD_SCHEMA = (
    "candidate string, validation_mae double, baseline_mae double, position int, "
    "is_best boolean, labelled_rows bigint, feature_count int"
)
_SEARCH_REPORT_SCHEMA = (
    "candidate string, family string, validation_mae double, test_mae double, weight double, "
    "position int"
)


@dataclass
class SearchResult:
    """All candidates tried and their validation errors. Only the top-ranked models are retained."""

    candidates: dict[str, Candidate] = field(default_factory=dict)
    errors: dict[str, ErrorMetrics] = field(default_factory=dict)
    test_errors: dict[str, ErrorMetrics] = field(default_factory=dict)
    finalists: dict[str, PipelineModel] = field(default_factory=dict)

    @property
    def ranking(self) -> list[str]:
        return sorted(self.errors, key=lambda name: (self.errors[name].mae, name))


@dataclass(frozen=True)
class SelectionResult:
    """The search result, the median baseline's errors, and the best model refitted on all rows."""

    race: SearchResult
    baseline: ErrorMetrics
    winner: LifetimeModel

    @property
    def ranking(self) -> list[str]:
        return self.race.ranking

    def leaderboard(self, spark: SparkSession) -> DataFrame:
        """Rank the candidates by validation MAE, with the dataset's row and feature counts."""
        rows = [
            {
                "candidate": name,
                "validation_mae": self.race.errors[name].mae,
                "baseline_mae": self.baseline.mae,
                "position": position,
                "is_best": position == 1,
                "labelled_rows": self.winner.encoding.row_count,
                "feature_count": len(self.winner.encoding.features),
            }
            for position, name in enumerate(self.ranking, 1)
        ]
        return literal_table(spark, rows, _LEADERBOARD_SCHEMA)


def is_validation() -> Column:
    """Hold out 20% of the drives for validation, independently of the train/test split."""
    return uniform_draw(SERIAL, "validation") < TEST_FRACTION


def run_search(
    encoded_df: DataFrame,
    candidates: Iterable[Candidate],
    deadline: float = math.inf,
    patience: float = math.inf,
    test_df: DataFrame | None = None,
) -> SearchResult:
    """Fit and evaluate candidates on encoded rows in batches. The first two always finish.

    The search stops at the ``time.monotonic`` deadline, or after ``patience`` candidates without
    improvement (checked per batch). Errors on ``test_df`` are recorded but do not affect selection.
    """
    if deadline < math.inf:
        # Materialise the cache first, or cancelling one fit could abort work shared by all fits.
        encoded_df.count()
    search = SearchResult()
    best_mae = math.inf
    since_improvement = 0
    train_df = encoded_df.filter(~is_validation())
    validation_df = encoded_df.filter(is_validation())
    with CachingFitter(train_df) as fitter:
        for batch in itertools.batched(candidates, CANDIDATES_PER_ROUND):
            regressors = fit_candidates(
                train_df, batch, deadline, 2 - len(search.errors), fitter.fit
            )
            if not regressors:
                break
            search.candidates |= {candidate.name: candidate for candidate in batch}
            search.errors |= evaluate_predictions(
                with_predictions(validation_df, regressors), regressors
            )
            if test_df is not None:
                search.test_errors |= evaluate_predictions(
                    with_predictions(test_df, regressors), regressors
                )
            regressors |= search.finalists
            search.finalists = {
                name: regressors[name] for name in search.ranking[:FINALISTS]
            }
            previous_mae, best_mae = best_mae, search.errors[search.ranking[0]].mae
            since_improvement = (
                0
                if best_mae < previous_mae * (1 - _MIN_IMPROVEMENT)
                else since_improvement + len(batch)
            )
            if since_improvement >= patience:
                break
    return search


def select_best_regressor(
    df: DataFrame,
    candidates: Iterable[Candidate] = DEFAULT_CANDIDATES,
    time_limit: float = math.inf,
    null_threshold: float = NULL_THRESHOLD,
    patience: float = math.inf,
) -> SelectionResult:
    """Evaluate candidates on a training table and refit the best one on all labelled rows."""
    deadline = time.monotonic() + time_limit
    with examples_of(df, get_feature_columns(df, null_threshold), [SERIAL]) as (
        encoded_df,
        encoding,
    ):
        # Labels are day counts, so the exact median needs only one counter per distinct value.
        median = encoded_df.filter(~is_validation()).select(F.median(TARGET)).scalar()
        baseline_df = encoded_df.filter(is_validation()).withColumn("baseline", median)
        baseline = evaluate_predictions(baseline_df, ["baseline"])["baseline"]
        search = run_search(encoded_df, candidates, deadline, patience)
        best_name = search.ranking[0]
        regressor = search.candidates[best_name].fit(encoded_df)
    metadata = {
        "name": best_name,
        "validation_mae": search.errors[best_name].mae,
        "baseline_mae": baseline.mae,
    }
    return SelectionResult(
        search, baseline, LifetimeModel(encoding, regressor, metadata)
    )


def evaluate_on_holdout(
    df: DataFrame, candidates: Sequence[Candidate] = DEFAULT_CANDIDATES
) -> tuple[LifetimeModel, dict[str, ErrorMetrics], DataFrame]:
    """Select and refit a regressor on the train split, then evaluate it on the test split.

    Returns the selected model, every candidate's test errors, and each labelled row's ``prediction``
    with the error metrics of its split.
    """
    with examples_of(
        with_split(df), get_feature_columns(df), _SPLIT_COLUMNS, learn_from=is_train()
    ) as (encoded_df, encoding):
        best_name = run_search(encoded_df.filter(is_train()), candidates).ranking[0]
        regressors = fit_candidates(encoded_df.filter(is_train()), candidates)
        scored_df = _score(encoded_df, regressors)
    test_errors = evaluate_predictions(scored_df.filter(is_test()), regressors)
    train_errors = evaluate_predictions(scored_df.filter(is_train()), [best_name])
    split_metrics = (
        F.when(is_test(), test_error).otherwise(train_error).alias(f"split_{metric}")
        for metric, test_error, train_error in zip(
            ErrorMetrics._fields, test_errors[best_name], train_errors[best_name]
        )
    )
    predictions_df = scored_df.select(
        *_SPLIT_COLUMNS, F.col(quoted(best_name)).alias("prediction"), *split_metrics
    )
    return (
        LifetimeModel(encoding, regressors[best_name], {"name": best_name}),
        test_errors,
        predictions_df,
    )


def compare_families(
    df: DataFrame, families: Sequence[str] = ENSEMBLE_FAMILIES
) -> DataFrame:
    """Score every labelled row with each family and add the ``best_family`` by test RMSE."""
    candidates = [Candidate(family) for family in families]
    with examples_of(
        with_split(df),
        get_non_empty_features(df),
        _SPLIT_COLUMNS,
        learn_from=is_train(),
    ) as (encoded_df, _):
        scored_df = _score(
            encoded_df, fit_candidates(encoded_df.filter(is_train()), candidates)
        )
    test_errors = evaluate_predictions(scored_df.filter(is_test()), families)
    best_family = min(families, key=lambda family: (test_errors[family].rmse, family))
    return scored_df.drop(TARGET).withColumn("best_family", F.lit(best_family))


def search_and_blend(
    df: DataFrame,
    candidates: Iterable[Candidate],
    time_limit: float,
    patience: float = math.inf,
    blend_steps: int = 8,
) -> tuple[LifetimeModel, DataFrame]:
    """Search candidates, blend the top models on validation drives, and refit the blend's members.

    Returns the blend and a report with one row per candidate and one for the 'blend'. Test drives
    are never used for selection or training, so their errors are unbiased.
    """
    deadline = time.monotonic() + time_limit
    with examples_of(
        with_split(df), get_feature_columns(df), _SPLIT_COLUMNS, learn_from=is_train()
    ) as (encoded_df, encoding):
        train_df = encoded_df.filter(is_train())
        test_df = encoded_df.filter(is_test())
        search = run_search(train_df, candidates, deadline, patience, test_df)
        scored_df = _score(train_df.filter(is_validation()), search.finalists)
        selections = select_greedily(scored_df, list(search.finalists), blend_steps)
        if not selections:
            raise ValueError("too few drives to set some aside for validation")
        weights = best_weights(selections)
        members = [search.candidates[name] for name in weights]
        with CachingFitter(train_df) as fitter:
            blend = blended(
                fit_candidates(train_df, members, fitter=fitter.fit), weights
            )
        test_errors = evaluate_predictions(
            with_predictions(test_df, {"blend": blend}), ["blend"]
        )["blend"]

    report_rows = [
        {
            "candidate": name,
            "family": search.candidates[name].family,
            "validation_mae": search.errors[name].mae,
            "test_mae": search.test_errors[name].mae,
            "weight": weights.get(name, 0.0),
            "position": position,
        }
        for position, name in enumerate(search.ranking, 2)
    ]
    blend_errors = {
        "validation_mae": min(step.error for step in selections),
        "test_mae": test_errors.mae,
    }
    report_rows.insert(
        0, {"candidate": "blend", "family": "blend", **blend_errors, "position": 1}
    )
    model = LifetimeModel(encoding, blend, {"weights": weights})
    return model, literal_table(df.sparkSession, report_rows, _SEARCH_REPORT_SCHEMA)


def _score(encoded_df: DataFrame, regressors: dict[str, PipelineModel]) -> DataFrame:
    scored_df = with_predictions(encoded_df, regressors)
    return checkpointed(
        scored_df.select(*_SPLIT_COLUMNS, TARGET, *map(quoted, regressors))
    )
