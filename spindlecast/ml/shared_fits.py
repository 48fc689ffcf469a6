"""Fit multiple candidates on the same data, binning and bootstrap sampling it only once.

The resulting MLlib models are identical to those from ``Candidate.fit``. Boosting falls back to
``Candidate.fit``, because it sums fractional values and those sums are not exact.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import partial

from pyspark import RDD, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindlecast.functions.draws import SEED
from spindlecast.ml import fold_fits, forest_sums
from spindlecast.ml.encoding import TARGET, TREE_INPUT
from spindlecast.ml.forest_draws import draw_bootstrap_samples
from spindlecast.ml.forests import grow_forest
from spindlecast.ml.regressors import (
    OUTPUT_COLUMN,
    SEARCH_SPACES,
    Candidate,
    get_max_bins,
    with_leaf_medians,
)
from spindlecast.ml.sign_trees import Bins

_SUPPORTED_FAMILIES = ("median_tree", "random_forest", "extra_trees")
_MAX_TREES = SEARCH_SPACES["random_forest"]["numTrees"][1]

# Sums are exact for integer targets below this bound, such as day counts.
_TARGET_BOUND = 2**24


class CachingFitter(ExitStack):
    """Fits candidates on encoded rows, caching shared intermediate data until the context exits."""

    def __init__(self, df: DataFrame):
        super().__init__()
        self._rows, self._held, self._locks = df, {}, {}
        is_exact = (F.col(TARGET) % 1 == 0) & (F.abs(TARGET) < _TARGET_BOUND)
        self._count, all_exact = df.agg(F.count("*"), F.every(is_exact)).first()
        self._is_shared = self._count >= fold_fits.MIN_ROWS and all_exact

    def fit(self, candidate: Candidate) -> PipelineModel:
        """Fit a candidate (thread-safe). Unsupported candidates and small tables use ``Candidate.fit``."""
        if not (
            self._is_shared
            and candidate.family in _SUPPORTED_FAMILIES
            and candidate.is_searchable
        ):
            return candidate.fit(self._rows)
        return self._grow(candidate)

    def _grow(self, candidate: Candidate) -> PipelineModel:
        spark, (bins, binned_rdd) = self._rows.sparkSession, self._once(self._binned)
        column_params = {"labelCol": TARGET, "predictionCol": OUTPUT_COLUMN}
        params = (
            candidate.all_settings
            | column_params
            | {"maxBins": get_max_bins(self._rows)}
        )
        if candidate.family == "random_forest":
            resample = partial(forest_sums.resampled, trees=params["numTrees"])
            binned_rdd = binned_rdd.zip(self._once(self._tickets)).map(resample)
        binned_rdd = binned_rdd.coalesce(fold_fits.block_count(spark, self._count))
        with _held(binned_rdd.mapPartitions(forest_sums.joined)) as blocks_rdd:
            forest = grow_forest(spark, blocks_rdd, bins, params)
        if candidate.family == "median_tree":
            return with_leaf_medians(
                forest.trees[0].setFeaturesCol(TREE_INPUT), self._rows
            )
        return PipelineModel([forest])

    def _once[T](self, factory: Callable[[], AbstractContextManager[T]]) -> T:
        """Create and cache a resource on first use. If that fit is cancelled, the next one retries."""
        with self._locks.setdefault(factory.__name__, threading.Lock()):
            if factory.__name__ not in self._held:
                self._held[factory.__name__] = self.enter_context(factory())
            return self._held[factory.__name__]

    @contextmanager
    def _binned(self) -> Iterator[tuple[Bins, RDD]]:
        bins = Bins.fit(self._rows, self._count, SEED)
        arrays_df = self._rows.select(vector_to_array(TREE_INPUT), F.array(TARGET))
        binned_rdd = fold_fits.read_matrices(
            arrays_df, partial(forest_sums.binned, cuts=bins.cuts)
        )
        with _held(
            binned_rdd.map(lambda arrays: forest_sums.Block(*arrays))
        ) as blocks_rdd:
            yield bins, blocks_rdd

    def _tickets(self) -> AbstractContextManager[RDD]:
        bootstrap_df = draw_bootstrap_samples(self._rows, _MAX_TREES, SEED).select(
            F.array("ticket")
        )
        return _held(fold_fits.read_matrices(bootstrap_df, forest_sums.tallied))


@contextmanager
def _held(parts: RDD) -> Iterator[RDD]:
    parts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts.count()
        yield parts
    finally:
        parts.unpersist()
