"""Encode categorical and numeric features as MLlib vectors, imputing missing values.

Categories in the training data are indexed by descending frequency. The codes are stored in a
lookup table that is joined, never collected. Encoding never uses the label, avoiding target leakage.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from operator import call
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from spindlecast.concurrency import map_concurrently
from spindlecast.functions.missing import finite_or_null_sql
from spindlecast.operators.preparation import MISSING_CATEGORY, as_category
from spindlecast.operators.profiling import SKETCH_ACCURACY
from spindlecast.operators.skew import LookupTable
from spindlecast.schema import ATTRIBUTES, LABEL, quoted
from spindlecast.sources.workspace import cached, checkpointed

TARGET = "target"
TREE_INPUT = "tree_input"
LINEAR_INPUT = "linear_input"
INPUTS = (TREE_INPUT, LINEAR_INPUT)

# Trees use one bin per value of a nominal feature and need more rows than bins. Category codes
# are therefore split into digits in this base, or in a smaller one if there are too few rows.
CODE_BASE = 1024
_ROWS_PER_BIN = 5

_ROWS_PER_TASK = (5_000, 1_000_000)
_BYTES_PER_TASK = 256 * 2**20
_VECTOR_HEADER_BYTES = 80


class FeatureStats(NamedTuple):
    """A numeric feature's outlier clipping bounds and the median used for imputation."""

    low: float
    median: float
    high: float


@dataclass(frozen=True)
class FeatureEncoding:
    """Fitted encoding state for scoring. ``categories`` maps each feature to its cardinality."""

    categories: dict[str, int]
    codes: LookupTable | None
    numbers: dict[str, FeatureStats]
    row_count: int

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> "FeatureEncoding":
        """Fit category codes and compute statistics for each numeric feature."""
        numeric_columns = {
            field.name
            for field in rows.schema
            if isinstance(field.dataType, NumericType)
        }
        numeric = [
            name
            for name in features
            if name in numeric_columns and name not in ATTRIBUTES
        ]
        categorical = [name for name in features if name not in numeric]
        jobs = partial(_fit_category_codes, rows, categorical), partial(
            _compute_feature_stats, rows, numeric
        )
        categorical_result, numeric_result = map_concurrently(
            rows.sparkSession, call, jobs
        )
        return cls(*categorical_result, *numeric_result)

    @classmethod
    def load(cls, spark: SparkSession, path: str, saved: dict) -> "FeatureEncoding":
        """Load an encoding from the codes at ``path`` and the metadata returned by :meth:`save`."""
        numeric_stats = {
            name: FeatureStats(*stats) for name, stats in saved["numbers"].items()
        }
        reader = spark.read.schema("_category bigint, _code int")
        codes = (
            LookupTable(reader.parquet(path), "_category")
            if saved["categories"]
            else None
        )
        return cls(saved["categories"], codes, numeric_stats, saved["row_count"])

    def save(self, path: str) -> dict:
        """Write the codes to a new Parquet table and return JSON-serializable metadata."""
        if self.codes:
            self.codes.answers.write.parquet(path)
        return {
            "categories": self.categories,
            "numbers": self.numbers,
            "row_count": self.row_count,
        }

    @property
    def features(self) -> list[str]:
        return [*self.categories, *self.numbers]

    @property
    def tree_features(self) -> list[str]:
        """Return the source feature name for each element of the tree input vector."""
        return [
            *(name for name in self.categories for _ in self._digits(name)),
            *self.numbers,
        ]

    def row_bytes(self, inputs: Sequence[str] = INPUTS) -> int:
        """Return an upper bound on vector bytes per row. Sparse entries store an index and a value."""
        sizes = {
            TREE_INPUT: 8 * len(self.tree_features),
            LINEAR_INPUT: 12 * (len(self.categories) + 2 * len(self.numbers)),
        }
        return sum(_VECTOR_HEADER_BYTES + sizes[name] for name in inputs)

    def transform(self, table: DataFrame, inputs: Sequence[str] = INPUTS) -> DataFrame:
        """Add input vectors for tree and linear models. Missing columns are treated as null.

        For trees, unseen categories map to the most frequent one. Linear models get sparse one-hot
        categories (all zeros if unseen) and each numeric feature both clipped and log-scaled, since
        counters span many orders of magnitude.
        """
        dtypes = dict(table.dtypes)
        codes = {name: f"_code_{index}" for index, name in enumerate(self.categories)}
        for name, code_col in codes.items():
            category = as_category(name) if name in dtypes else F.lit(MISSING_CATEGORY)
            table = self.codes.onto(
                table.withColumn("_category", _category_key(F.lit(name), category))
            )
            table = table.withColumnRenamed("_code", code_col).drop("_category")
        imputed_exprs = [
            f"coalesce({_numeric_feature_sql(name, dtypes.get(name))}, {stats.median!r}D)"
            for name, stats in self.numbers.items()
        ]
        table = table.withColumn("_numbers", _to_double_array(imputed_exprs))
        if TREE_INPUT in inputs:
            table = table.select("*", self._tree_input(codes))
        if LINEAR_INPUT in inputs:
            table = self._with_linear_input(table, codes)
        return table.drop("_numbers", *codes.values())

    def _digits(self, name: str) -> dict[int, int]:
        """Map the place value of each digit in a feature's codes to that digit's cardinality."""
        base = min(CODE_BASE, max(2, self.row_count // _ROWS_PER_BIN))
        digits, place_value = {}, 1
        while not digits or place_value < self.categories[name]:
            digits[place_value] = min(
                base, math.ceil(self.categories[name] / place_value)
            )
            place_value *= base
        return digits

    def _tree_input(self, codes: dict[str, str]) -> Column:
        digits, nominal = [], []
        for name, code_col in codes.items():
            for place_value, cardinality in self._digits(name).items():
                nominal.append(
                    {
                        "idx": len(digits),
                        "name": f"{name}/{place_value}",
                        "num_vals": cardinality,
                    }
                )
                digits.append(
                    f"zeroifnull({code_col}) DIV {place_value} % {cardinality}"
                )
        ml_attr = {"num_attrs": len(self.tree_features)}
        if nominal:
            ml_attr["attrs"] = {"nominal": nominal}
        return _to_vector(
            F.concat(_to_double_array(digits), "_numbers"), TREE_INPUT, ml_attr
        )

    def _with_linear_input(self, table: DataFrame, codes: dict[str, str]) -> DataFrame:
        scaled = []
        for index, (low, _, high) in enumerate(self.numbers.values()):
            clipped = (
                f"least(greatest(_numbers[{index}], {low!r}D), {high!r}D) - ({low!r}D)"
            )
            scaled += [clipped, f"log1p({clipped})"]
        if not codes:
            ml_attr = {"num_attrs": len(scaled)}
            return table.select(
                "*", _to_vector(_to_double_array(scaled), LINEAR_INPUT, ml_attr)
            )
        indices = [
            F.coalesce(codes[name], F.lit(cardinality)).alias(
                f"{codes[name]}_index",
                metadata={"ml_attr": {"type": "nominal", "num_vals": cardinality}},
            )
            for name, cardinality in self.categories.items()
        ]
        index_cols, one_hot_cols = (
            [f"{code_col}_{suffix}" for code_col in codes.values()]
            for suffix in ("index", "hot")
        )
        numeric_vector = _to_vector(
            _to_double_array(scaled), "_scaled", {"num_attrs": len(scaled)}
        )
        table = table.select("*", numeric_vector, *indices)
        # Cardinalities come from the column metadata, so this fit does not scan the data.
        encoder = OneHotEncoder(
            inputCols=index_cols, outputCols=one_hot_cols, handleInvalid="keep"
        )
        encoder_model = encoder.fit(table)
        input_cols = [*one_hot_cols, "_scaled"] if scaled else one_hot_cols
        assembler = VectorAssembler(inputCols=input_cols, outputCol=LINEAR_INPUT)
        return assembler.transform(encoder_model.transform(table)).drop(
            "_scaled", *index_cols, *one_hot_cols
        )


class EncodedDataset(NamedTuple):
    """Encoded rows that can be reused across fits, and the encoding that produced them."""

    rows: DataFrame
    encoding: FeatureEncoding


@contextmanager
def examples_of(
    table: DataFrame,
    features: Sequence[str],
    keep: Sequence[str] = (),
    label: str = LABEL,
    learn_from: Column | None = None,
    inputs: Sequence[str] = INPUTS,
) -> Iterator[EncodedDataset]:
    """Encode a table's labelled rows and cache them for the duration of the context.

    The encoding is fitted only on rows matching ``learn_from`` to prevent leakage from held-out
    rows. The columns in ``keep`` are passed through alongside the target and the ``inputs``.
    """
    labelled_df = table.filter(F.col(label).isNotNull()).selectExpr(
        *map(quoted, dict.fromkeys([*keep, *features])),
        f"double({quoted(label)}) AS {TARGET}",
    )
    encoding = FeatureEncoding.fit(
        labelled_df if learn_from is None else labelled_df.filter(learn_from), features
    )
    if not features or not encoding.row_count:
        raise ValueError("nothing to learn from: no usable feature or no labelled row")

    num_tasks = _choose_task_count(
        encoding, inputs, table.sparkSession.sparkContext.defaultParallelism
    )
    encoded_df = encoding.transform(labelled_df.repartition(num_tasks), inputs)
    with cached(encoded_df.select(*keep, TARGET, *inputs)) as cached_df:
        yield EncodedDataset(cached_df, encoding)


def count_categories(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per ``feature`` and ``category`` for the given columns."""
    pairs = (
        F.struct(F.lit(c).alias("feature"), as_category(c).alias("category"))
        for c in columns
    )
    return rows.select(F.inline(F.array(*pairs))).groupBy("feature", "category").count()


def _choose_task_count(
    encoding: FeatureEncoding, inputs: Sequence[str], cores: int
) -> int:
    """Choose a task count for the many short tree-fitting jobs: bounded task sizes, full waves."""
    max_tasks, min_tasks = (
        math.ceil(encoding.row_count / size) for size in _ROWS_PER_TASK
    )
    tasks_by_bytes = math.ceil(
        encoding.row_count * encoding.row_bytes(inputs) / _BYTES_PER_TASK
    )
    num_tasks = max(min_tasks, tasks_by_bytes, min(max_tasks, cores))
    return num_tasks if num_tasks <= cores else cores * math.ceil(num_tasks / cores)


def _fit_category_codes(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, int], LookupTable | None]:
    if not columns:
        return {}, None
    # The window holds one row per category; a linear model needs that many coefficients anyway.
    frequency_window = Window.partitionBy("feature").orderBy(
        F.desc("count"), "_category"
    )
    counts_df = count_categories(rows, columns).withColumn(
        "_category", _category_key("feature", "category")
    )
    code = F.row_number().over(frequency_window) - 1
    codes_df = checkpointed(
        counts_df.select("feature", "_category", code.alias("_code"))
    )
    cardinalities = dict(codes_df.groupBy("feature").count().collect())
    codes = LookupTable(codes_df.drop("feature"), "_category")
    return {name: cardinalities.get(name, 0) for name in columns}, codes


def _compute_feature_stats(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[dict[str, FeatureStats], int]:
    dtypes = dict(rows.dtypes)
    # Project first: projections use codegen, whereas percentile_approx arguments are interpreted.
    numeric_df = rows.selectExpr(
        *(
            f"{_numeric_feature_sql(name, dtypes[name])} AS _{index}"
            for index, name in enumerate(columns)
        )
    )
    percentile_exprs = (
        f"percentile_approx({name}, array(0.005D, 0.5D, 0.995D), {SKETCH_ACCURACY})"
        for name in numeric_df.columns
    )
    row_count, *percentiles = numeric_df.selectExpr(
        "count(*)", *percentile_exprs
    ).first()
    return {
        name: FeatureStats(*(p or (0.0, 0.0, 0.0)))
        for name, p in zip(columns, percentiles)
    }, row_count


def _numeric_feature_sql(name: str, sql_type: str | None) -> str:
    """Return SQL that casts a column to a finite double or null, with minimal generated code.

    Codegen puts all features in one method, and the JVM does not JIT-compile oversized methods.
    """
    if sql_type is None:
        return "NULL"
    value = f"double({quoted(name)})"
    if sql_type in ("double", "float"):
        # x - x is NaN when x is infinite and 0 when x is finite.
        return f"nanvl({value} - ({value} - {value}), NULL)"
    return (
        value
        if sql_type in ("bigint", "int", "smallint", "tinyint")
        else finite_or_null_sql(name)
    )


def _category_key(feature: Column | str, category: Column | str) -> Column:
    return F.xxhash64(feature, category)


def _to_double_array(exprs: Sequence[str]) -> Column:
    return F.expr(f"CAST(array({', '.join(exprs)}) AS array<double>)")


def _to_vector(values: Column, name: str, ml_attr: dict) -> Column:
    return array_to_vector(values).alias(name, metadata={"ml_attr": ml_attr})
