"""Sample a corpus to match target token distributions over several columns at once.

Tokens are summed per *cell*, a combination of values of the target columns, such as source,
language and topic. Iterative proportional fitting (raking) then scales the cell weights to each
marginal in turn until they converge. A cell's weight, capped at 1, is the sampling probability of
its documents. Sampling is without replacement, so when a class is exhausted, all targets are scaled
up until the token budget is met. All per-document work uses Spark SQL expressions.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.functions.draws import SEED, uniform_draw
from spindlecast.llm.staging import materialize_parquet
from spindlecast.operators.skew import look_up
from spindlecast.schema import quoted
from spindlecast.sources.tables import nested_literal, literal_table
from spindlecast.sources.workspace import scratch_folder

MAX_LOCAL_CELLS = 20_000

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-6
_MAX_WEIGHT = 1e9


@dataclass(frozen=True)
class TemperatureTarget:
    """Weight each class by its token count raised to ``power``: 1 is proportional, 0 is uniform."""

    power: float


type Target = TemperatureTarget | Mapping[str, float]


def count_word_tokens(text: Column | str = "text") -> Column:
    """Count whitespace-separated words, plus an end token so that no document has zero weight."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"\S+"))) + 1


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float,
    derived: Mapping[str, Column] | None = None,
    tokens: Column | None = None,
    seed: int = SEED,
    local_cells: int = MAX_LOCAL_CELLS,
) -> DataFrame:
    """Add ``keep_probability`` and a boolean ``sampled`` flag to every document.

    ``targets`` maps each column to a :class:`TemperatureTarget` or to relative weights by value,
    where unlisted values get zero weight. ``derived`` columns, such as a topic, are added before
    sampling. ``keep_share`` is the approximate fraction of tokens to sample, and ``tokens``
    defaults to :func:`count_word_tokens`.

    Null is treated as its own class. A class too small for its target is kept in full, and the
    shortfall is redistributed proportionally to the others. Sampling hashes ``doc_id``, so it is
    deterministic and rows with the same id get the same random value. Rows with a null id are
    hashed by content. A null or empty text counts as one token, and empty input returns no rows.
    Added columns overwrite existing columns of the same name.
    """
    if not targets or not 0 < keep_share <= 1:
        raise ValueError(
            "give at least one target and a share to keep above 0, up to 1"
        )
    docs = docs.withColumns(dict(derived or {}))
    tokens = F.greatest(count_word_tokens() if tokens is None else tokens, F.lit(0))
    class_keys = [
        _class_key(name).alias(f"class_{axis}") for axis, name in enumerate(targets)
    ]
    axes = range(len(class_keys))
    cell_key = F.concat_ws(",", *(f"class_{axis}" for axis in axes)).alias("cell")

    with scratch_folder(docs.sparkSession, "mixing") as folder:
        token_counts = docs.groupBy(*class_keys).agg(
            F.sum(tokens).cast("double").alias("tokens")
        )
        cells = materialize_parquet(token_counts.select("*", cell_key), folder)
        num_cells, total_tokens = cells.agg(
            F.count("*"), F.zeroifnull(F.sum("tokens"))
        ).first()
        budget, cell_targets = keep_share * total_tokens, cells
        for axis, target in enumerate(targets.values()):
            cell_targets = look_up(
                cell_targets,
                _allocate_token_budget(cells, axis, target, budget),
                f"class_{axis}",
            )
        if num_cells <= local_cells:
            cell_probs = _rake_in_memory(cell_targets, axes, budget, keep_share)
        else:
            cell_probs = _rake_distributed(
                cell_targets, axes, budget, keep_share, folder
            )
        keyed_docs = docs.select(F.struct("*").alias("doc"), *class_keys).select(
            "doc", cell_key
        )
        keyed_docs = look_up(keyed_docs, cell_probs, "cell")

    keep_prob = F.col("keep_probability")
    id_draw, content_draw = (
        uniform_draw(k, "mixing", seed) for k in ("doc.doc_id", F.to_json("doc"))
    )
    passthrough_columns = docs.drop("keep_probability", "sampled").columns
    return keyed_docs.select(
        *(F.col("doc")[name].alias(name) for name in passthrough_columns),
        keep_prob,
        (F.nvl2("doc.doc_id", id_draw, content_draw) < keep_prob).alias("sampled"),
    )


def _class_key(column_name: str) -> Column:
    """Encode a column value as a JSON array, so that null cannot collide with any string."""
    return F.coalesce(
        F.to_json(F.array(F.col(quoted(column_name)).cast("string"))), F.lit("")
    )


def _allocate_token_budget(
    cells: DataFrame, axis: int, target: Target, budget: float
) -> DataFrame:
    """Allocate the token budget across the classes of one column."""
    class_column = f"class_{axis}"
    if isinstance(target, TemperatureTarget):
        class_weight = F.pow(F.sum("tokens"), target.power)
    elif min(target.values(), default=0) < 0:
        raise ValueError("target weights cannot be negative")
    else:
        weight_map = nested_literal(dict(target), "map<string, double>")
        class_weight = F.zeroifnull(
            weight_map[F.from_json(class_column, "array<string>")[0]]
        )
    class_weights = cells.groupBy(class_column).agg(class_weight.alias("claim"))
    total_weight = class_weights.agg(F.sum("claim")).first()[0] or 1
    return class_weights.select(
        class_column, (F.col("claim") * (budget / total_weight)).alias(f"goal_{axis}")
    )


def _rake_in_memory(
    cells: DataFrame, axes: range, budget: float, initial_weight: float
) -> DataFrame:
    """Fit cell weights on the driver to avoid a Spark job per step. ``cells`` must be small."""
    rows = sorted(
        (row.asDict() for row in cells.collect()), key=lambda row: row["cell"]
    )
    marginals = [
        [(row[f"class_{axis}"], row[f"goal_{axis}"]) for row in rows] for axis in axes
    ]
    weights, target_scale = [initial_weight] * len(rows), 1.0
    for _ in range(_MAX_ITERATIONS):
        prev_weights = weights
        for marginal in marginals:
            class_totals = defaultdict(float)
            for (key, _), row, weight in zip(marginal, rows, weights):
                class_totals[key] += row["tokens"] * min(weight, 1)
            weights = [
                min(
                    weight
                    * (
                        target_scale * target_tokens / class_totals[key]
                        if class_totals[key]
                        else 1
                    ),
                    _MAX_WEIGHT,
                )
                for (key, target_tokens), weight in zip(marginal, weights)
            ]
        if all(
            abs(min(old, 1) - min(new, 1)) < _TOLERANCE
            for old, new in zip(prev_weights, weights)
        ):
            break
        expected_tokens = sum(
            row["tokens"] * min(weight, 1) for row, weight in zip(rows, weights)
        )
        target_scale *= budget / expected_tokens if expected_tokens else 1
    cell_probs = [
        {"cell": row["cell"], "keep_probability": min(weight, 1)}
        for row, weight in zip(rows, weights)
    ]
    return literal_table(
        cells.sparkSession, cell_probs, "cell string, keep_probability double"
    )


def _rake_distributed(
    cells: DataFrame, axes: range, budget: float, initial_weight: float, folder: str
) -> DataFrame:
    """Fit cell weights with Spark aggregations and joins, which scales to any number of cells."""
    keep_prob = F.least("weight", F.lit(1.0))
    cells = cells.withColumn("weight", F.lit(float(initial_weight)))
    target_scale = 1.0
    for _ in range(_MAX_ITERATIONS):
        cells = cells.withColumn("before", keep_prob)
        for axis in axes:
            class_column = f"class_{axis}"
            target_tokens = target_scale * F.col(f"goal_{axis}")
            class_totals = cells.groupBy(class_column).agg(
                F.sum(F.col("tokens") * keep_prob).alias("reached")
            )
            scaled_weight = F.col("weight") * F.coalesce(
                F.try_divide(target_tokens, "reached"), F.lit(1.0)
            )
            cells = look_up(cells, class_totals, class_column)
            cells = cells.withColumn(
                "weight", F.least(scaled_weight, F.lit(_MAX_WEIGHT))
            ).drop("reached")
        cells = materialize_parquet(cells, folder)
        max_delta_expr = F.max(F.abs(keep_prob - F.col("before")))
        max_delta, expected_tokens = cells.agg(
            max_delta_expr, F.sum(F.col("tokens") * keep_prob)
        ).first()
        if max_delta < _TOLERANCE:
            break
        target_scale *= budget / expected_tokens if expected_tokens else 1
    return cells.select("cell", keep_prob.alias("keep_probability"))
