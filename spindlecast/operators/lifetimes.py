"""Lifetime statistics per drive model, computed from spell durations.

Durations are whole days, so a histogram has at most one row per model and calendar day regardless
of the number of spells. Computing the statistics from these histograms avoids sorting the spells.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlecast.operators.profiling import REPORTED_QUANTILES, SKETCH_ACCURACY
from spindlecast.operators.skew import look_up, with_global_row_number
from spindlecast.operators.spells import spell_days
from spindlecast.schema import POWER_ON_HOURS, PREDICTION, SERIAL

RETAINED_FRACTION = 0.9

_MIN_WEIBULL_LENGTHS = 5
_SHAPE_RANGE = (1e-3, 1e20)
_SHAPE_TOLERANCE = 1e-13
_MAX_SHAPE_ITERATIONS = 200


def compute_duration_histogram(spells: DataFrame) -> DataFrame:
    """Count ``spells`` by ``model`` and duration in ``days``."""
    return (
        spells.select("model", spell_days().alias("days"))
        .filter(F.col("days").isNotNull())
        .groupBy("model", "days")
        .agg(F.count("*").alias("spells"))
    )


def compute_trimmed_means(
    spells: DataFrame, fraction: float = RETAINED_FRACTION
) -> DataFrame:
    """Compute each model's ``mean_days`` over the shortest ``fraction`` of spells fleet-wide.

    Ties in duration are broken by model. A model whose spells are all trimmed is omitted.
    """
    # This unpartitioned window has one row per duration, so the date range bounds its size.
    running_window = Window.orderBy("days")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = compute_duration_histogram(spells)
    duration_counts = histogram.groupBy("days").agg(F.sum("spells").alias("spells"))
    quota = F.floor(F.sum("spells").over(full_window) * float(fraction))
    remaining_quotas = duration_counts.select(
        "days",
        (quota - F.sum("spells").over(running_window) + F.col("spells")).alias("room"),
    )

    preceding_count = F.sum("spells").over(
        Window.partitionBy("days").orderBy("model")
    ) - F.col("spells")
    return (
        histogram.join(F.broadcast(remaining_quotas), "days")
        .withColumn("kept", F.least("spells", F.col("room") - preceding_count))
        .filter(F.col("kept") > 0)
        .groupBy("model")
        .agg((F.sum(F.col("kept") * F.col("days")) / F.sum("kept")).alias("mean_days"))
    )


def estimate_trimmed_means(
    spells: DataFrame, fraction: float = RETAINED_FRACTION
) -> DataFrame:
    """Estimate each model's mean duration, trimmed at an approximate fleet-wide quantile."""
    # The approximate quantile is non-deterministic, so collect it once and reuse it as a literal.
    cutoff = spells.agg(
        F.percentile_approx(spell_days(), fraction, SKETCH_ACCURACY)
    ).first()[0]
    cutoff_days = F.lit(cutoff).cast("int")
    retained_days = F.when(spell_days() <= cutoff_days, spell_days())
    return spells.groupBy("model").agg(
        F.count("*").alias("spells"),
        cutoff_days.alias("cutoff_days"),
        F.count(retained_days).alias("kept_spells"),
        F.avg(retained_days).alias("mean_days"),
    )


def rank_by_duration(
    spells: DataFrame, fraction: float = RETAINED_FRACTION
) -> DataFrame:
    """Rank all spells by ascending duration and flag the shortest ``fraction`` as ``kept``."""
    order = ["days", "model", SERIAL, "failure_date"]
    return with_global_row_number(
        spells.withColumn("days", spell_days()), order
    ).withColumn("kept", F.col("row_num") <= F.col("total_rows") * float(fraction))


def compute_percentiles(
    spells: DataFrame, quantile: float = RETAINED_FRACTION
) -> DataFrame:
    """Compute an exact, interpolated quantile of spell duration per model.

    Spark's aggregate keeps one count per distinct duration and combines them before the shuffle.
    """
    return spells.groupBy("model").agg(
        F.count("*").alias("spells"),
        F.percentile(spell_days(), quantile).alias("percentile"),
    )


def estimate_percentiles(spells: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of spell duration per model."""
    quantiles = F.percentile_approx(
        spell_days(), list(REPORTED_QUANTILES.values()), SKETCH_ACCURACY
    )
    return spells.groupBy("model").agg(
        F.count("*").alias("spells"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(REPORTED_QUANTILES)
        ),
    )


def compute_survival_curves(observed_spells: DataFrame) -> DataFrame:
    """Compute each model's Kaplan-Meier curve from ``spells.find_observed_spells`` output."""
    histogram = observed_spells.groupBy("model", "days").agg(
        F.count("*").alias("spells"), F.count_if("failed").alias("failures")
    )
    at_risk_window = Window.partitionBy("model").orderBy(F.desc("days"))
    running_window = Window.partitionBy("model").orderBy("days")
    survival = F.product(1 - F.col("failures") / F.col("at_risk")).over(running_window)
    return (
        histogram.withColumn("at_risk", F.sum("spells").over(at_risk_window))
        .filter(F.col("failures") > 0)
        .select("model", "days", "at_risk", "failures", survival.alias("survival"))
    )


def fit_weibull(spells: DataFrame) -> DataFrame:
    """Fit a Weibull distribution to each model's positive durations by maximum likelihood.

    A ``shape`` below 1 indicates early failures and one above 1 indicates wear-out. Models with
    fewer than five distinct durations are excluded.
    """
    # Normalise durations by the maximum to avoid overflow when raising them to a power.
    histogram = (
        compute_duration_histogram(spells.filter(spell_days() > 0))
        .withColumn("longest", F.max("days").over(Window.partitionBy("model")))
        .withColumn("log_length", F.log(F.col("days") / F.col("longest")))
    )
    model_fits = (
        histogram.groupBy("model", "longest")
        .agg(
            F.sort_array(F.collect_list(F.struct("log_length", "spells"))).alias(
                "lengths"
            ),
            F.sum("spells").alias("spells"),
            (F.sum(F.col("spells") * F.col("log_length")) / F.sum("spells")).alias(
                "mean_log"
            ),
        )
        .filter(F.size("lengths") >= _MIN_WEIBULL_LENGTHS)
        .withColumn("shape", _solve_shape_mle())
    )
    shape = F.col("shape")
    scale = F.col("longest") * F.pow(_power_sum(shape, 0) / F.col("spells"), 1 / shape)
    return model_fits.select(
        "model", "spells", "shape", scale.alias("scale_days")
    ).withColumn("p90_days", F.col("scale_days") * F.pow(math.log(10), 1 / shape))


def predict_baseline_remaining_life(
    daily_telemetry: DataFrame, spells: DataFrame, fraction: float = RETAINED_FRACTION
) -> DataFrame:
    """Predict each drive's remaining days as its model's trimmed mean lifetime minus its age."""
    expected_lifetimes = compute_trimmed_means(spells, fraction).withColumnRenamed(
        "mean_days", "expected_life_days"
    )
    return (
        look_up(daily_telemetry, expected_lifetimes, "model")
        .withColumn("age_days", F.col(POWER_ON_HOURS) / 24)
        .withColumn(PREDICTION, F.col("expected_life_days") - F.col("age_days"))
    )


def _power_sum(shape: Column, log_power: int) -> Column:
    """Sum ``length ** shape * log(length) ** log_power`` over a model's spells."""
    return F.aggregate(
        "lengths",
        F.lit(0.0),
        lambda acc, entry: acc
        + entry.spells
        * F.exp(shape * entry.log_length)
        * F.pow(entry.log_length, log_power),
    )


def _solve_shape_mle() -> Column:
    """Solve for the shape MLE by Newton's method, bisecting when a step leaves the bracket."""

    def build_state(
        low: Column, high: Column, shape: Column, converged: Column
    ) -> Column:
        return F.struct(
            low.alias("low"),
            high.alias("high"),
            shape.alias("shape"),
            converged.alias("converged"),
        )

    def update_state(state: Column, sums: Column) -> Column:
        weighted_log = sums[1] / sums[0]
        residual = weighted_log - 1 / state.shape - F.col("mean_log")
        slope = sums[2] / sums[0] - weighted_log**2 + 1 / state.shape**2
        low = F.when(residual < 0, state.shape).otherwise(state.low)
        high = F.when(residual < 0, state.high).otherwise(state.shape)
        newton_shape = state.shape - residual / slope
        shape = F.when(newton_shape.between(low, high), newton_shape).otherwise(
            F.sqrt(low * high)
        )
        return build_state(
            low, high, shape, F.abs(residual / slope) < _SHAPE_TOLERANCE * state.shape
        )

    def step(state: Column, _: Column) -> Column:
        # Transforming a one-element array binds the sums to a variable, so each is computed once.
        wrapped_sums = F.array(
            F.array(*(_power_sum(state.shape, power) for power in range(3)))
        )
        next_state = F.transform(wrapped_sums, lambda sums: update_state(state, sums))[
            0
        ]
        return F.when(state.converged, state).otherwise(next_state)

    initial_state = build_state(*map(F.lit, (*_SHAPE_RANGE, 1.0, False)))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_SHAPE_ITERATIONS)), initial_state, step
    ).shape
