"""Plan spare drive inventory, accounting for uncertainty in failure rates.

Each model's daily failure rate has a gamma prior centred on the fleet-wide rate, updated with the
model's own history. Failures during the lead time then follow a negative binomial distribution.
Models with little history shrink towards the fleet rate and get a wide safety margin; models with
a long history use their own rate and get a narrow one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.operators.fleet import DAYS_PER_YEAR
from spindlecast.operators.spells import aggregate_daily_status, to_status_log
from spindlecast.sources.workspace import checkpointed

# Lower and upper bounds on the prior's shape, expressed as a pseudo-count of failures.
_PRIOR_FAILURES = (0.5, 10.0)


def plan_spares_from_telemetry(
    telemetry: DataFrame,
    day_df: DataFrame,
    lead_days: int = 90,
    service_level: float = 0.95,
) -> DataFrame:
    """Plan spares for each drive model in ``day_df`` using historical telemetry."""
    history = (
        aggregate_daily_status(to_status_log(telemetry))
        .groupBy("model")
        .agg(
            F.count("*").alias("drive_day_count"),
            F.count_if("failed").alias("failures"),
        )
    )
    in_service = (
        day_df.dropna(subset="model").groupBy("model").agg(F.count("*").alias("drives"))
    )
    return plan_spares(in_service, checkpointed(history), lead_days, service_level)


def plan_spares(
    in_service: DataFrame,
    history: DataFrame,
    lead_days: int = 90,
    service_level: float = 0.95,
) -> DataFrame:
    """Return the minimum ``spares`` that cover ``lead_days`` with probability >= ``service_level``.

    ``in_service`` has each model's ``drives``, and ``history`` has its ``drive_day_count`` and
    ``failures``. The estimates are null if there is no history for any model.
    """
    if not 0 < service_level < 1:
        raise ValueError("the service level must lie between 0 and 1")
    prior_failures, prior_days = _estimate_prior(history)
    models = in_service.join(history, "model", "left").fillna(
        0, ["drive_day_count", "failures"]
    )
    failures = F.col("failures") + prior_failures
    days = F.col("drive_day_count") + F.lit(prior_days).cast("double")
    exposure_ratio = F.col("drives") * lead_days / days
    return models.select(
        "model",
        "drives",
        "drive_day_count",
        (DAYS_PER_YEAR * failures / days).alias("annual_rate"),
        (failures * exposure_ratio).alias("expected_failures"),
        _negative_binomial_quantile(failures, exposure_ratio, service_level).alias(
            "spares"
        ),
    )


def _estimate_prior(history: DataFrame) -> tuple[float, float | None]:
    """Estimate the prior's (failures, days) pseudo-counts from overdispersion across models."""
    failures, days = history.selectExpr(
        "sum(failures) + 0.5D", "sum(drive_day_count)"
    ).first()
    min_shape, max_shape = _PRIOR_FAILURES
    if not days:
        return min_shape, None
    observed = F.col("failures")
    expected = F.col("drive_day_count") * (failures / days)
    # Beyond a few expected failures, more history says little about between-model variance.
    weight = (2 + expected) ** -2
    dispersion = F.sum(weight * ((observed - expected) ** 2 - observed)) / F.sum(
        weight * expected**2
    )
    relative_variance = max(history.agg(dispersion).first()[0], 1 / max_shape)
    # Cap the prior's strength at the number of failures the fleet rate was estimated from.
    shape = max(min_shape, min(1 / relative_variance, failures))
    return shape, shape * days / failures


def _negative_binomial_quantile(shape: Column, scale: Column, level: float) -> Column:
    """Find the quantile by summing the PMF, computing each term in log space to avoid underflow."""
    # Cantelli's inequality gives an upper bound on the quantile.
    upper_bound = shape * scale + F.sqrt(
        shape * scale * (1 + scale) * level / (1 - level)
    )

    def build_accumulator(log_pmf: Column, cdf: Column, spares: Column) -> Column:
        return F.struct(
            log_pmf.alias("log"), cdf.alias("covered"), spares.alias("spares")
        )

    def accumulate(acc: Column, count: Column) -> Column:
        cdf = acc["covered"] + F.exp(acc["log"])
        log_pmf_ratio = F.log((shape + count) / (count + 1) * scale / (1 + scale))
        spares = F.when(cdf < level, count + 1).otherwise(acc["spares"])
        return build_accumulator(acc["log"] + log_pmf_ratio, cdf, spares)

    initial = build_accumulator(
        -shape * F.log1p(scale), F.lit(0.0), F.lit(0).cast("bigint")
    )
    return F.aggregate(F.sequence(F.lit(0), F.ceil(upper_bound)), initial, accumulate)[
        "spares"
    ]
