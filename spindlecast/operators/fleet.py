"""Fleet metrics over time: size, arrivals, departures and failure rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlecast.functions.day_sets import (
    day_block_index,
    block_epoch_days,
    subtract_days,
    collect_days,
    collect_days_where,
    has_day,
    latest_day,
)
from spindlecast.operators.drive_days import (
    drop_null_keys,
    latest_date_subquery,
    is_failure,
)
from spindlecast.operators.spells import aggregate_daily_status, to_status_log
from spindlecast.schema import SERIAL

DAYS_PER_YEAR = 365

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def compute_failure_rates(telemetry: DataFrame) -> DataFrame:
    """Compute the annualised failure rate (failures per drive-year) by model and quarter."""
    daily_status = aggregate_daily_status(to_status_log(telemetry))
    return daily_status.groupBy(
        "model", F.trunc("date", "quarter").alias("quarter_start")
    ).agg(
        F.count_distinct(SERIAL).alias("drives"),
        F.count("*").alias("drive_day_count"),
        F.count_if("failed").alias("failures"),
        (DAYS_PER_YEAR * F.count_if("failed") / F.count("*")).alias("annual_rate"),
    )


def estimate_fleet_sizes(telemetry: DataFrame) -> DataFrame:
    """Estimate distinct drives per model and month. A null model or month marks a total row.

    HyperLogLog sketches are built once per model and month, then merged for the totals.
    """
    # Hash the serials first, because the sketch ignores empty strings.
    monthly_sketches = (
        drop_null_keys(telemetry)
        .filter(F.col("model").isNotNull())
        .groupBy("model", F.trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64(SERIAL), _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    return monthly_sketches.cube("model", "month").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("drives"),
    )


def classify_drive_outcomes(telemetry: DataFrame) -> DataFrame:
    """Classify each drive as 'failed', 'running' or 'vanished', and report its data anomalies."""
    valid_df = drop_null_keys(telemetry)
    failure_date = F.when(is_failure(), F.col("date"))
    block_stats = valid_df.groupBy(SERIAL, day_block_index().alias("block")).agg(
        collect_days().alias("seen"),
        collect_days_where(is_failure()).alias("failed"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min(failure_date).alias("first_failure"),
        F.max(failure_date).alias("last_failure"),
    )
    first_date = F.min("first_date")
    last_date = F.max("last_date")
    last_healthy = F.max(latest_day("block", subtract_days("seen", "failed")))
    drive_stats = block_stats.groupBy(SERIAL).agg(
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        (F.datediff(last_date, first_date) + 1 - F.sum(F.bit_count("seen"))).alias(
            "missing_days"
        ),
        F.sum(F.bit_count("failed")).alias("failed_days"),
        F.max("last_failure").alias("last_failure"),
        (last_healthy > F.min("first_failure")).eqNullSafe(True).alias("returned"),
    )
    attribute_counts = (
        valid_df.select(SERIAL, "model", "capacity_bytes")
        .distinct()
        .groupBy(SERIAL)
        .agg(
            F.count_distinct("model").alias("model_count"),
            F.count_distinct("capacity_bytes").alias("capacity_count"),
        )
    )
    outcome = (
        F.when(F.col("last_failure") == F.col("last_date"), "failed")
        .when(F.col("last_date") == latest_date_subquery(telemetry), "running")
        .otherwise("vanished")
    )
    return drive_stats.join(attribute_counts, SERIAL).select(
        SERIAL,
        "first_date",
        "last_date",
        "missing_days",
        "failed_days",
        outcome.alias("outcome"),
        "returned",
        "model_count",
        "capacity_count",
    )


def compute_daily_inventory(telemetry: DataFrame) -> DataFrame:
    """Compute inventory per model and calendar day, using each drive's first-seen model."""
    valid_df = drop_null_keys(telemetry)
    drive_window = Window.partitionBy(SERIAL)
    arrival = F.struct((-F.unix_date("date")).alias("earliness"), "model")
    block_stats = (
        valid_df.groupBy(SERIAL, day_block_index().alias("block"))
        .agg(
            collect_days().alias("seen"),
            collect_days_where(is_failure()).alias("failed"),
            F.max(arrival).alias("arrival"),
            F.max("date").alias("last_date"),
        )
        .withColumns(
            {name: F.max(name).over(drive_window) for name in ("arrival", "last_date")}
        )
    )
    events = (
        block_stats.withColumn("day", F.explode(block_epoch_days("block")))
        .withColumn("date", F.date_from_unix_date("day"))
        .filter(has_day("seen"))
        .groupBy(
            F.col("arrival.model").alias("model"), F.col("date").alias("event_date")
        )
        .agg(
            F.count("*").alias("reporting"),
            F.count_if(has_day("failed")).alias("failures"),
            F.count_if(F.col("day") == -F.col("arrival.earliness")).alias("arrivals"),
            F.count_if(F.col("date") == F.col("last_date")).alias("last_seen"),
        )
    )

    # Fill date gaps: extend each row up to the next event, and the first back to the period start.
    period = valid_df.selectExpr(
        "struct(min(date) AS start, max(date) AS end)"
    ).scalar()
    event_window = Window.partitionBy("model").orderBy("event_date")
    covered_dates = F.sequence(
        F.when(F.row_number().over(event_window) == 1, period.start).otherwise(
            F.col("event_date")
        ),
        F.coalesce(F.date_sub(F.lead("event_date").over(event_window), 1), period.end),
    )
    is_event_date = F.col("date") == F.col("event_date")
    metrics = ("reporting", "failures", "arrivals", "last_seen")
    daily_counts = (
        events.withColumn("covered", covered_dates)
        .withColumn("date", F.explode("covered"))
        .withColumns(
            {name: F.when(is_event_date, F.col(name)).otherwise(0) for name in metrics}
        )
    )
    running_window = Window.partitionBy("model").orderBy("date")
    net_arrivals = F.sum(F.col("arrivals") - F.col("last_seen")).over(running_window)
    return daily_counts.select(
        "model",
        "date",
        "reporting",
        "failures",
        "arrivals",
        F.lag("last_seen", default=0).over(running_window).alias("departures"),
        (net_arrivals + F.col("last_seen")).alias("in_service"),
    )
