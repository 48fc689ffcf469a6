"""Compute the exact concordance index (C-index) of failure predictions without a self-join.

Of two different times to failure, the earlier has a 0 at the highest bit where they differ. So for
each bit, drives sharing all higher bits form a *group* with an early and a late half, and every
comparable pair spans the two halves of exactly one group. Survivors are the late half of one extra
group. Pair counts per group are then derived from cumulative sums ordered by prediction.

Predictions are range-partitioned to spread a large run over many tasks. Pairs are counted within
each partition first, then across partitions from the partition totals.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spindlecast.functions.missing import is_finite
from spindlecast.operators.accuracy import with_outcomes
from spindlecast.schema import PREDICTION, RUN_KEY, SERIAL
from spindlecast.sources.workspace import checkpointed

_GROUP_KEYS = (*RUN_KEY, "bit", "higher_bits")
_COUNT_COLUMNS = ("drives", "failed_drives", "pairs", "concordant_pairs", "tied_pairs")


def compute_concordance_by_run(
    predictions_df: DataFrame, spells_df: DataFrame
) -> DataFrame:
    """Compute each run's fraction of pairs where the drive that failed first had the lower prediction.

    Each drive counts once, using its minimum finite prediction. Survivors rank after all failed
    drives. Tied predictions count as 0.5, and the result is null for runs with no comparable pairs.
    """
    drives_df = (
        predictions_df.filter(F.col(SERIAL).isNotNull() & is_finite(PREDICTION))
        .groupBy(*RUN_KEY, SERIAL)
        .agg(F.min(PREDICTION).alias(PREDICTION))
    )
    frequencies_df = (
        with_outcomes(drives_df, spells_df)
        .groupBy(*RUN_KEY, PREDICTION, "actual_days")
        .count()
    )
    # Checkpoint to freeze the sampled partition bounds. Equal predictions share a partition.
    frequencies_df = checkpointed(
        frequencies_df.repartitionByRange(*RUN_KEY, PREDICTION).withColumn(
            "range", F.spark_partition_id()
        )
    )
    halves_df = _assign_halves(frequencies_df)
    within_range_df = _count_pairs(halves_df, [*_GROUP_KEYS, "range"], PREDICTION)
    within_range_df = within_range_df.withColumn(
        "pairs", F.col("pairs") + F.col("tied_pairs")
    )
    cross_range_df = _count_pairs(halves_df, list(_GROUP_KEYS), "range").drop(
        "tied_pairs"
    )
    drive_counts_df = frequencies_df.selectExpr(
        *RUN_KEY, "count drives", "nvl2(actual_days, count, 0) failed_drives"
    )

    counts_df = predictions_df.select(*RUN_KEY).distinct()
    for partial_df in (drive_counts_df, within_range_df, cross_range_df):
        counts_df = counts_df.unionByName(partial_df, allowMissingColumns=True)
    concordance = F.try_divide(
        F.col("concordant_pairs") + 0.5 * F.col("tied_pairs"), "pairs"
    )
    totals = (F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
    return (
        counts_df.groupBy(*RUN_KEY).agg(*totals).withColumn("concordance", concordance)
    )


def _assign_halves(frequencies_df: DataFrame) -> DataFrame:
    """Assign drives to the ``early`` or ``late`` half of each group. Bit -1 separates survivors."""
    num_bits = (frequencies_df.agg(F.max("actual_days")).first()[0] or 0).bit_length()
    last_bit = F.when(F.col("actual_days").isNull(), -1).otherwise(num_bits - 1)
    is_late = "if(bit < 0, actual_days IS NULL, shiftright(actual_days, bit) % 2 = 1)"
    return frequencies_df.withColumn(
        "bit", F.explode(F.sequence(F.lit(-1), last_bit))
    ).selectExpr(
        "*",
        "if(bit < 0, 0, shiftright(actual_days, bit + 1)) AS higher_bits",
        f"if({is_late}, 0, count) AS early",
        f"if({is_late}, count, 0) AS late",
    )


def _count_pairs(
    halves_df: DataFrame, partition_columns: list[str], order_column: str
) -> DataFrame:
    """Count early-late pairs that are untied (``pairs``), concordant and tied on ``order_column``."""
    counts_df = halves_df.groupBy(*partition_columns, order_column).agg(
        *(F.sum(c).alias(c) for c in ("early", "late"))
    )
    cumulative_window = Window.partitionBy(*partition_columns).orderBy(order_column)
    early, late = F.col("early"), F.col("late")
    concordant = late * (F.sum(early).over(cumulative_window) - early)
    discordant = early * (F.sum(late).over(cumulative_window) - late)
    return counts_df.select(
        *RUN_KEY,
        (concordant + discordant).alias("pairs"),
        concordant.alias("concordant_pairs"),
        (early * late).alias("tied_pairs"),
    )
