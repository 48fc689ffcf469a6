"""Row-level validation of telemetry."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlecast.functions.missing import nan_to_null_sql
from spindlecast.operators.drive_days import DRIVE_DAY_KEY, get_tiebreak_columns
from spindlecast.operators.skew import is_hot_key, build_salt, get_salt_bucket_count
from spindlecast.schema import SERIAL, require_columns

VALID = "valid"


def with_verdicts(telemetry: DataFrame) -> DataFrame:
    """Add a ``verdict`` to every row: 'no_serial', 'no_date', 'bad_flag', 'repeated' or 'valid'.

    Among a drive-day's rows that pass the other checks, only the top-ranked row is valid. All rows
    are kept, so map-side aggregation is not possible. To handle skew, rows with hot serials are
    ranked within salt buckets first, and only each bucket's top row is re-ranked in a single task.
    """
    require_columns(telemetry, ("date", SERIAL, "failure"), "telemetry")
    rejection_reason = (
        F.when(F.col(SERIAL).isNull() | (F.trim(SERIAL) == ""), "no_serial")
        .when(F.col("date").isNull(), "no_date")
        .when(F.col("failure").isNull() | ~F.col("failure").isin(0, 1), "bad_flag")
    )
    dtypes = dict(telemetry.dtypes)
    sort_order = [
        F.expr(nan_to_null_sql(name, dtypes[name])).desc()
        for name in get_tiebreak_columns(telemetry)
    ]
    is_hot = is_hot_key(telemetry, SERIAL)
    rows = telemetry.withColumn("verdict", rejection_reason.otherwise(VALID))
    non_skewed = _flag_duplicates(
        rows.filter(~is_hot).repartition(*DRIVE_DAY_KEY), sort_order
    )

    # Set the partition count: duplicates compress so well that AQE would coalesce the partitions.
    repartition_args = (get_salt_bucket_count(rows), *DRIVE_DAY_KEY, "heat")
    salted = rows.filter(is_hot).withColumn("heat", build_salt(rows))
    first_pass = _flag_duplicates(
        salted.repartition(*repartition_args), sort_order, "heat"
    )
    rekeyed = first_pass.withColumn(
        "heat", F.when(F.col("verdict") != VALID, F.col("heat"))
    )
    second_pass = _flag_duplicates(
        rekeyed.repartition(*repartition_args), sort_order, "heat"
    )
    return non_skewed.unionByName(second_pass.drop("heat"))


def build_delivery_report(validated: DataFrame) -> DataFrame:
    """Count total and late-arriving rows per file date and verdict."""
    return validated.groupBy("file_date", "verdict").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("date") < F.col("file_date")).alias("late_rows"),
    )


def _flag_duplicates(
    rows: DataFrame, sort_order: list[Column], *salt_columns: str
) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*DRIVE_DAY_KEY, "verdict", *salt_columns).orderBy(
            *sort_order
        )
    )
    is_duplicate = (F.col("verdict") == VALID) & (rank > 1)
    return rows.withColumn(
        "verdict", F.when(is_duplicate, "repeated").otherwise(F.col("verdict"))
    )
