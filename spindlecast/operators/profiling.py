"""Data profiling: table sizes, missing values and value distributions."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlecast.functions.missing import nan_to_null_sql
from spindlecast.operators.skew import with_global_row_number
from spindlecast.schema import COMMON_READINGS, quoted, get_reading_columns

NULL_THRESHOLD = 0.5

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000
REPORTED_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size has a rank error of about 0.2%.
_KLL_SIZE = 1600


def drop_empty_smart_columns(table: DataFrame) -> DataFrame:
    """Drop uncommon SMART columns that are entirely empty.

    Most fleets report none of them. A single pushed-down filter detects this from Parquet's null
    counts without reading the columns; per-column counts are computed only for matching rows.
    """
    uncommon_columns = [
        name for name in get_reading_columns(table) if name not in COMMON_READINGS
    ]
    if not uncommon_columns:
        return table
    populated_df = table.filter(
        _build_balanced_or([f"{name} IS NOT NULL" for name in uncommon_columns])
    )
    empty_columns = set(uncommon_columns)
    if not populated_df.isEmpty():
        counts = populated_df.select(
            count_non_missing(table, uncommon_columns)
        ).first()[0]
        empty_columns = {
            name for name, count in zip(uncommon_columns, counts) if count == 0
        }
    return table.selectExpr(
        *(quoted(name) for name in table.columns if name not in empty_columns)
    )


def count_non_missing(table: DataFrame, columns: Sequence[str]) -> Column:
    """Build an array aggregate with each column's count of non-null, non-NaN values."""
    types = dict(table.dtypes)
    counts = (
        f"count({nan_to_null_sql(c, types[c])})" if c in types else "0L"
        for c in columns
    )
    return F.expr(f"array({', '.join(counts)})").cast("array<bigint>")


def profile_completeness(table: DataFrame) -> DataFrame:
    """Return each column's ``position`` and ``filled_rows``, with the table's ``row_count``."""
    pruned_df = drop_empty_smart_columns(table)
    totals = pruned_df.agg(
        F.count("*").alias("row_count"),
        count_non_missing(pruned_df, table.columns).alias("filled"),
    )
    return totals.select("row_count", F.posexplode("filled")).select(
        _name_at(table.columns, "pos").alias("column_name"),
        (F.col("pos") + 1).alias("position"),
        "row_count",
        F.col("col").alias("filled_rows"),
    )


def profile_nulls(table: DataFrame) -> DataFrame:
    """Return the count and fraction of null or NaN values in each column."""
    null_count = F.col("row_count") - F.col("filled_rows")
    return profile_completeness(table).select(
        "column_name",
        "position",
        null_count.alias("null_count"),
        F.try_divide(null_count, "row_count").alias("null_fraction"),
    )


def get_dense_columns(table: DataFrame, threshold: float = NULL_THRESHOLD) -> list[str]:
    """List the columns whose fraction of null or NaN values is strictly below the threshold."""
    pruned_df = drop_empty_smart_columns(table)
    row_count, non_missing_counts = pruned_df.agg(
        F.count("*"), count_non_missing(pruned_df, pruned_df.columns)
    ).first()
    return [
        name
        for name, count in zip(pruned_df.columns, non_missing_counts)
        if count and (row_count - count) / row_count < threshold
    ]


def compute_coverage_by_model(
    telemetry: DataFrame, threshold: float = NULL_THRESHOLD
) -> DataFrame:
    """Compare each SMART column's per-model and fleet-wide null fractions with the threshold."""
    reading_columns = get_reading_columns(telemetry)
    model_counts = telemetry.groupBy("model").agg(
        F.count("*").alias("row_count"),
        count_non_missing(telemetry, reading_columns).alias("filled"),
    )
    # Summing the per-model counts lets Spark reuse their shuffle instead of scanning again.
    fleet_exprs = (
        f"sum(row_count - filled[{i}]) / sum(row_count)"
        for i in range(len(reading_columns))
    )
    fleet_null_fractions = model_counts.selectExpr(
        f"array({', '.join(fleet_exprs)})"
    ).scalar()
    null_fraction = (F.col("row_count") - F.col("col")) / F.col("row_count")
    return model_counts.select("model", "row_count", F.posexplode("filled")).select(
        "model",
        _name_at(reading_columns, "pos").alias("column_name"),
        "row_count",
        null_fraction.alias("null_fraction"),
        (null_fraction < threshold).alias("kept_for_model"),
        (F.get(fleet_null_fractions, "pos") < threshold).alias("kept_for_fleet"),
    )


def estimate_counter_quantiles(telemetry: DataFrame) -> DataFrame:
    """Estimate quantiles of every raw counter per model in a single pass.

    KLL sketches store 64-bit counters without precision loss, and build several times faster than
    the summaries used by ``percentile_approx``.
    """
    counter_exprs = (
        f"""struct('{name}' AS column_name, count({name}) AS readings,
            min({name}) AS min_value, max({name}) AS max_value,
            kll_sketch_agg_bigint({name}, {_KLL_SIZE}) AS sketch)"""
        for name in get_reading_columns(telemetry)
        if name.endswith("_raw")
    )
    quantile_exprs = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(quantile))
        for name, quantile in REPORTED_QUANTILES.items()
    }
    return (
        telemetry.groupBy("model")
        .agg(F.expr(f"array({', '.join(counter_exprs)})").alias("counters"))
        .select("model", F.inline("counters"))
        .filter(F.col("readings") > 0)
        .withColumns(quantile_exprs)
        .drop("sketch")
    )


def value_counts(table: DataFrame, column: str) -> DataFrame:
    """Count each non-null value and rank the values by descending frequency."""
    counts = (
        table.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
    return with_global_row_number(counts, [F.desc("row_count"), column]).select(
        column, "row_count", F.col("row_num").alias("position")
    )


def get_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, column count and column names of each table."""
    return reduce(
        DataFrame.unionByName,
        (
            table.select(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.lit(len(table.columns)).alias("column_count"),
                F.lit(",".join(table.columns)).alias("column_names"),
            )
            for name, table in tables.items()
        ),
    )


def preview(table: DataFrame, columns: Sequence[str], limit: int = 5) -> DataFrame:
    """Return the first rows sorted by ``columns``, nulls last. Each task keeps at most ``limit``."""
    order = [F.asc_nulls_last(name) for name in columns]
    top_df = table.select(*columns).orderBy(*order).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), *columns
    )


def _name_at(names: Sequence[str], index_column: str) -> Column:
    return F.get(F.split(F.lit("\n".join(names)), "\n"), index_column)


def _build_balanced_or(conditions: Sequence[str]) -> str:
    """Join conditions with OR as a balanced tree; a chain of hundreds would overflow the stack."""
    if len(conditions) == 1:
        return conditions[0]
    mid = len(conditions) // 2
    return f"({_build_balanced_or(conditions[:mid])} OR {_build_balanced_or(conditions[mid:])})"
