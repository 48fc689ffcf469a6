"""Missing-value helpers that treat NaN as null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.schema import quoted


def nan_to_null_sql(col_name: str, sql_type: str) -> str:
    """Build SQL that replaces NaN with null in a column.

    Wide tables are projected with SQL strings, which need only one JVM call per column.
    """
    if sql_type in ("double", "float"):
        return f"nanvl({quoted(col_name)}, CAST(NULL AS {sql_type}))"
    return quoted(col_name)


def finite_or_null_sql(col_name: str) -> str:
    """Build SQL that casts a column to double. Non-numeric and non-finite values become null."""
    value_sql = f"try_cast({quoted(col_name)} AS double)"
    return f"if(abs({value_sql}) < double('Infinity'), {value_sql}, NULL)"


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all columns. Spark would otherwise sort NaN above every number."""
    return df.selectExpr(
        *(
            f"{nan_to_null_sql(name, sql_type)} AS {quoted(name)}"
            for name, sql_type in df.dtypes
        )
    )


def is_finite(col_name: str) -> Column:
    """Check whether a value is finite. Return null for null, and false for NaN or infinity."""
    return F.abs(col_name) < float("inf")
