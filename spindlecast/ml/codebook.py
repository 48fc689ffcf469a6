"""Encode categories and impute missing values to produce numeric input for external models.

The code lookup table grows with the data, so it is joined and never collected to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlecast.ml.encoding import FeatureEncoding, count_categories
from spindlecast.operators.preparation import as_category
from spindlecast.operators.profiling import NULL_THRESHOLD, get_dense_columns
from spindlecast.operators.skew import look_up, with_global_row_number
from spindlecast.schema import get_reading_columns
from spindlecast.sources.commit_table import CommitTable

UNKNOWN_CODE = 0

_PREFIXES = {"model": "model", "capacity_bytes": "capacity"}
_CODES_SCHEMA = "feature string, category string, code int"


@dataclass(frozen=True)
class Codebook:
    """Codes for known drive models and capacities, and fill values for dense reading columns."""

    codes: DataFrame
    fillers: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, null_threshold: float = NULL_THRESHOLD) -> "Codebook":
        """Index the training categories from 1, and use the column medians as fill values."""
        reading_cols = get_dense_columns(
            df.selectExpr(*get_reading_columns(df)), null_threshold
        )
        numeric_stats = FeatureEncoding.fit(df, reading_cols).numbers
        codes = with_global_row_number(
            count_categories(df, list(_PREFIXES)), ["feature", "category"]
        )
        return cls(
            codes.selectExpr("feature", "category", "int(row_num) AS code"),
            {name: stats.median for name, stats in numeric_stats.items()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebook":
        table = CommitTable(spark, path, _CODES_SCHEMA)
        if not table.exists():
            raise FileNotFoundError(f"no codebook is saved at {path}")
        return cls(table.read(), table.latest().note)

    def save(self, path: str) -> None:
        """Commit the codes and fill values together as one new table version."""
        CommitTable(self.codes.sparkSession, path).replace(
            self.codes, note=self.fillers
        )

    def encode(self, df: DataFrame, key: str) -> DataFrame:
        """Return each row's categories, their codes and an imputed ``readings`` array."""
        input_cols = set(df.columns)
        value_exprs = {
            name: f"nanvl(double({name}), NULL)" if name in input_cols else "NULL"
            for name in self.fillers
        }
        imputed_sql = ", ".join(
            f"coalesce({value_exprs[c]}, {v!r}D)" for c, v in self.fillers.items()
        )
        is_null_sql = ", ".join(f"{expr} IS NULL" for expr in value_exprs.values())
        encoded_df = df.select(
            key,
            *(as_category(name).alias(name) for name in _PREFIXES),
            F.expr(f"CAST(array({imputed_sql}) AS array<double>)").alias("readings"),
            F.lit(len(self.fillers)).alias("reading_count"),
            F.expr(
                f"size(array_remove(array(false, {is_null_sql or 'false'}), false)) AS filled_count"
            ),
        )
        for name, prefix in _PREFIXES.items():
            codes = self.codes.filter(F.col("feature") == name).select(
                F.col("category").alias(name), F.col("code").alias(f"{prefix}_code")
            )
            encoded_df = look_up(encoded_df, codes, name)
        return encoded_df.select(
            key,
            *_PREFIXES,
            *(
                F.col(f"{p}_code").isNotNull().alias(f"{p}_known")
                for p in _PREFIXES.values()
            ),
            *(
                F.coalesce(f"{p}_code", F.lit(UNKNOWN_CODE)).alias(f"{p}_code")
                for p in _PREFIXES.values()
            ),
            *("readings", "reading_count", "filled_count"),
        )
