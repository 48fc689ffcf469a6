"""Forecast horizons that map days to failure to the quarter in which a replacement is needed."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_MONTH = 30
HORIZON_MONTHS = (3, 6, 9, 12)
QUARTERS = (1, 2, 3, 4)

# Forecast labels for the next four quarters, followed by the label for anything later.
RUSSIAN_LABELS = (
    "0-3 месяца",
    "4-6 месяцев",
    "7-9 месяцев",
    "10-12 месяцев",
    "Более 12 месяцев",
)
ENGLISH_LABELS = (
    "0-3 months",
    "4-6 months",
    "7-9 months",
    "10-12 months",
    "over 12 months",
)


def days_to_quarter(days_col: str) -> Column:
    """Bucket days into quarters 1 to 4 with inclusive upper bounds. Overdue drives map to quarter 1.

    Return null for null, NaN and values beyond the fourth quarter.
    """
    return F.coalesce(
        *(
            F.when(F.col(days_col) <= months * DAYS_PER_MONTH, quarter)
            for quarter, months in zip(QUARTERS, HORIZON_MONTHS)
        )
    )


def interval_label(quarter_col: str, labels: Sequence[str] = RUSSIAN_LABELS) -> Column:
    """Return the label for a quarter from :func:`days_to_quarter`. Null maps to the last label."""
    return F.element_at(
        F.lit(list(labels)), F.coalesce(quarter_col, F.lit(len(labels)))
    )


def to_whole_terabytes(capacity_bytes_col: str) -> Column:
    """Convert a capacity in bytes to decimal terabytes, truncated to an integer."""
    return F.expr(f"{capacity_bytes_col} DIV {10**12}")
