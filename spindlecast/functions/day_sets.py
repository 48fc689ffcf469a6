"""Sets of dates encoded as bitmasks, with one long per 64-day block.

Grouping a drive's rows by block instead of by day deduplicates dates in the first aggregation and
reduces the rows in each later shuffle by up to 64x. Bitmasks are merged with bitwise OR, so
duplicate or out-of-order dates do not affect the result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_DAYS = 64


def day_block_index(date: Column | str = "date") -> Column:
    """Return the index of the 64-day block that contains the date."""
    return F.shiftright(F.unix_date(date), 6)


def day_bitmask(date: Column | str = "date") -> Column:
    """Return a bitmask for the date's block with only that date's bit set."""
    return _shift_to_date(date, 1)


def collect_days_where(condition: Column) -> Column:
    """Aggregate a block's rows into a bitmask of dates on which any row meets the condition."""
    return F.bit_or(F.when(condition, day_bitmask()).otherwise(0))


def collect_days() -> Column:
    """Aggregate a block's rows into a bitmask of their dates."""
    return F.bit_or(day_bitmask())


def has_day(mask_col: str, date: Column | str = "date") -> Column:
    """Check whether a bitmask contains ``date``, which must be in the same block."""
    return F.col(mask_col).bitwiseAND(day_bitmask(date)) != 0


def subtract_days(mask_col: str, excluded_mask_col: str) -> Column:
    """Return the set difference of two bitmasks."""
    return F.col(mask_col).bitwiseAND(F.bitwise_not(excluded_mask_col))


def filter_days_from(mask_col: str, date: Column | str = "date") -> Column:
    """Filter a bitmask to days on or after ``date``, which must be in the same block."""
    return F.col(mask_col).bitwiseAND(_shift_to_date(date, -1))


def earliest_day(block_col: str, mask: Column) -> Column:
    """Return the earliest date in a bitmask, or null if it is empty."""
    # Subtracting 1 overflows only when the sign bit (the block's last day) is the only bit set.
    trailing_zeros = F.bit_count(
        F.bitwise_not(mask).bitwiseAND(F.try_subtract(mask, F.lit(1)))
    )
    offset = F.coalesce(trailing_zeros, F.lit(BLOCK_DAYS - 1))
    return F.when(
        mask != 0, F.date_from_unix_date(F.col(block_col) * BLOCK_DAYS + offset)
    )


def latest_day(block_col: str, mask: Column) -> Column:
    """Return the latest date in a bitmask, or null if it is empty."""
    highest_bit = F.length(F.bin(mask)) - 1
    return F.when(
        mask != 0, F.date_from_unix_date(F.col(block_col) * BLOCK_DAYS + highest_bit)
    )


def block_epoch_days(block_col: str) -> Column:
    """Return an array of the block's dates as days since 1970-01-01."""
    start = F.col(block_col) * BLOCK_DAYS
    return F.sequence(start, start + (BLOCK_DAYS - 1))


def _shift_to_date(date: Column | str, bits: int) -> Column:
    offset = F.unix_date(date).bitwiseAND(BLOCK_DAYS - 1)
    return F.call_function("shiftleft", F.lit(bits).cast("long"), offset)
