"""Deterministic sampling based on a hash of a key and a seed.

Unlike ``rand`` and ``randomSplit``, hashing is stable across row orders, file layouts and task
retries. All rows with the same key, including a null key, get the same value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42
TEST_FRACTION = 0.2

_RESOLUTION = 2**53


def uniform_draw(key: Column | str, salt: str, seed: int = SEED) -> Column:
    """Hash each key to a uniform value in [0, 1). Different salts produce independent values."""
    return (
        F.pmod(F.xxhash64(F.lit(f"{salt}:{seed}"), key), F.lit(_RESOLUTION))
        / _RESOLUTION
    )


def assign_split(
    key: Column | str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Assign each key to 'test' with probability ``test_fraction``, otherwise to 'train'."""
    return F.when(uniform_draw(key, "holdout", seed) < test_fraction, "test").otherwise(
        "train"
    )


def assign_fold(
    key: Column | str, num_folds: int, repeat: int = 1, seed: int = SEED
) -> Column:
    """Assign each key to a fold from 0 to ``num_folds - 1``, independently for each repeat."""
    return F.floor(uniform_draw(key, f"fold {repeat}", seed) * num_folds).cast("int")
