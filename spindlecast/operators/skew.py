"""Joins and global row numbering that stay distributed under data skew."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindlecast.schema import quoted
from spindlecast.sources.workspace import checkpointed

MAX_BROADCAST_BYTES = 32 * 2**20

_MAX_SALT_BUCKETS = 1000
_MIN_HOT_ROWS = 5000
_SAMPLE_SHARE = 0.01

# Bloom filter size in 64-bit words: enough for a few million keys, yet small enough to broadcast.
_FILTER_WORDS = 2**19


def get_salt_bucket_count(table: DataFrame) -> int:
    """Return the number of salt buckets per hot key."""
    return min(
        _MAX_SALT_BUCKETS, 4 * table.sparkSession.sparkContext.defaultParallelism
    )


def build_salt(table: DataFrame) -> Column:
    """Build a salt by hashing the row's values, plus its input partition ID to spread duplicates.

    Unlike a random salt, it is deterministic across task retries.
    """
    hash_args = "".join(
        f", {quoted(name)}" for name, dtype in table.dtypes if "map<" not in dtype
    )
    return F.pmod(
        F.expr(f"hash(spark_partition_id(){hash_args})"),
        F.lit(get_salt_bucket_count(table)),
    )


def is_hot_key(table: DataFrame, key: str) -> Column:
    """Build a predicate for null keys and up to :func:`get_salt_bucket_count` most frequent keys.

    Frequencies are estimated from a sample of the key column. The predicate only affects
    partitioning, so a wrong estimate can hurt performance but never changes a result.
    """
    hot_key_counts = (
        table.select(key)
        .sample(_SAMPLE_SHARE, seed=0)
        .groupBy(key)
        .count()
        .filter(
            F.col(key).isNotNull() & (F.col("count") >= _MIN_HOT_ROWS * _SAMPLE_SHARE)
        )
        .orderBy(F.desc("count"))
        .head(get_salt_bucket_count(table))
    )
    return F.col(key).isNull() | F.col(key).isin([row[key] for row in hot_key_counts])


class LookupTable:
    """A lookup table with one row per combination of ``keys``, checkpointed for repeated joins.

    Its size is measured from the data, since Spark's estimate for a few columns of a wide table can
    be a hundred times too low. A small table is broadcast. Otherwise input rows whose first join
    key is hot are salted, and only their lookup rows are replicated across the salt buckets.
    """

    def __init__(self, lookup_df: DataFrame, *keys: str):
        self.answers = checkpointed(lookup_df)
        self._keys = list(keys)
        self._is_small = _estimate_size_bytes(self.answers) <= MAX_BROADCAST_BYTES

    def onto(self, df: DataFrame) -> DataFrame:
        """Left join ``df`` to the lookup table."""
        lookup_df, keys = self.answers, self._keys
        if self._is_small:
            joined_df = df.join(F.broadcast(lookup_df), keys, "left")
        else:
            is_hot = is_hot_key(df, keys[0])
            salted_df = df.withColumn(
                "_salt", F.when(is_hot, build_salt(df)).otherwise(0)
            )
            max_salt = F.when(is_hot, get_salt_bucket_count(df) - 1).otherwise(0)
            replicated_df = lookup_df.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), max_salt))
            )
            joined_df = salted_df.join(
                replicated_df.hint("merge"), [*keys, "_salt"], "left"
            )
        return joined_df.selectExpr(
            *map(quoted, dict.fromkeys([*df.columns, *lookup_df.columns]))
        )


def look_up(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Left join ``df`` to ``lookup_df`` using a single-use :class:`LookupTable`."""
    return LookupTable(lookup_df, *keys).onto(df)


def with_bloom_filter_flag(
    df: DataFrame, keys_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, which is true for every row that matches a row of ``keys_df``.

    ``keys_df`` is broadcast as a Bloom filter of bounded size, so ``df`` is not shuffled. The false
    positive rate grows with the size of ``keys_df``. Equal keys always get the same flag.
    """
    key_hash = F.xxhash64(*map(quoted, keys_df.columns))
    word_index = F.pmod(F.shiftright(key_hash, 24), F.lit(_FILTER_WORDS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in range(0, 24, 6)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    return (
        df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
        .withColumn(
            flag_column, F.bitwise_not("_bits").bitwiseAND(key_mask).eqNullSafe(0)
        )
        .drop("_word", "_bits")
    )


def with_global_row_number(
    table: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Add a global, 1-based ``row_num`` in the given order, along with ``total_rows``.

    An unpartitioned window would sort everything in one task. Instead, each range partition is
    sorted and numbered independently, then offset by the row count of the preceding partitions.
    """
    columns = [quoted(name) for name in table.columns]
    # The input partition ID splits up tied rows; the checkpoint pins the sampled range boundaries.
    sorted_df = checkpointed(
        table.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order, "_origin")
        .select(
            *columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    # One row per shuffle partition, regardless of table size.
    partition_stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("rows"), F.min("_id").alias("first_id")
    )
    running_window = Window.orderBy("_range")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_stats.select(
        "_range",
        (
            F.sum("rows").over(running_window) - F.col("rows") - F.col("first_id") + 1
        ).alias("_shift"),
        F.sum("rows").over(full_window).alias("total_rows"),
    )
    return sorted_df.join(F.broadcast(offsets), "_range").select(
        (F.col("_id") + F.col("_shift")).alias("row_num"), *columns, "total_rows"
    )


def _estimate_size_bytes(table: DataFrame) -> int:
    """Estimate the table's size as a hash table. Nested values count as 4x their string size."""
    weights = {
        quoted(c): 4 if "<" in dtype else int(dtype == "string")
        for c, dtype in table.dtypes
    }
    text_bytes_sql = "".join(
        f" + {weight}L * zeroifnull(octet_length(string({name})))"
        for name, weight in weights.items()
        if weight
    )
    return (
        table.selectExpr(f"sum({64 + 8 * len(table.columns)}{text_bytes_sql})").first()[
            0
        ]
        or 0
    )
