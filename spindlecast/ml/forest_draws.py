"""Random forest sampling that reproduces MLlib's results for the same seed.

The seed determines each tree's bootstrap row counts and the sequence of feature subsets. Subsets
are assigned to nodes in the order in which the nodes are split.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The low 33 bits of monotonically_increasing_id hold the row index within the partition.
_IDS_PER_PARTITION = 2**33


def draw_bootstrap_samples(rows: DataFrame, trees: int, seed: int) -> DataFrame:
    """Assign a partition-local ID to each (row, tree) pair and sample the IDs with replacement.

    A smaller forest uses a prefix of a larger forest's sample IDs.
    """
    spark = rows.sparkSession
    row_index = F.monotonically_increasing_id() % _IDS_PER_PARTITION
    sample_ids_df = rows.select((row_index * trees).alias("first")).select(
        F.lit(0), F.explode(F.sequence("first", F.col("first") + trees - 1))
    )
    jvm_spark = spark._jvm.org.apache.spark
    pair_encoder = jvm_spark.sql.Encoders.tuple(
        jvm_spark.sql.Encoders.INT(), jvm_spark.sql.Encoders.LONG()
    )
    pair_rdd = jvm_spark.api.java.JavaPairRDD.fromJavaRDD(
        getattr(sample_ids_df._jdf, "as")(pair_encoder).javaRDD()
    )
    # The JVM's sampleByKey is the only Spark sampler that seeds partitions like MLlib's forests.
    sampled_rdd = pair_rdd.sampleByKey(True, {0: 1.0}, seed + 1)
    sampled_ds = spark._jsparkSession.createDataset(sampled_rdd.rdd(), pair_encoder)
    return DataFrame(sampled_ds.toDF(), spark).toDF("key", "ticket").select("ticket")


def get_tree_queue_order(spark: SparkSession, trees: Sequence[int]) -> list[int]:
    """Return a pass's tree IDs in the order their new nodes are queued for feature subsets."""
    collections = spark._jvm.scala.collection
    tree_map = collections.mutable.HashMap()
    for tree_id in trees:
        tree_map.update(tree_id, tree_id)
    ordered_ids = (
        getattr(collections.immutable.Map, "from")(tree_map)
        .keysIterator()
        .mkString(" ")
    )
    return [int(tree_id) for tree_id in ordered_ids.split()]


class FeatureSubsetSampler:
    """Generates a seeded sequence of subsets, each with ``size`` of ``num_features`` features."""

    def __init__(self, num_features: int, size: int, seed: int):
        self._count = num_features
        self._size = size
        self._seeds = _iter_java_random_longs(seed)
        self._ahead = np.empty((0, size), np.min_scalar_type(num_features))

    def peek(self, num_subsets: int) -> np.ndarray:
        """Return the next subsets without consuming them."""
        if num_subsets > len(self._ahead):
            self._ahead = np.vstack(
                [self._ahead, self._reservoirs(num_subsets - len(self._ahead))]
            )
        return self._ahead[:num_subsets]

    def skip(self, num_subsets: int) -> None:
        """Consume subsets previously returned by :meth:`peek`."""
        self._ahead = self._ahead[num_subsets:]

    def _reservoirs(self, num_subsets: int) -> np.ndarray:
        subsets = np.tile(
            np.arange(self._size, dtype=self._ahead.dtype), (num_subsets, 1)
        )
        draws = _iter_xorshift_uniform(np.fromiter(self._seeds, np.uint64, num_subsets))
        for feature, draw in zip(range(self._size, self._count), draws):
            slots = (draw * (feature + 1)).astype(np.intp)
            to_replace = np.flatnonzero(slots < self._size)
            subsets[to_replace, slots[to_replace]] = feature
        return subsets


def _iter_java_random_longs(seed: int) -> Iterator[int]:
    """Yield the ``java.util.Random.nextLong`` sequence as unsigned integers."""
    state = seed ^ 0x5DEECE66D
    while True:
        high = (state * 0x5DEECE66D + 11) % 2**48
        state = (high * 0x5DEECE66D + 11) % 2**48
        yield (((high >> 16) - (state >> 47)) * 2**32 + (state >> 16)) % 2**64


def _iter_xorshift_uniform(seeds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield arrays of uniform values in [0, 1), using one xorshift generator per seed."""
    words = seeds.astype(">u8").view("<u4").reshape(-1, 2).T
    low = _murmur3(words, np.uint32(0x3C074A61))
    state = _murmur3(words, low).astype(np.uint64) << 32 | low
    while True:
        draw = 0
        for bits in (26, 27):
            state ^= state << 21
            state ^= state >> 35
            state ^= state << 4
            draw = draw << bits | state % 2**bits
        yield draw / 2**53


def _murmur3(words: np.ndarray, state: np.ndarray) -> np.ndarray:
    for word in words * np.uint32(0xCC9E2D51):
        state = state ^ (word << 15 | word >> 17) * 0x1B873593
        state = (state << 13 | state >> 19) * 5 + 0xE6546B64
    state ^= 4 * len(words)
    state = (state ^ state >> 16) * 0x85EBCA6B
    state = (state ^ state >> 13) * 0xC2B2AE35
    return state ^ state >> 16
