"""Hot key detection and salting for skewed data.

In crawl data, a home page, a placeholder image or a celebrity account can make up a third of all
rows. Aggregations handle this through map-side combining, but a join or a window sends all rows
for a key to one task. Adaptive query execution splits a skewed join only when both inputs come
directly from a shuffle, which is not the case for a lookup against an aggregate.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from pagemill.session import shuffle_partitions

HOT_KEY_SETTING = "spark.pagemill.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
SALT_COLUMN = "_salt"

# Any hot key beyond this limit accounts for less than 0.02% of the rows.
_MAX_HOT_KEYS = 5_000
_SAMPLED_ROWS_PER_HOT_KEY = 50
_NARROW_ROW_BYTES = 16
_MIN_TASK_BYTES = 512 << 10
_ROW_GROUP_BYTES = 128 << 20


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent values of ``keys``, and how many buckets to split them into.

    Hot keys are estimated from a sample. Which keys are listed affects only performance, never
    results. The object is falsy when there are no hot keys.
    """

    keys: Sequence[str]
    hashes: Sequence[int]
    pieces_of_largest: int
    pieces_of_all: int

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return xxhash64(*self.keys).isin(*self.hashes)

    def scatter(self, df: DataFrame, by: str) -> DataFrame:
        """Add ``SALT_COLUMN``, distributing hot-key rows by the hash of column ``by``."""
        salt = pmod(F.hash(by), lit(self.pieces_of_largest))
        return df.withColumn(SALT_COLUMN, when(self.is_hot(), salt).otherwise(0))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Add ``SALT_COLUMN``, replicating hot-key rows once per salt value."""
        max_salt = when(self.is_hot(), self.pieces_of_largest - 1).otherwise(0)
        return df.withColumn(SALT_COLUMN, explode(sequence(lit(0), max_salt)))

    def join(
        self,
        skewed_df: DataFrame,
        lookup_df: DataFrame,
        how: str = "inner",
        *,
        spread_by: str,
    ) -> DataFrame:
        """Join ``skewed_df`` to ``lookup_df`` on ``keys``, salting the hot keys."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"A {how} join cannot be salted.")
        if not self:
            return skewed_df.join(lookup_df, list(self.keys), how)
        salted = self.scatter(skewed_df, spread_by).join(
            self.replicate(lookup_df), [*self.keys, SALT_COLUMN], how
        )
        return salted.drop(SALT_COLUMN)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the size of the largest source table of ``df``; very large if Spark has no stats."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized table's files fit the session's broadcast join threshold."""
    return (
        estimate_source_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast through the driver.

    Spark estimates table size from file size, but repeated or exploded values can take many times
    that in memory.
    """
    return df.hint("merge")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table that may be a single row group, to parallelize expensive per-row work."""
    size_bytes = estimate_source_bytes(df)
    num_partitions = min(
        size_bytes // _MIN_TASK_BYTES, shuffle_partitions(df.sparkSession)
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes <= _ROW_GROUP_BYTES
        else df
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int | None = None
) -> HotKeys:
    """Detect keys with more than ``threshold`` rows by sampling.

    This scans the key columns, unless the source files of ``df`` are too small to hold a hot key.
    """
    spark = df.sparkSession
    threshold = threshold or get_hot_key_threshold(spark)
    if estimate_source_bytes(df) <= threshold * _NARROW_ROW_BYTES:
        return HotKeys(keys, [], 1, 1)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    top_keys = (
        df.select(*keys)
        .sample(fraction, seed=1)
        .groupBy(xxhash64(*keys).alias("hash"))
        .agg(ceil(count("*") / (fraction * threshold)).alias("pieces"))
        .where("pieces > 1")
        .orderBy(desc("pieces"))
        .take(_MAX_HOT_KEYS)
    )
    num_partitions = shuffle_partitions(spark)
    bucket_counts = [row["pieces"] for row in top_keys] or [1]
    hashes = [row["hash"] for row in top_keys]
    return HotKeys(
        keys,
        hashes,
        min(max(bucket_counts), num_partitions),
        min(sum(bucket_counts), 4 * num_partitions),
    )


def skew_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
) -> DataFrame:
    """Join ``skewed_df`` to ``lookup_df`` on ``keys``, salting the hot keys of ``skewed_df``.

    The salt is derived from ``spread_by``, a column of ``skewed_df`` that varies within a key.
    ``skewed_df`` is scanned twice, so it should be materialized or cheap to compute. The join keys
    must have the same types on both sides.
    """
    return find_hot_keys(skewed_df, keys).join(
        skewed_df, lookup_df, how, spread_by=spread_by
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: tuple[str, str],
) -> DataFrame:
    """Inner join on keys that repeat on both sides, salting the hot keys of each.

    ``spread_by`` names the column to derive the salt from on each side. The cost of a key is the
    product of its row counts on the two sides, so a hot key is split into a grid of tiles and the
    left side uses a much lower hot key threshold. Both sides are scanned twice.
    """
    spark = left.sparkSession
    left_hot_keys = find_hot_keys(
        left, keys, 4 * math.isqrt(get_hot_key_threshold(spark))
    )
    right_hot_keys = find_hot_keys(right, keys)
    if not (left_hot_keys or right_hot_keys):
        return left.join(right, list(keys))
    left = left_hot_keys.scatter(left, spread_by[0]).withColumnRenamed(
        SALT_COLUMN, "_row_salt"
    )
    right = left_hot_keys.replicate(right).withColumnRenamed(SALT_COLUMN, "_row_salt")
    join_keys = [*keys, "_row_salt", SALT_COLUMN]
    # Fix the partition count: Spark sizes tasks by input and would coalesce the small tiles.
    num_partitions = shuffle_partitions(spark)
    left = right_hot_keys.replicate(left).repartition(num_partitions, *join_keys)
    right = right_hot_keys.scatter(right, spread_by[1]).repartition(
        num_partitions, *join_keys
    )
    return left.join(right, join_keys).drop("_row_salt", SALT_COLUMN)
