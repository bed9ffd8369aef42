"""Exact global ranks without a single-partition window.

A window ordered over a whole table (or over one label value) runs in one
task. Instead, rows are cut into order-preserving buckets by the top bits of
a 64-bit hash, ranked inside each (group, bucket) in parallel, and shifted
by the number of rows in earlier buckets of the same group. That offset
table has at most ``groups x 2^bits`` rows, so it is small by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_BITS = 10


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of the values and a seed; the same whatever the partitioning."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def global_rank(
    df: DataFrame,
    order_hash: Column,
    tie_break: list[str],
    group_cols: list[str] | None = None,
    rank_col: str = "rank",
    total_col: str | None = None,
    bits: int = HASH_BUCKET_BITS,
) -> DataFrame:
    """Add a 0-based rank of each row within ``group_cols`` ordered by the hash.

    Ties on the hash are broken by ``tie_break`` columns; rows equal in all of
    them are interchangeable, so the result is the same as a multiset. With
    ``total_col`` the row count of the row's group is added as well.
    """
    groups = list(group_cols or [])
    shift = 64 - bits
    with_key = df.withColumn("_h", order_hash).withColumn("_b", F.shiftright(F.col("_h"), shift))
    in_bucket = Window.partitionBy(*groups, "_b").orderBy("_h", *tie_break)
    ranked = with_key.withColumn("_r", F.row_number().over(in_bucket) - F.lit(1))
    sizes = with_key.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    if total_col:
        offsets = offsets.withColumn(total_col, F.sum("_n").over(Window.partitionBy(*groups)))
    offsets = offsets.drop("_n")
    return (
        ranked.join(offsets, [*groups, "_b"], "inner")
        .withColumn(rank_col, (F.col("_off") + F.col("_r")).cast("long"))
        .drop("_h", "_b", "_r", "_off")
    )


def sorted_rank(df: DataFrame, group_col: str, order_col: str, rank_col: str = "rank") -> DataFrame:
    """Add the 0-based rank of each row within ``group_col`` in ascending ``order_col`` order.

    ``order_col`` must be non-null and unique within a group (as after a
    distinct). The rows are range-partitioned and sorted, so each partition
    holds a contiguous run of (group, value); each row's position inside its
    partition is taken and the data is checkpointed to the session's
    checkpoint folder, which fixes those positions. The rank is the row's
    position plus the number of rows of the same group in earlier
    partitions. Only that count table (at most partitions x groups rows)
    meets in one task.
    """
    ordered = df.repartitionByRange(group_col, order_col).sortWithinPartitions(group_col, order_col)
    tagged = ordered.select(
        "*", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m")
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_p", group_col).agg(F.count(F.lit(1)).alias("_n"), F.min("_m").alias("_m0"))
    earlier = Window.partitionBy(group_col).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return (
        tagged.join(offsets, ["_p", group_col], "inner")
        .withColumn(rank_col, (F.col("_off") + F.col("_m") - F.col("_m0")).cast("long"))
        .drop("_p", "_m", "_m0", "_off")
    )
