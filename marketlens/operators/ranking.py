"""Ranked top-k.

A global top-k written as ``orderBy().limit()`` plans as
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
reach the final merge, so nothing unbounded is sorted or collected. The rank
is then numbered over at most k rows. Every ordering ends with the row's key
so ties resolve the same way on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import ensure_checkpoint_dir


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank`` column first."""
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.select(rank_col, *[c for c in df.columns if c != rank_col])


def top_k_per_group(df: DataFrame, k: int, group: Sequence[str], order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per group. Planned with a group limit that is
    applied before the shuffle as well as after it."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("bigint")).where(F.col(rank_col) <= k)


def numbered(df: DataFrame, value: str, ties: Sequence[str], name: str, buckets: int = 64) -> DataFrame:
    """All rows numbered from 1 by falling ``value`` (never NULL). Rows of one
    value are dealt to ``buckets`` by the hash of ``ties``, which tell them
    apart; only the bucket sizes are ordered in one task."""
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*ties), F.lit(buckets)))
    sizes = dealt.groupBy(value, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(F.col(value).desc(), "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(value, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(value, "_bucket").orderBy(*ties))
    return dealt.withColumn("_inside", inside).join(starts, [value, "_bucket"]).select(
        *df.columns, (F.col("_start") + F.col("_inside")).alias(name))


def placed(df: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """All rows with their ``place`` in their group (from zero, by ``order``,
    NULL first) and the group's size ``n``. Rows are sorted over all tasks; only
    the row counts of the sorted parts are added up, so no group needs one task."""
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys).checkpoint() \
        .withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id())
    parts = ordered.groupBy(group, "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_size"))
    own = Window.partitionBy(group)
    before = F.coalesce(F.sum("_size").over(own.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select(group, "_part", (F.col("_first") - before).alias("_shift"), F.sum("_size").over(own).alias("n"))
    return ordered.join(starts, [group, "_part"]).withColumn("place", F.col("_row") - F.col("_shift")).drop("_part", "_row", "_shift")
