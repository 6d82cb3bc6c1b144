"""Ranks and running sums within groups that may be very large.

A window partitioned by the group alone sends a whole group to one task. Here
each group is first cut into buckets of an order-preserving bucket column; the
bucket totals (at most groups x buckets rows) get their running offsets from a
small window, and only one bucket's rows share a task for the fine ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKETS = 1024
#: Buckets for every e-fold of magnitude: a bucket's values differ by 0.4 percent at most.
STEPS = 256


def hash_order(seed: int, key: Column) -> Column:
    """A reproducible pseudo-random order for rows, from a seeded hash of their key."""
    return F.xxhash64(F.lit(seed), key)


def hash_bucket(order: Column, buckets: int = HASH_BUCKETS) -> Column:
    """An order-preserving bucket of a 64-bit hash (its high bits)."""
    shift = 64 - (buckets - 1).bit_length()
    return F.shiftright(order, shift) + F.lit(buckets // 2)


def value_bucket(value: Column) -> Column:
    """An order-preserving bucket of any number, infinite ones included."""
    size = F.floor((F.least(F.ln(F.abs(value)), F.lit(710.0)) + 746) * STEPS)
    return F.when(value == 0, F.lit(0)).otherwise(F.signum(value).cast("long") * (1 + size))


def share_bucket(score: Column) -> Column:
    """An order-preserving bucket of a score from 0 to 1, finer towards both ends, where most scores of a sure model lie."""
    return F.when(score < 0.5, value_bucket(score)).otherwise(F.lit(1 << 20) - value_bucket(1 - score))


def preceding_sum(
    df: DataFrame,
    groups: list[str],
    order: list[Column],
    bucket: Column,
    weight: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over rows before this one in its group.

    Rows are ordered by ``bucket`` then ``order``; ``bucket`` must not decrease
    along ``order``. Ties in ``order`` are broken arbitrarily, so ``order``
    should end with a unique key when exact positions matter.
    """
    d = df.withColumn("_bucket", bucket).withColumn("_w", weight)
    totals = d.groupBy(*groups, "_bucket").agg(F.sum("_w").alias("_bucket_total"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_bucket", F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_inside", F.coalesce(F.sum("_w").over(inside), F.lit(0)))
    return (
        d.join(offsets, on=[*groups, "_bucket"], how="inner")
        .withColumn(out, F.col("_offset") + F.col("_inside"))
        .drop("_bucket", "_w", "_offset", "_inside")
    )


def rank_in_group(df: DataFrame, groups: list[str], key: str, seed: int, out: str = "rank") -> DataFrame:
    """A 1-based rank of each row within its group, in seeded hash order of ``key``.

    Fixed by the seed and the keys alone: input order and partitioning do not
    change it.
    """
    h = hash_order(seed, F.col(key))
    d = df.withColumn("_h", h)
    ranked = preceding_sum(d, groups, [F.col("_h"), F.col(key)], hash_bucket(F.col("_h")), F.lit(1), out)
    return ranked.withColumn(out, (F.col(out) + 1).cast("long")).drop("_h")
