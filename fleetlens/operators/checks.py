"""Data-quality checks over the fact tables.

Fact rows are counted per key before any join, so a hot key is combined on
the map side and the joins see one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import col
from fleetlens.operators.filters import RIDE_BOUNDS


def orphan_activity(car_ids: DataFrame, rides: DataFrame, repairs: DataFrame, key: str = "car_id") -> DataFrame:
    """Keys used by rides or repairs but absent from ``car_ids``, with row counts per table."""
    ride_rows = rides.groupBy(key).agg(F.count(F.lit(1)).alias("ride_rows"))
    repair_rows = repairs.groupBy(key).agg(F.count(F.lit(1)).alias("repair_rows"))
    used = ride_rows.join(repair_rows, key, "full")
    return used.join(car_ids.select(key), key, "left_anti").select(
        key,
        F.coalesce("ride_rows", F.lit(0)).cast("long").alias("ride_rows"),
        F.coalesce("repair_rows", F.lit(0)).cast("long").alias("repair_rows"),
    )


def duplicate_deliveries(rides: DataFrame, key: str = "ride_id", loaded: str = "ingested_at") -> DataFrame:
    """Rides delivered more than once: deliveries, distinct rows, first and last load time.

    Rows are shuffled once by the ride key; both aggregates then run on that
    partitioning. Grouping treats NULL as equal to NULL and NaN to NaN.
    """
    by_ride = rides.repartition(col(key))
    distinct_rows = by_ride.groupBy(*[col(c) for c in rides.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        distinct_rows.groupBy(key)
        .agg(
            F.sum("_copies").cast("long").alias("deliveries"),
            F.count(F.lit(1)).cast("long").alias("distinct_rows"),
            F.min(loaded).alias(f"first_{loaded}"),
            F.max(loaded).alias(f"last_{loaded}"),
        )
        .filter(F.col("deliveries") > 1)
    )


def bound_failures(bounds: dict[str, float]) -> dict[str, Column]:
    """Per bound, the condition of a row failing it: missing, NaN or not below the bound."""
    out = {}
    for c, v in bounds.items():
        x = col(c)
        out[c] = ~F.coalesce(x < F.lit(v), F.lit(False))
    return out


def filter_impact(rides: DataFrame, bounds: dict[str, float] = RIDE_BOUNDS) -> DataFrame:
    """Rows failing each bound and any bound, out of all rows, in one aggregate."""
    fails = bound_failures(bounds)
    anyfail = F.lit(False)
    for f in fails.values():
        anyfail = anyfail | f
    row = rides.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.when(f, 1)).alias(f"_f_{c}") for c, f in fails.items()],
        F.count(F.when(anyfail, 1)).alias("_f_any"),
    )
    rules = list(bounds) + ["any"]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"_f_{r}").alias("failing_rows")) for r in rules])
    )
    return row.select(F.col("_total").alias("total_rows"), stacked.alias("s")).select(
        "s.rule",
        F.col("s.failing_rows").cast("long").alias("failing_rows"),
        F.col("total_rows").cast("long").alias("total_rows"),
        F.try_divide(F.col("s.failing_rows"), F.col("total_rows")).cast("double").alias("share"),
    )


def unknown_riders(rides: DataFrame, drivers: DataFrame, key: str = "user_id") -> DataFrame:
    """Rider keys of rides that are NULL or absent from ``drivers``: rides and distinct cars each.

    Rides are first counted per (rider, car), which folds a hot rider before
    the anti-join; a NULL rider never matches and forms one group.
    """
    pairs = rides.groupBy(key, "car_id").agg(F.count(F.lit(1)).alias("_n"))
    unknown = pairs.join(drivers.select(key).filter(F.col(key).isNotNull()).distinct(), key, "left_anti")
    return unknown.groupBy(key).agg(
        F.sum("_n").cast("long").alias("ride_rows"), F.count("car_id").cast("long").alias("cars")
    )


def activity_flags(cars: DataFrame, repairs: DataFrame, kept_rides: DataFrame, key: str = "car_id") -> DataFrame:
    """Per car: whether it has any repair and any kept ride."""
    has_rep = repairs.select(key).distinct().withColumn("has_repairs", F.lit(True))
    has_ride = kept_rides.select(key).distinct().withColumn("has_kept_rides", F.lit(True))
    return (
        cars.join(has_rep, key, "left")
        .join(has_ride, key, "left")
        .withColumn("has_repairs", F.coalesce("has_repairs", F.lit(False)))
        .withColumn("has_kept_rides", F.coalesce("has_kept_rides", F.lit(False)))
    )
