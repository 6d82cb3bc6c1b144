"""Who works on and who rides the fleet, and how cars were driven before a repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import clean_nans, nan_to_null, parse_fix_date, parse_ride_date
from fleetlens.operators.filters import ride_outlier_filter
from fleetlens.sources.tables import read_repairs, read_rides, read_table


def worker_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per mechanic and work type: repair rows, total and median minutes, and distinct cars served."""
    return read_repairs(spark, base_dir).groupBy("worker_id", "work_type").agg(
        F.count("*").alias("repair_rows"),
        F.coalesce(F.sum("work_duration"), F.lit(0)).cast("bigint").alias("work_duration_sum"),
        F.median("work_duration").alias("work_duration_median"),
        F.countDistinct("car_id").alias("car_id_nunique"),
    )


def rider_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per car with a plausible ride: age, rating and accidents of its riders, each rider counted once.

    The pairs of car and rider are made distinct before riders are joined, so repeated rides cost nothing there.
    """
    pairs = ride_outlier_filter(read_rides(spark, base_dir)).select("car_id", "user_id").distinct()
    riders = read_table(spark, base_dir, "driver_info").select(
        "user_id", F.when(F.col("age").between(18, 100), F.col("age")).alias("age"),
        nan_to_null(F.col("user_rating")).alias("user_rating"), "user_time_accident", F.lit(1).alias("known"),
    )
    return pairs.join(riders, "user_id", "left").groupBy("car_id").agg(
        F.count("known").alias("user_id_nunique"),
        F.avg("age").alias("age_mean"), F.median("age").alias("age_median"),
        F.avg("user_rating").alias("user_rating_mean"), F.median("user_rating").alias("user_rating_median"),
        F.coalesce(F.sum("user_time_accident"), F.lit(0)).alias("user_time_accident_sum"),
        F.avg("user_time_accident").alias("user_time_accident_mean"),
    )


# Ride measures whose mean before a repair is reported.
DRIVING = ["speed_max", "stop_times", "user_ride_quality", "deviation_normal"]


def repair_lead_up(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """For every repair, how its car was driven in the ``days`` days before it.

    Repair times are whole minutes, so rides can be rolled up per car and
    minute, and per car and day, without changing a result. A repair then
    meets the totals of its whole days and the minutes of the two days at the
    ends: the work for a busy car is bounded by the calendar, not by its rides.
    """
    rides = ride_outlier_filter(read_rides(spark, base_dir)).withColumn("start", parse_ride_date(F.col("ride_date")))
    measures = ["ingested_at", "car_id", "start", "distance", *DRIVING]
    first = rides.where("start is not null").groupBy("ride_id").agg(F.min(F.struct(*measures)).alias("ride")).select("ride.*")
    minute = lambda ts: F.hour(ts) * 60 + F.minute(ts)
    each = clean_nans(first).select(
        "car_id", F.to_date("start").alias("day"), minute("start").alias("minute"), F.col("start").alias("last"),
        F.lit(1).alias("rides"), "distance", *DRIVING, *[F.col(c).isNotNull().cast("int").alias(f"{c}_rides") for c in DRIVING],
    )
    added = ["rides", "distance", *DRIVING, *[f"{c}_rides" for c in DRIVING]]
    totals = [*[F.sum(c).alias(c) for c in added], F.max("last").alias("last")]
    minutes = each.groupBy("car_id", "day", "minute").agg(*totals)
    whole_days = minutes.groupBy("car_id", "day").agg(*totals).withColumn("minute", F.lit(0))
    driven = minutes.withColumn("whole", F.lit(False)).unionByName(whole_days.withColumn("whole", F.lit(True)))

    repairs = read_repairs(spark, base_dir).select("car_id", parse_fix_date(F.col("fix_date")).alias("fix_ts"), "work_type")
    repairs = repairs.where("fix_ts is not null").groupBy("car_id", "fix_ts").agg(F.collect_set("work_type").alias("work_types"))
    parts = repairs.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(days)))).select(
        "*", F.date_sub(F.to_date("fix_ts"), F.col("back")).alias("day"), F.col("back").between(1, days - 1).alias("whole"),
        F.when(F.col("back") == days, minute("fix_ts")).otherwise(0).alias("from_minute"),
        F.when(F.col("back") == 0, minute("fix_ts")).otherwise(24 * 60).alias("to_minute"),
    )
    within = (F.col("minute") >= F.col("from_minute")) & (F.col("minute") < F.col("to_minute"))
    same = [parts[c] == driven[c] for c in ("car_id", "day", "whole")]
    met = parts.join(driven, [*same, within], "left").select(parts["car_id"], "fix_ts", "work_types", *added, "last")
    return met.groupBy("car_id", "fix_ts", "work_types").agg(*totals).select(
        "car_id", "fix_ts", F.explode("work_types").alias("work_type"),
        F.coalesce("rides", F.lit(0)).cast("bigint").alias("rides"), F.col("distance").alias("distance_sum"),
        *[F.try_divide(c, f"{c}_rides").cast("double").alias(f"{c}_mean") for c in DRIVING],
        (F.timestamp_diff("MICROSECOND", F.col("last"), F.col("fix_ts")) / 3.6e9).alias("hours_since_last_ride"),
    )
