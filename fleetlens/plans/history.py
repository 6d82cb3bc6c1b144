"""Features that must not look ahead: monthly snapshots, and class shares that leave a car's own label out."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import parse_fix_date
from fleetlens.operators.aggregate import REPAIR_SPEC, RIDE_SPEC, group_aggregate
from fleetlens.operators.encoding import class_shares
from fleetlens.operators.filters import ride_outlier_filter
from fleetlens.operators.joins import attach_features, union_car_sets
from fleetlens.plans.features import FEATURES
from fleetlens.session import run_dir
from fleetlens.sources.sinks import write_parquet
from fleetlens.sources.tables import read_cars, read_repairs, read_rides

SNAPSHOTS = [datetime.date(2025, month, 1) for month in range(4, 11)]
CLASS_COLUMNS = ["model", "car_type", "fuel_type"]


def feature_history(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, snapshots: list[datetime.date] = SNAPSHOTS
) -> DataFrame:
    """Every car's ride and repair features as they were known at the start of each snapshot day.

    A ride is known from its loading on, a repair from its date on. The table is written by day, so
    one snapshot can be read alone, and a run for new days leaves the others as they are.
    """
    out_dir = out_dir or run_dir(spark, "feature-history")
    days = F.array(*[F.lit(d) for d in snapshots])
    later = lambda known: F.explode(F.filter(days, lambda day: day.cast("timestamp_ntz") > known)).alias("snapshot_date")

    def rolled(facts: DataFrame, known: Column, spec: dict) -> DataFrame:
        return group_aggregate(facts.select("car_id", *spec, later(known)), ["car_id", "snapshot_date"], spec)

    repairs = rolled(read_repairs(spark, base_dir), parse_fix_date(F.col("fix_date")), REPAIR_SPEC)
    rides = rolled(ride_outlier_filter(read_rides(spark, base_dir)), F.col("ingested_at"), RIDE_SPEC)
    cars = union_car_sets(read_cars(spark, base_dir)).select("car_set", "car_id", F.explode(days).alias("snapshot_date"))
    history = attach_features(cars, [repairs, rides], ["car_id", "snapshot_date"])
    history = history.select("car_set", "car_id", "snapshot_date", *FEATURES)
    write_parquet(history, out_dir, partition_by=["snapshot_date"])
    return spark.read.schema(history.schema).parquet(out_dir).select(history.columns)


def category_class_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often cars of the same model, type or fuel were of each breakdown class, for every car."""
    cars = union_car_sets(read_cars(spark, base_dir)).select("car_set", "car_id", *CLASS_COLUMNS, "target_class")
    train = F.col("car_set") == "train"
    return class_shares(cars.where(train), cars.where(~train), CLASS_COLUMNS)
