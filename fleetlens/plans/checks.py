"""Data-quality reports over the raw tables: orphans, repeats, filter impact, unknown riders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import checks
from fleetlens.sources.schemas import CAR_TABLES
from fleetlens.sources.tables import read_table


def _all_car_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    ids = [read_table(spark, base_dir, t).select("car_id") for t in CAR_TABLES.values()]
    return reduce(DataFrame.unionByName, ids)


def orphan_activity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cars named by rides or repairs but by no car table, with their row counts."""
    return checks.orphan_activity(
        _all_car_ids(spark, base_dir), read_table(spark, base_dir, "rides_info"), read_table(spark, base_dir, "fix_info")
    )


def duplicate_rides_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.duplicate_deliveries(read_table(spark, base_dir, "rides_info"))


def ride_filter_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.filter_impact(read_table(spark, base_dir, "rides_info"))


def unknown_riders_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.unknown_riders(read_table(spark, base_dir, "rides_info"), read_table(spark, base_dir, "driver_info"))
