"""Analysis reports over the raw tables: profiles, summaries, histograms,
density curves, box plots and per-category means.

Each function reads the tables it needs from ``base_dir`` and returns a
DataFrame of the numbers behind a chart or a table of the analysis.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import nan_to_null, parse_ride_date, segment_of
from fleetlens.operators import profiling as prof
from fleetlens.operators.filters import RIDE_BOUNDS, below_bounds, tail_filter, with_segment
from fleetlens.sources.schemas import RAW_TABLES
from fleetlens.sources.tables import read_table

CAR_NUMERIC = ["car_rating", "year_to_start", "riders", "year_to_work", "target_reg"]
RIDE_NUMERIC = [
    "rating", "ride_duration", "ride_cost", "speed_avg", "speed_max", "stop_times", "distance",
    "refueling", "user_ride_quality", "deviation_normal",
]
# The nine ride measures drawn as histograms (the ride table's columns 5 to 13).
RIDE_HISTOGRAM_COLUMNS = [
    "ride_duration", "ride_cost", "speed_avg", "speed_max", "stop_times", "distance",
    "refueling", "user_ride_quality", "deviation_normal",
]


def raw_table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, and per column its position, type and present values, for every raw table."""
    parts = [prof.table_profile(read_table(spark, base_dir, t), t) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


def describe_numeric_cars(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.describe_numeric(read_table(spark, base_dir, "car_train"), CAR_NUMERIC, exact=True)


def describe_numeric_rides(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.describe_numeric(read_table(spark, base_dir, "rides_info"), RIDE_NUMERIC, exact=True)


def approx_describe_rides(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``describe_numeric_rides`` with sketch quartiles: one pass, mergeable state."""
    return prof.describe_numeric(read_table(spark, base_dir, "rides_info"), RIDE_NUMERIC, exact=False)


def car_rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.histogram(read_table(spark, base_dir, "car_train"), "car_rating", 31)


def target_reg_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.histogram(read_table(spark, base_dir, "car_train"), "target_reg", 31)


SEGMENT_BINS = {"elite": 17, "common": 31}


def segment_target_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    cars = with_segment(read_table(spark, base_dir, "car_train"))
    long = cars.select("segment", nan_to_null(F.col("target_reg")).alias("value"))
    return prof.histograms(long, "segment", "value", SEGMENT_BINS)


def ride_column_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    """30-bin histograms of the nine ride measures, raw and after the outlier filter.

    One scan per pass feeds both stages: every value is emitted for 'raw' and,
    when its ride is plausible, again for 'filtered'.
    """
    rides = read_table(spark, base_dir, "rides_info")
    kept = below_bounds(RIDE_BOUNDS)
    entries = []
    for c in RIDE_HISTOGRAM_COLUMNS:
        v = nan_to_null(F.col(c).cast("double"))
        entries.append(F.struct(F.lit(f"raw|{c}").alias("series"), v.alias("value")))
        entries.append(F.struct(F.when(kept, F.lit(f"filtered|{c}")).alias("series"), v.alias("value")))
    long = rides.select(F.explode(F.array(*entries)).alias("e")).select("e.series", "e.value")
    long = long.filter(F.col("series").isNotNull())
    bins = {f"{s}|{c}": 30 for s in ("raw", "filtered") for c in RIDE_HISTOGRAM_COLUMNS}
    out = prof.histograms(long, "series", "value", bins)
    parts = F.split(F.col("series"), r"\|")
    return out.select(
        parts[0].alias("stage"), parts[1].alias("column_name"), "bin", "bin_lo", "bin_hi", "count"
    )


def tail_histogram_auto(spark: SparkSession, base_dir: str) -> DataFrame:
    tail = tail_filter(read_table(spark, base_dir, "car_train"))
    return prof.auto_width_histogram(tail, "target_reg")


def density_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kernel density curves of car rating and time to breakdown (all, elite, common)."""
    cars = read_table(spark, base_dir, "car_train")
    seg = segment_of(F.col("car_type"))
    rating = nan_to_null(F.col("car_rating"))
    target = nan_to_null(F.col("target_reg"))
    stacked = F.explode(
        F.array(
            F.struct(F.lit("car_rating").alias("s"), rating.alias("v")),
            F.struct(F.lit("target_reg").alias("s"), target.alias("v")),
            F.struct(F.when(seg == "elite", F.lit("target_reg_elite")).alias("s"), target.alias("v")),
            F.struct(F.when(seg == "common", F.lit("target_reg_common")).alias("s"), target.alias("v")),
        )
    )
    long = cars.select(stacked.alias("x")).select(F.col("x.s").alias("series"), F.col("x.v").alias("value"))
    long = long.filter(F.col("series").isNotNull())
    bins = {"car_rating": 31, "target_reg": 31, "target_reg_elite": 17, "target_reg_common": 31}
    return prof.density_curves(long, "series", "value", bins)


def target_reg_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.box_stats(read_table(spark, base_dir, "car_train"), "target_reg")


def target_reg_box_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    cars = read_table(spark, base_dir, "car_train")
    return prof.box_outliers(cars, "target_reg").select("car_id", "car_type", "target_reg")


def mean_target_by_car_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.category_mean(read_table(spark, base_dir, "car_train"), ["car_type"], "target_reg")


def mean_target_by_car_type_tail(spark: SparkSession, base_dir: str) -> DataFrame:
    tail = tail_filter(read_table(spark, base_dir, "car_train"))
    return prof.category_mean(tail, ["car_type"], "target_reg")


def mean_target_by_fuel_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    cars = with_segment(read_table(spark, base_dir, "car_train"))
    return prof.category_mean(cars, ["segment", "fuel_type"], "target_reg")


def mean_target_ci_bootstrap(spark: SparkSession, base_dir: str) -> DataFrame:
    cars = read_table(spark, base_dir, "car_train")
    return prof.bootstrap_mean_ci(cars, "car_type", "target_reg", key="car_id")


def target_tail_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return tail_filter(read_table(spark, base_dir, "car_train"))


def car_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_segment(read_table(spark, base_dir, "car_train"))


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return prof.top_and_bottom(read_table(spark, base_dir, "car_train"), "car_id", 5)


def parse_ride_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    rides = read_table(spark, base_dir, "rides_info")
    ts = parse_ride_date(F.col("ride_date"))
    return rides.select("ride_id", "ingested_at", "ride_date", ts.alias("ride_ts")).withColumn(
        "parsed", F.col("ride_ts").isNotNull()
    )


def label_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    from fleetlens.functions.labels import with_label_codes

    cars = read_table(spark, base_dir, "car_train")
    return with_label_codes(cars, "target_class", "label_code").select("car_id", "target_class", "label_code")

