"""The feature job: per-car repair and ride roll-ups attached to the car tables.

For each car, what do its repairs and its plausible rides look like? Rides are
filtered by the outlier bounds, both fact tables are rolled up per car (one
shuffle each, with map-side partial aggregation, so a hot car is combined on
every map task), and the roll-ups are left-joined to every car of the three
car tables. All three outputs come from one plan: the roll-ups are computed
once and written in a single job partitioned by ``car_set``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.aggregate import REPAIR_SPEC, RIDE_SPEC, group_aggregate, output_names
from fleetlens.operators.filters import ride_outlier_filter
from fleetlens.operators.joins import attach_features, union_car_sets
from fleetlens.session import run_dir
from fleetlens.sources.schemas import CAR_COLUMNS, TARGET_COLUMNS
from fleetlens.sources.sinks import write_parquet
from fleetlens.sources.tables import read_cars, read_repairs, read_rides

CAR_OUTPUT_COLUMNS = ["car_set"] + [c for c, _ in CAR_COLUMNS + TARGET_COLUMNS]
REPAIR_FEATURES = output_names(REPAIR_SPEC)
RIDE_FEATURES = output_names(RIDE_SPEC)
FEATURES = REPAIR_FEATURES + RIDE_FEATURES
FEATURE_OUTPUT_COLUMNS = CAR_OUTPUT_COLUMNS + FEATURES


def repair_rollup(repairs: DataFrame) -> DataFrame:
    """The five repair features per car, over all of its repair rows."""
    return group_aggregate(repairs, ["car_id"], REPAIR_SPEC)


def ride_rollup(rides: DataFrame) -> DataFrame:
    """The 18 ride features per car, over its plausible rides."""
    return group_aggregate(ride_outlier_filter(rides), ["car_id"], RIDE_SPEC)


def feature_frame(cars: dict[str, DataFrame], rides: DataFrame, repairs: DataFrame) -> DataFrame:
    """Every car of ``cars`` with its 23 features, tagged by ``car_set``."""
    stacked = union_car_sets(cars)
    for name, dtype in TARGET_COLUMNS:
        if name not in stacked.columns:
            stacked = stacked.withColumn(name, F.lit(None).cast(dtype))
    joined = attach_features(stacked, [repair_rollup(repairs), ride_rollup(rides)])
    extra = [c for c in stacked.columns if c not in CAR_OUTPUT_COLUMNS]
    return joined.select(*CAR_OUTPUT_COLUMNS, *extra, *FEATURES)


def write_feature_tables(features: DataFrame, out_dir: str) -> str:
    """One feature table per car set, as the partitions ``car_set=<set>`` of ``out_dir``.

    Only the sets present in ``features`` are replaced; others stay.
    """
    return write_parquet(features, out_dir, partition_by=["car_set"])


def read_feature_tables(spark: SparkSession, out_dir: str, sets=None) -> DataFrame:
    df = spark.read.parquet(out_dir)
    if sets is not None:
        df = df.filter(F.col("car_set").isin(*sets))
    return df.select(*FEATURE_OUTPUT_COLUMNS)


def build_features(
    spark: SparkSession,
    base_dir: str,
    out_dir: str | None = None,
    outputs=("train", "test", "model_test"),
    csv_dir: str | None = None,
) -> DataFrame:
    """Read the raw tables in ``base_dir``, write the requested feature tables, return them.

    ``outputs`` names the car sets to write; a set left out is skipped. The
    car key stays in every table. With ``csv_dir`` each table is also written
    as UTF-8 CSV with a header to ``csv_dir/<set>``, from the stored Parquet.
    """
    out_dir = out_dir or run_dir(spark, "features")
    cars = read_cars(spark, base_dir, outputs)
    features = feature_frame(cars, read_rides(spark, base_dir), read_repairs(spark, base_dir))
    write_feature_tables(features, out_dir)
    stored = read_feature_tables(spark, out_dir, outputs)
    if csv_dir:
        from fleetlens.sources.sinks import write_csv

        for s in outputs:
            write_csv(stored.filter(F.col("car_set") == s).drop("car_set"), f"{csv_dir}/{s}")
    return stored


def ride_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ride roll-up per car over plausible rides, for every car with one."""
    return ride_rollup(read_rides(spark, base_dir))


def repair_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair roll-up per car, registered or not."""
    return repair_rollup(read_repairs(spark, base_dir))


def sorted_repair_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The repair roll-up in ascending ``car_id`` order (a range-partitioned sort)."""
    return group_aggregate(read_repairs(spark, base_dir), ["car_id"], REPAIR_SPEC, ordered=True)


def ride_outlier_filter_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The plausible rides, all columns unchanged."""
    return ride_outlier_filter(read_rides(spark, base_dir))


def ride_predicate_filter(spark: SparkSession, base_dir: str, predicate=None) -> DataFrame:
    """Rides kept by a row predicate; by default those with an impossible distance.

    The default predicate is a Column, so it stays in the JVM; a Python
    callable over a pandas batch is accepted too.
    """
    from fleetlens.functions.columns import present
    from fleetlens.operators.filters import row_predicate_filter

    rides = read_rides(spark, base_dir)
    if predicate is None:
        d, s, t = F.col("distance"), F.col("speed_max"), F.col("ride_duration")
        predicate = present(d) & present(s) & t.isNotNull() & (d > s * t / 60.0)
    return row_predicate_filter(rides, predicate, ["distance", "speed_max", "ride_duration"])


def ride_extra_reducers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Further named reducers per car over all rides: size, min, max, std, var, nunique."""
    spec = {
        "ride_id": ["size"],
        "ride_cost": ["min", "max", "std", "var"],
        "speed_max": ["max"],
        "user_id": ["nunique"],
    }
    out = group_aggregate(read_rides(spark, base_dir), ["car_id"], spec)
    return out.withColumnRenamed("ride_id_size", "ride_rows").select(
        "car_id", F.col("ride_rows").cast("long").alias("ride_rows"), "ride_cost_min", "ride_cost_max",
        "ride_cost_std", "ride_cost_var", "speed_max_max", F.col("user_id_nunique").cast("long").alias("user_id_nunique"),
    )


def _refuelled(c):
    return F.count(F.when(c == 1, 1))


def _refuel_share(c):
    return F.try_divide(F.count(F.when(c == 1, 1)), F.count(c)).cast("double")


def ride_custom_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user-written reducer in the spec: each car's share of kept rides with refuelling."""
    from fleetlens.functions.reducers import Reducer

    spec = {"refueling": [Reducer("rides", _refuelled), Reducer("share", _refuel_share)]}
    return group_aggregate(ride_outlier_filter(read_rides(spark, base_dir)), ["car_id"], spec)


APPROX_RIDE_SPEC = {c: [("approx_median" if r == "median" else r) for r in rs] for c, rs in RIDE_SPEC.items()}


def approx_ride_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ride roll-up with sketch medians (mergeable, bounded state per car)."""
    out = group_aggregate(ride_outlier_filter(read_rides(spark, base_dir)), ["car_id"], APPROX_RIDE_SPEC)
    return out.select("car_id", *[F.col(n).alias(n.replace("_approx_median", "_median")) for n in out.columns[1:]])


def approx_distinct_riders_per_car(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and an estimate of distinct riders per car, over all rides."""
    spec = {"ride_id": ["size"], "user_id": ["approx_nunique"]}
    out = group_aggregate(read_rides(spark, base_dir), ["car_id"], spec)
    return out.select(
        "car_id",
        F.col("ride_id_size").cast("long").alias("ride_rows"),
        F.col("user_id_approx_nunique").cast("long").alias("riders_estimate"),
    )


def cars_without_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cars of the three car tables with no repair or no kept ride."""
    from fleetlens.operators.checks import activity_flags

    cars = union_car_sets(read_cars(spark, base_dir)).select("car_set", "car_id")
    flags = activity_flags(cars, read_repairs(spark, base_dir), ride_outlier_filter(read_rides(spark, base_dir)))
    return flags.filter(~F.col("has_repairs") | ~F.col("has_kept_rides")).select(
        "car_set", "car_id", "has_repairs", "has_kept_rides"
    )


def _train_features(spark: SparkSession, base_dir: str) -> DataFrame:
    cars = read_cars(spark, base_dir, ("train",))
    return feature_frame(cars, read_rides(spark, base_dir), read_repairs(spark, base_dir))


def class_feature_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of every training feature per class, with the number of cars having a value."""
    from fleetlens.operators.profiling import to_long

    feats = _train_features(spark, base_dir).filter(F.col("target_class").isNotNull())
    long = to_long(feats.select("target_class", *FEATURES), FEATURES, name="feature")
    return long.groupBy("target_class", "feature").agg(
        F.count("value").alias("cars"), F.avg("value").alias("mean")
    )


def feature_table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, nulls, mean, deviation, min and max of each training feature."""
    from fleetlens.operators.profiling import to_long

    long = to_long(_train_features(spark, base_dir).select(*FEATURES), FEATURES, name="feature")
    return long.groupBy("feature").agg(
        F.count("value").alias("count"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


SEGMENT_FEATURES = [
    "destroy_degree_mean", "destroy_degree_count", "work_duration_sum",
    "ride_duration_mean", "ride_cost_mean", "speed_max_mean", "distance_mean",
]


def segment_feature_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elite against common cars: mean of selected ride and repair features."""
    from fleetlens.operators.filters import with_segment
    from fleetlens.operators.profiling import to_long

    feats = feature_frame(read_cars(spark, base_dir), read_rides(spark, base_dir), read_repairs(spark, base_dir))
    seg = with_segment(feats).select("segment", *SEGMENT_FEATURES)
    long = to_long(seg, SEGMENT_FEATURES, name="feature")
    return long.groupBy("segment", "feature").agg(F.count("value").alias("cars"), F.avg("value").alias("mean"))


DRIFT_BINS = 10
DRIFT_FLOOR = 1e-4


def feature_drift_report(spark: SparkSession, base_dir: str, bins: int = DRIFT_BINS) -> DataFrame:
    """Per feature: how the cars to score (car_test) differ from the training cars.

    Means and missing shares of both sets, and the population stability index
    over bins cut at the training cars' deciles (missing values form their own
    bin; values and edges compared at 1e-9); shares below 1e-4 are raised to
    it. Edges are exact quantiles of the training values, found without
    gathering a feature in one task.
    """
    from fleetlens.operators.profiling import to_long
    from fleetlens.operators.quantiles import exact_quantiles

    feats = build_features(spark, base_dir, outputs=("train", "test"))
    long = to_long(feats.select("car_set", *FEATURES), FEATURES, name="feature")
    train = long.filter(F.col("car_set") == "train")
    probs = [i / bins for i in range(1, bins)]
    edges = exact_quantiles(train, "feature", "value", probs)
    edge_map = F.create_map(*[x for f, e in edges.items() for x in (F.lit(f), F.array(*[F.lit(float(v)) for v in e]))])
    cut = edge_map[F.col("feature")]
    # Values and edges are compared at 1e-9, so float noise in either does not move a value across an edge.
    v9 = F.round(F.col("value"), 9)
    bin_of = F.when(F.col("value").isNull(), F.lit(-1)).otherwise(
        F.coalesce(F.size(F.filter(cut, lambda e: F.round(e, 9) < v9)), F.lit(0))
    )
    counts = long.groupBy("feature", "car_set", bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("feature", "car_set").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, ["feature", "car_set"]).withColumn(
        "share", F.greatest(F.col("n") / F.col("total"), F.lit(DRIFT_FLOOR))
    )
    wide = shares.groupBy("feature", "bin").agg(
        F.coalesce(F.max(F.when(F.col("car_set") == "train", F.col("share"))), F.lit(DRIFT_FLOOR)).alias("p"),
        F.coalesce(F.max(F.when(F.col("car_set") == "test", F.col("share"))), F.lit(DRIFT_FLOOR)).alias("q"),
    )
    psi = wide.groupBy("feature").agg(F.sum((F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p"))).alias("psi"))
    moments = long.groupBy("feature").agg(
        F.avg(F.when(F.col("car_set") == "train", F.col("value"))).alias("train_mean"),
        F.avg(F.when(F.col("car_set") == "test", F.col("value"))).alias("test_mean"),
        F.try_divide(
            F.count(F.when((F.col("car_set") == "train") & F.col("value").isNull(), 1)),
            F.count(F.when(F.col("car_set") == "train", 1)),
        ).cast("double").alias("train_missing_share"),
        F.try_divide(
            F.count(F.when((F.col("car_set") == "test") & F.col("value").isNull(), 1)),
            F.count(F.when(F.col("car_set") == "test", 1)),
        ).cast("double").alias("test_missing_share"),
    )
    return moments.join(psi, "feature").select(
        "feature", "train_mean", "test_mean", "train_missing_share", "test_missing_share", "psi"
    )
