"""Keep the three car feature tables current from newly arrived rides and repairs.

Rides arrive in daily batches (by load date), repairs in one batch. A run
takes every batch not yet applied, appends its kept rides to a
store partitioned by batch (repairs have a store of their own), recomputes the
features of the cars those batches touched from the stores (exact medians need
all of a car's values), and writes a new snapshot in which only those cars'
rows change. Applied batches are recorded after the snapshot is written, so a
stopped run resumes at the first unapplied batch and a repeated batch is never
applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.aggregate import REPAIR_SPEC, RIDE_SPEC, spec_items
from fleetlens.operators.filters import ride_outlier_filter
from fleetlens.operators.joins import union_car_sets
from fleetlens.plans.features import CAR_OUTPUT_COLUMNS, FEATURES, repair_rollup, ride_rollup
from fleetlens.session import read_if_there, run_dir
from fleetlens.sources.schemas import TARGET_COLUMNS
from fleetlens.sources.sinks import write_parquet
from fleetlens.sources.tables import read_cars, read_repairs, read_rides

REPAIR_BATCH = "repairs"


def ride_batch(rides: DataFrame) -> DataFrame:
    """Rides tagged with their batch: the load date, as text."""
    return rides.withColumn("batch", F.date_format(F.to_date("ingested_at"), "yyyy-MM-dd"))


def batch_sizes(rides: DataFrame, repairs: DataFrame) -> dict[str, int]:
    """The number of rows of every batch: repairs first, then the ride batches by date."""
    counted = ride_batch(rides).groupBy("batch").count().collect()
    return {REPAIR_BATCH: repairs.count()} | dict(sorted((r["batch"], r["count"]) for r in counted if r["batch"] is not None))


def applied_batches(spark: SparkSession, state_dir: str) -> dict[str, int]:
    """Batches applied so far, with the number of rows that they had then."""
    applied = read_if_there(spark, f"{state_dir}/_applied")
    return {} if applied is None else dict(applied.groupBy("batch").agg(F.max("row_count")).collect())


def _version(spark: SparkSession, state_dir: str) -> int | None:
    snapshots = read_if_there(spark, f"{state_dir}/_snapshots")
    return None if snapshots is None else snapshots.agg(F.max("version")).first()[0]


def _snapshot(spark: SparkSession, state_dir: str) -> DataFrame | None:
    v = _version(spark, state_dir)
    return None if v is None else spark.read.parquet(f"{state_dir}/features/version={v}")


def _feature_types() -> dict[str, str]:
    """Output type of each feature: counts and sums of whole numbers are bigint."""
    longs = {("destroy_degree", "count"), ("work_duration", "sum"), ("ride_duration", "sum"),
             ("stop_times", "sum"), ("refueling", "sum")}
    return {f"{c}_{r.name}": ("bigint" if (c, r.name) in longs else "double")
            for c, r in spec_items(REPAIR_SPEC) + spec_items(RIDE_SPEC)}


def _typed_features(df: DataFrame) -> DataFrame:
    types = _feature_types()
    cols = [F.col(f).cast(types[f]).alias(f) if f in df.columns else F.lit(None).cast(types[f]).alias(f) for f in FEATURES]
    return df.select(*CAR_OUTPUT_COLUMNS, *cols)


def apply_pending_batches(
    spark: SparkSession,
    cars: dict[str, DataFrame],
    rides: DataFrame,
    repairs: DataFrame,
    state_dir: str,
    max_batches: int | None = None,
    sizes: dict[str, int] | None = None,
) -> list[str]:
    """Apply up to ``max_batches`` batches with new rows, oldest first; return the ones applied.

    A batch that has got more rows since it was applied is applied again as a
    whole. Cars that the feature tables lack are added in every run. ``sizes``
    are the ``batch_sizes`` of these rides and repairs, if they are known.
    """
    done = applied_batches(spark, state_dir)
    sizes = batch_sizes(rides, repairs) if sizes is None else sizes
    pending = [b for b, size in sizes.items() if size > done.get(b, -1)][:max_batches]
    version = _version(spark, state_dir)
    version = 0 if version is None else version + 1
    known = _snapshot(spark, state_dir)
    stacked = union_car_sets(cars)
    touched = stacked.select("car_id")
    if known is not None:
        touched = touched.join(known.select("car_id"), "car_id", "left_anti")
        if not pending and touched.isEmpty():
            return []

    days = [b for b in pending if b != REPAIR_BATCH]
    loaded = F.col("ingested_at")
    # The range of load times reaches the scan; the batch itself is computed from them.
    tagged = ride_batch(rides)
    wanted = tagged.filter((loaded >= F.lit(min(days)).cast("date")) & (loaded < F.date_add(F.lit(max(days)).cast("date"), 1))) if days else tagged.filter("false")
    new_rides = ride_outlier_filter(wanted.filter(F.col("batch").isin(days)))
    # One task writes a batch, or several if it is big.
    write_parquet(new_rides.hint("rebalance", "batch"), f"{state_dir}/ride_store", partition_by=["batch"])
    store = spark.read.schema(new_rides.schema).parquet(f"{state_dir}/ride_store")
    if REPAIR_BATCH in pending:
        write_parquet(repairs, f"{state_dir}/repair_store")
    if known is not None:  # else every car is new
        touched = touched.unionByName(store.filter(F.col("batch").isin(days)).select("car_id"))
        if REPAIR_BATCH in pending:
            touched = touched.unionByName(repairs.select("car_id"))
    touched = spark.read.parquet(write_parquet(touched.distinct(), f"{state_dir}/touched/version={version}"))

    for name, dtype in TARGET_COLUMNS:
        if name not in stacked.columns:
            stacked = stacked.withColumn(name, F.lit(None).cast(dtype))
    rollups = [ride_rollup(store.join(touched, "car_id", "left_semi"))]
    if REPAIR_BATCH in done or REPAIR_BATCH in pending:
        stored_repairs = spark.read.parquet(f"{state_dir}/repair_store").join(touched, "car_id", "left_semi")
        rollups.insert(0, repair_rollup(stored_repairs))
    outdated = stacked.join(touched, "car_id", "left_semi")
    changed = outdated
    for r in rollups:
        changed = changed.join(r, "car_id", "left")
    current = _typed_features(stacked if known is None else known)
    kept = current.join(outdated.select("car_set", "car_id"), ["car_set", "car_id"], "left_anti")
    merged = kept.unionByName(_typed_features(changed))
    write_parquet(merged, f"{state_dir}/features/version={version}")
    spark.createDataFrame([(version,)], "version bigint").write.mode("append").parquet(f"{state_dir}/_snapshots")
    spark.createDataFrame([(b, sizes[b]) for b in pending], "batch string, row_count bigint").write.mode("append").parquet(f"{state_dir}/_applied")
    return pending


def read_current_features(spark: SparkSession, state_dir: str) -> DataFrame:
    return _snapshot(spark, state_dir).select(*CAR_OUTPUT_COLUMNS, *FEATURES)


def incremental_feature_upsert(
    spark: SparkSession, base_dir: str, state_dir: str | None = None, batches_per_run: int = 128
) -> DataFrame:
    """Bring the feature tables up to date from the raw tables, a run at a time, then read them.

    Each run applies at most ``batches_per_run`` batches; a last run finds
    nothing left and changes nothing.
    """
    state_dir = state_dir or run_dir(spark, "incremental-features")
    cars, rides, repairs = read_cars(spark, base_dir), read_rides(spark, base_dir), read_repairs(spark, base_dir)
    sizes = batch_sizes(rides, repairs)
    while apply_pending_batches(spark, cars, rides, repairs, state_dir, batches_per_run, sizes):
        pass
    return _typed_features(read_current_features(spark, state_dir))
