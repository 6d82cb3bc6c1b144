"""The incremental feature tables lose neither cars nor late rides."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.plans.features import build_features, feature_frame
from fleetlens.plans.incremental import apply_pending_batches, read_current_features
from fleetlens.session import read_if_there, run_dir
from fleetlens.sources.tables import read_cars, read_repairs, read_rides


@pytest.fixture(scope="module")
def raw(spark, sf_small):
    return read_cars(spark, sf_small), read_rides(spark, sf_small), read_repairs(spark, sf_small)


def rows(df):
    plain = lambda v: f"{v:.9g}" if isinstance(v, float) else v
    return {r["car_id"]: [plain(v) for v in r] for r in df.collect()}


def test_late_rides_and_new_cars_enter(spark, sf_small, raw):
    cars, rides, repairs = raw
    state = run_dir(spark, "test-upsert")
    some = F.pmod(F.xxhash64("car_id"), F.lit(3)) > 0
    early = F.pmod(F.xxhash64("ride_id"), F.lit(4)) > 0
    apply_pending_batches(spark, {k: v.where(some) for k, v in cars.items()}, rides.where(early), repairs, state)
    assert apply_pending_batches(spark, cars, rides, repairs, state)
    assert apply_pending_batches(spark, cars, rides, repairs, state) == []
    whole = build_features(spark, sf_small)
    found = read_current_features(spark, state).select(whole.columns)
    assert rows(found) == rows(whole)


def test_one_batch_at_a_time(spark, raw):
    cars, rides, repairs = raw
    state = run_dir(spark, "test-upsert")
    days = rides.where(F.col("ingested_at") < F.expr("timestamp_ntz'2025-03-04'"))
    applied = []
    while now := apply_pending_batches(spark, cars, days, repairs, state, max_batches=1):
        applied += now
    assert applied[0] == "repairs" and applied[1:] == sorted(set(applied[1:])) and len(applied) > 1
    assert read_current_features(spark, state).count() == sum(c.count() for c in cars.values())


def test_a_run_reads_the_rides_twice(spark, raw):
    """Once to size the batches and once to store them."""
    cars, rides, repairs = raw
    state, read = run_dir(spark, "test-upsert"), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    for runs, most in enumerate((100, None), 1):
        assert apply_pending_batches(spark, cars, rides.mapInArrow(counted, rides.schema), repairs, state, most)
        assert read.value == 2 * runs * rides.count()


def test_odd_late_rides_count_as_in_a_rebuild(spark, raw):
    cars, rides, repairs = raw
    day = F.to_date("ingested_at")
    early, late = rides.where(day < "2025-03-04"), rides.where(day == "2025-03-04")
    changes = {"rating": F.lit(float("nan")), "distance": F.lit(None), "car_id": F.lit("in no car table, made up for this test")}
    odd = [late.withColumn(c, v.cast(late.schema[c].dataType)) for c, v in changes.items()] + [late.withColumn("car_id", F.lit(None).cast("string"))]
    after = reduce(DataFrame.unionByName, [early, late, late, *odd])
    state = run_dir(spark, "test-upsert")
    apply_pending_batches(spark, cars, early, repairs, state)
    assert apply_pending_batches(spark, cars, after, repairs, state) == ["2025-03-04"]
    whole = feature_frame(cars, after, repairs)
    assert rows(read_current_features(spark, state).select(whole.columns)) == rows(whole)


def test_a_failed_read_is_not_taken_for_a_missing_table(spark, tmp_path):
    assert read_if_there(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a table, made up for this test")
    with pytest.raises(Exception):
        read_if_there(spark, str(tmp_path / "broken"))
