"""Fits whose rows are spread over tasks, against fits in one task."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlens.model import classifier, distributed
from fleetlens.model.booster import BoostParams, Layout, fit_booster
from fleetlens.model.classifier import fit_classifier
from fleetlens.model.tuning import cross_validate, round_by_round

TEXTS, NUMBERS = ["fuel", "make"], ["a", "b", "c"]


@pytest.fixture(scope="module")
def cars(spark):
    """Labelled rows made up for the test, with missing values, ties and a class of two cars."""
    rng = np.random.default_rng(7)
    n = 400
    frame = pd.DataFrame({
        "car_id": [f"c{i}" for i in range(n)], "a": rng.normal(size=n), "b": rng.integers(0, 5, n).astype(float), "c": np.full(n, 1.5),
        "fuel": rng.choice(["gas", "petrol", "electro"], n), "make": rng.choice([f"m{i}" for i in range(40)], n),
    })
    frame["target_class"] = np.where(frame["a"] + (frame["fuel"] == "gas") > 0.5, "brakes", np.where(frame["b"] > 2, "fuel", "steering"))
    frame.loc[:1, "target_class"] = "rare"
    frame.loc[::17, "a"] = np.nan
    frame.loc[::23, "make"] = None
    frame.loc[5:8, "target_class"] = None
    return spark.createDataFrame(frame.astype(object).where(frame.notna(), None), "car_id string, a double, b double, c double, fuel string, make string, target_class string").repartition(5)


def test_same_trees_as_in_one_task(spark, cars, monkeypatch):
    monkeypatch.setattr(distributed, "REPLAYED", 3)
    monkeypatch.setattr(distributed, "SLAB", 100)
    params = BoostParams(iterations=7, depth=3, learning_rate=0.3, l2_leaf_reg=1.0, border_count=16)
    one = fit_booster(cars.toPandas(), "target_class", NUMBERS, TEXTS, params)
    many = distributed.fit_distributed(cars, "target_class", NUMBERS, TEXTS, params)
    assert one.classes == many.classes and "rare" in many.classes and one.categories == many.categories
    assert all((x == y).all() for x, y in zip(one.borders, many.borders))
    assert (one.columns == many.columns).all() and (one.cuts == many.cuts).all()
    assert np.allclose(one.leaves, many.leaves, atol=1e-12)


def test_all_rows_count_beyond_one_task(spark, cars, monkeypatch):
    params = [(1, BoostParams(3, 2, 0.3, 3.0, 16)), (2, BoostParams(2, 2, 0.3, 3.0, 16))]
    cars = cars.withColumn("valid", F.xxhash64("car_id") % 4 == 0)
    measured = lambda: (
        sorted(map(tuple, cross_validate(cars.drop("valid"), params).collect())),
        sorted((r.iteration, r.valid, r.class_label, r.cars, r.correct, round(r.loss, 9)) for r in round_by_round(cars, params[0][1], "valid").collect()),
        fit_classifier(cars.drop("valid"), params[1][1]).classes,
    )
    small = measured()
    monkeypatch.setattr(classifier, "ONE_TASK_ROWS", 50)
    assert measured() == small
    held = cars.where("valid and target_class is not null").count()
    assert sum(r[3] for r in small[1] if r[:2] == (1, True)) == held


def test_fits_share_the_jobs_of_each_level(spark, cars, monkeypatch):
    monkeypatch.setattr(distributed, "SLAB", 100)
    cars = cars.withColumn("fold", F.pmod(F.xxhash64("car_id"), F.lit(2)).cast("int"))
    deep, flat = BoostParams(4, 3, 0.3, 3.0, 16), BoostParams(3, 2, 0.3, 3.0, 8)
    fits = [distributed.Fit(deep, NUMBERS, TEXTS, 0), distributed.Fit(flat, NUMBERS[:2], TEXTS[:1], 1), distributed.Fit(flat, NUMBERS, TEXTS)]
    jobs = []
    collect = distributed._best_splits
    monkeypatch.setattr(distributed, "_best_splits", lambda *a: jobs.append(1) or collect(*a))
    many = distributed.fit_side_by_side(cars, "target_class", fits, "fold")
    assert len(jobs) == 4 * 3
    frame = cars.toPandas()
    for fit, found in zip(fits, many):
        one = fit_booster(frame[frame["fold"] != fit.left_out], "target_class", fit.numbers, fit.texts, fit.params)
        assert one.classes == found.classes and one.categories == found.categories
        assert (one.columns == found.columns).all() and (one.cuts == found.cuts).all() and np.allclose(one.leaves, found.leaves, atol=1e-12)


def test_fits_that_each_suit_one_task_need_no_jobs_per_level(spark, cars, monkeypatch):
    """The limit is on the rows that a fit uses, not on the whole table."""
    cars = cars.withColumn("fold", F.pmod(F.xxhash64("car_id"), F.lit(3)).cast("int"))
    monkeypatch.setattr(classifier, "ONE_TASK_ROWS", 300)
    monkeypatch.setattr(classifier, "fit_side_by_side", None)
    params, frame = BoostParams(3, 2, 0.3, 3.0, 16), cars.toPandas()
    for fold, found in enumerate(classifier.fit_models(cars, [(params, fold) for fold in range(3)], part="fold")):
        one = fit_booster(frame[frame["fold"] != fold], "target_class", NUMBERS, TEXTS, params)
        assert (one.columns == found.columns).all() and (one.cuts == found.cuts).all() and np.allclose(one.leaves, found.leaves, atol=1e-12)


def test_no_level_sums_more_than_half_of_the_rows_again(cars, monkeypatch):
    summed, histogram = [], Layout.histogram
    monkeypatch.setattr(Layout, "histogram", lambda self, bins, *rest: summed.append(len(bins)) or histogram(self, bins, *rest))
    frame = cars.toPandas()
    fit_booster(frame, "target_class", NUMBERS, TEXTS, BoostParams(2, 3, 0.3, 3.0, 16))
    labelled = int(frame["target_class"].notna().sum())
    assert summed[::3] == [labelled] * 2 and all(n <= labelled / 2 for i, n in enumerate(summed) if i % 3)


def test_one_look_at_the_rows_serves_several_columns(cars, monkeypatch):
    frame = cars.where("target_class is not null").toPandas()
    model = fit_booster(frame, "target_class", NUMBERS, TEXTS, BoostParams(1, 1, 0.3, 3.0, 16))
    layout, bins, node = Layout(model), model.binned(frame).astype(np.int64), np.arange(len(frame)) % 2
    values = np.random.default_rng(1).integers(0, 9, (len(frame), 3)).astype(float)
    expected = np.zeros((2, layout.width, 3))
    for column, start in enumerate(layout.starts):
        np.add.at(expected, (node, start + bins[:, column]), values)
    looks, count = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda *a, **k: looks.append(1) or count(*a, **k))
    assert (layout.histogram(bins, node, values, 2) == expected).all()
    assert len(looks) < bins.shape[1] * values.shape[1]


def test_curves_are_followed_on_all_cores(spark, cars, capsys):
    """A small table of one part would keep a single core busy for all rounds."""
    followed = round_by_round(cars.coalesce(1).withColumn("valid", F.xxhash64("car_id") % 4 == 0), BoostParams(2, 1, 0.3, 3.0, 16), "valid")
    followed.explain()
    assert f"{spark.sparkContext.defaultParallelism}), REPARTITION_BY_NUM" in capsys.readouterr().out
