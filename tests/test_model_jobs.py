"""Training, tuning and scoring jobs on small tables with a short candidate grid."""

import os
import subprocess
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlens.model import tuning
from fleetlens.plans import selection, training

GRID = [(1, 3, 1, 0.3, 3.0, 16), (2, 5, 2, 0.3, 3.0, 16), (5, 6, 2, 0.3, 1.0, 16)]


@pytest.fixture(scope="module")
def tables(spark, sf_mid, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in os.listdir(sf_mid):
        if name != "param_grid.parquet":
            os.symlink(f"{sf_mid}/{name}", f"{folder}/{name}")
    schema = "candidate_id long, iterations long, depth long, learning_rate double, l2_leaf_reg double, border_count long"
    spark.createDataFrame(GRID, schema).write.parquet(f"{folder}/param_grid.parquet")
    return folder


def table(spark, tables, name):
    return spark.read.parquet(f"{tables}/{name}.parquet")


@pytest.fixture(scope="module")
def classes(spark, tables):
    rows = table(spark, tables, "car_train").where("target_class is not null").groupBy("target_class").count().collect()
    return {r[0]: r[1] for r in rows}


def test_grid_search_and_tuning(spark, tables):
    grid = training.grid_search(spark, tables).collect()
    assert sorted(r["rank"] for r in grid) == [1, 2, 3]
    assert [r.candidate_id for r in sorted(grid, key=lambda r: (-r.mean_cv_recall, r.candidate_id))] == [
        r.candidate_id for r in sorted(grid, key=lambda r: r["rank"])
    ]
    assert all(0 <= r[f"fold_{f}"] <= 1 for r in grid for f in range(3))
    tuned = training.tune_model(spark, tables).collect()
    best = [r for r in tuned if r.best]
    assert len(best) == 1 and best[0].mean_cv_recall == max(r.mean_cv_recall for r in tuned)
    for name in training.METRIC_COLUMNS:
        assert 0 <= best[0][name] <= 1 and all(r[name] is None for r in tuned if not r.best)


def test_refit_scores_and_probabilities(spark, tables, classes):
    refit = training.refit_model(spark, tables).collect()
    assert len(refit) == sum(classes.values()) and {r.prediction for r in refit} <= set(classes)
    assert sum(r.prediction == r.target_class for r in refit) >= max(classes.values())
    found = {r.car_id: r for r in training.batch_score_probabilities(spark, tables).collect()}
    assert Counter(list(found)) == Counter(r.car_id for r in table(spark, tables, "car_test").collect())
    for r in found.values():
        p = [r[f"p_{c}"] for c in sorted(classes)]
        assert abs(sum(p) - 1) < 1e-9 and r.prediction == sorted(classes)[p.index(max(p))]
    assert {r.car_id: r.prediction for r in training.batch_score(spark, tables).collect()} == {k: r.prediction for k, r in found.items()}


def test_roundtrip_and_segments(spark, tables):
    again = training.model_roundtrip(spark, tables).collect()
    assert all(r.prediction_before == r.prediction_after and r.max_prob_diff == 0 for r in again)
    cars = table(spark, tables, "model_test")
    assert len(again) == cars.count()
    segments = {"elite": ("business", "premium"), "common": ("economy", "standart")}
    found = training.segment_models(spark, tables).join(cars.select("car_id", "car_type"), "car_id").collect()
    assert len(found) == cars.where(F.col("car_type").isin(*sum(segments.values(), ()))).count()
    assert all(r.car_type in segments[r.segment] and r.prediction for r in found)


def test_validation_and_recall_curves(spark, tables, classes):
    curve = training.validation_curve(spark, tables).orderBy("iteration").collect()
    assert [r.iteration for r in curve] == list(range(1, 7)) and all(r.train_loss > 0 and r.valid_loss > 0 for r in curve)
    assert [r.iteration for r in curve if r.best] == [min(curve, key=lambda r: (r.valid_loss, r.iteration)).iteration]
    recalls = training.class_recall_curve(spark, tables).collect()
    assert len(recalls) == 6 * len(classes)
    assert sum(r.valid_cars for r in recalls if r.iteration == 1) == -(-sum(classes.values()) // 5)
    for r in recalls:
        assert (r.recall is None) == (r.valid_cars == 0)
        assert r.recall is None or abs(r.recall * r.valid_cars - round(r.recall * r.valid_cars)) < 1e-9


def test_whole_workflow_gate_and_calibration(spark, tables, monkeypatch):
    built, build = [], training.build_features
    monkeypatch.setattr(training, "build_features", lambda *a, **k: built.append(a) or build(*a, **k))
    gate = {r.metric: r for r in training.end_to_end_model_run(spark, tables).collect()}
    assert len(built) == 1  # tuning uses the features of the run
    saved = training.gate_saved_model(spark, tables).collect()
    assert gate["accuracy"].value == pytest.approx(saved[0].accuracy) and gate["accuracy"].threshold == 0.9
    labelled = table(spark, tables, "model_test").where("target_class is not null").count()
    assert sum(r.cars for r in saved) == sum(r.predicted for r in saved) == labelled
    bins = training.per_class_calibration(spark, tables).collect()
    assert sum(r.cars * (r.mean_probability or 0) for r in bins) == pytest.approx(labelled)
    assert all((r.mean_probability is None) == (r.cars == 0) for r in bins)
    assert all(r.bin / 10 <= r.mean_probability <= r.bin / 10 + 0.1 for r in bins if r.cars)


STEP = """
import sys
from pyspark.sql import SparkSession
from fleetlens.plans import selection, training
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", sys.argv[1]).config("spark.sql.shuffle.partitions", "2").getOrCreate())
print("FOUND", training.{step}(spark, sys.argv[2]).count(), training.newest(spark, sys.argv[2], "model"))
"""


def test_feature_sets_are_compared_on_all_labelled_cars(spark, tables):
    found = {r.feature_set: r for r in selection.feature_set_trial(spark, tables).collect()}
    assert {name: r.features for name, r in found.items()} == {"base": 30, "riders": 37, "driving": 34, "all": 41}
    assert found["base"].gain == 0
    for r in found.values():
        assert all(0 <= r[f"fold_{f}"] <= 1 for f in range(3))
        assert r.gain == pytest.approx(r.mean_cv_recall - found["base"].mean_cv_recall)


def test_importance_of_every_feature(spark, tables, monkeypatch):
    found = selection.feature_importance(spark, tables).collect()
    assert len(found) == 30 and len({r.baseline_recall for r in found}) == 1
    assert [r["rank"] for r in found] == list(range(1, 31))
    assert [r.feature for r in sorted(found, key=lambda r: (-r.importance, r.feature))] == [r.feature for r in found]
    assert all(0 <= r.permuted_recall <= 1 for r in found) and found[0].importance > 0
    assert selection.feature_importance(spark, tables).collect() == found
    monkeypatch.setattr(selection, "EXCHANGED", 5)
    blocks = selection.feature_importance(spark, tables).collect()
    assert len(blocks) == 30 and blocks[0].baseline_recall == found[0].baseline_recall


def test_curves_and_tuning_fit_no_model_twice(spark, tables, monkeypatch):
    fits, fit = [], tuning.fit_models
    monkeypatch.setattr(tuning, "fit_models", lambda *a: fits.append(a) or fit(*a))
    training.validation_curve(spark, tables).collect()
    assert len(fits) == 0  # the saved model is the one that was followed
    training.tune_model(spark, tables).collect()
    assert len(fits) == 1  # cross-validation
