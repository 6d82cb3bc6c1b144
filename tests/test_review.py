"""Suspect labels, reasons for predictions, and prediction files without keys."""

import pytest
from pyspark.sql import functions as F

from fleetlens.model.booster import BoostParams
from fleetlens.operators.evaluation import QualityGateError
from fleetlens.operators.joins import AlignmentError
from fleetlens.plans import review, training
from fleetlens.plans.features import build_features
from fleetlens.sources.tables import read_csv


@pytest.fixture(autouse=True)
def quick_fits(monkeypatch):
    params = lambda spark, base_dir: BoostParams(6, 2, 0.3, 3.0, 16)
    monkeypatch.setattr(review, "default_params", params)
    monkeypatch.setattr(training, "default_params", params)


def test_suspect_labels(spark, sf_mid, tmp_path):
    found = review.suspect_labels(spark, sf_mid, str(tmp_path)).collect()
    cars = build_features(spark, sf_mid, outputs=("train", "model_test")).where("target_class is not null")
    assert sorted((r.car_set, r.car_id, r.target_class) for r in found) == sorted(map(tuple, cars.select("car_set", "car_id", "target_class").collect()))
    own = {}
    for r in found:
        assert 0 <= r.label_probability <= r.likely_probability <= 1
        own.setdefault(r.target_class, []).append(r.label_probability)
    for r in found:
        usual = own.get(r.likely_class)
        assert r.suspect == (r.likely_class != r.target_class and r.likely_probability >= sum(usual) / len(usual) - 1e-12)
    listed = read_csv(spark, f"{tmp_path}/suspects")
    assert sorted(r.car_id for r in listed.collect()) == sorted(r.car_id for r in found if r.suspect)


def test_a_changed_label_does_not_change_its_own_expectation(spark, sf_mid, tmp_path):
    first = {(r.car_set, r.car_id): r for r in review.suspect_labels(spark, sf_mid, str(tmp_path / "a")).collect()}
    again = {(r.car_set, r.car_id): r for r in review.suspect_labels(spark, sf_mid, str(tmp_path / "b")).collect()}
    assert first == again


def test_prediction_reasons(spark, sf_mid):
    found = review.prediction_reasons(spark, sf_mid).collect()
    scores = {r.car_id: r for r in training.batch_score_probabilities(spark, sf_mid).collect()}
    assert len(found) == 3 * len(scores)
    model = training.scoring_model(spark, sf_mid)
    cars = build_features(spark, sf_mid, outputs=("test",)).toPandas().set_index("car_id")
    by_car = {}
    for r in found:
        assert scores[r.car_id].prediction == r.prediction and -1 <= r.effect <= 1
        assert r.feature in model.texts or r.value is None or r.value == pytest.approx(cars.loc[r.car_id, r.feature])
        by_car.setdefault(r.car_id, []).append(r)
        if r.feature in model.numbers and r.value == r.typical:
            assert r.effect == 0
    for rows in by_car.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == [1, 2, 3] and rows == sorted(rows, key=lambda r: (-r.effect, r.feature))
    one = max((r for r in found if r.feature in model.numbers), key=lambda r: r.effect)
    changed = cars.loc[[one.car_id]].assign(**{one.feature: one.typical}).reset_index()
    place = model.classes.index(one.prediction)
    assert scores[one.car_id][f"p_{one.prediction}"] - model.probabilities(changed)[0, place] == pytest.approx(one.effect)


def test_prediction_files_are_paired_by_position(spark, tmp_path):
    truth = spark.createDataFrame([(f"c{i:02}", "fuel" if i % 2 else None if i == 4 else "two\nlines", i) for i in range(20)], "car_id string, target_class string, n int")
    truth.orderBy("car_id").toPandas().to_csv(tmp_path / "truth.csv", index=False)
    said = ["fuel" if i % 2 else "two\nlines" for i in range(20)]
    truth.orderBy("car_id").select(F.lit("")).toPandas().assign(prediction=said)[["prediction"]].to_csv(tmp_path / "said.csv", index=False)
    found = training.pair_prediction_file(spark, str(tmp_path / "truth.csv"), str(tmp_path / "said.csv")).orderBy("position").collect()
    assert [(r.position, r.car_id, r.prediction) for r in found] == [(i + 1, f"c{i:02}", said[i]) for i in range(20)]
    assert [r.correct for r in found] == [None if i == 4 else True for i in range(20)]
    report = training.gate_prediction_file(spark, str(tmp_path / "truth.csv"), str(tmp_path / "said.csv"))
    assert {r.metric: r.value for r in report.collect()} == {"accuracy": 1.0, "f1_macro": 1.0}
    (tmp_path / "short.csv").write_text("prediction\nfuel\n")
    with pytest.raises(AlignmentError):
        training.pair_prediction_file(spark, str(tmp_path / "truth.csv"), str(tmp_path / "short.csv"))
    (tmp_path / "wrong.csv").write_text("prediction\n" + "fuel\n" * 20)
    with pytest.raises(QualityGateError):
        training.gate_prediction_file(spark, str(tmp_path / "truth.csv"), str(tmp_path / "wrong.csv"))
