"""Job-level checks on the given tables: approximate reducers, plans, and model invariants."""

import os

import pytest
from pyspark.sql import functions as F

from fleetlens.model.booster import BoostParams
from fleetlens.model.classifier import fit_classifier, load_model, model_classes, save_model, score
from fleetlens.model.tuning import losses_by_round, round_by_round
from fleetlens.operators.evaluation import log_loss
from fleetlens.plans import features, reports
from fleetlens.session import run_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_job_stays_in_the_jvm_and_pushes_filters(spark, sf_small):
    plan = _plan(features.ride_features(spark, sf_small))
    assert "PushedFilters: [IsNotNull(ride_duration)" in plan
    assert "Python" not in plan
    assert plan.count("Exchange") == 1


def test_approx_medians_within_rank_tolerance(spark, sf_mid):
    exact = {r["car_id"]: r for r in features.ride_features(spark, sf_mid).collect()}
    approx = {r["car_id"]: r for r in features.approx_ride_features(spark, sf_mid).collect()}
    assert exact.keys() == approx.keys()
    for car, a in approx.items():
        for c in a.asDict():
            if (c.endswith("_mean") or c.endswith("_sum")) and exact[car][c] is not None:
                assert a[c] == pytest.approx(exact[car][c], rel=1e-9, abs=1e-9)
            elif c.endswith("_mean") or c.endswith("_sum"):
                assert a[c] is None
    rides = features.ride_outlier_filter_query(spark, sf_mid)
    sample = sorted(approx)[:20]
    for car in sample:
        vals = sorted(r[0] for r in rides.filter(F.col("car_id") == car).select(F.nanvl("ride_cost", F.lit(None).cast("double"))).collect() if r[0] is not None)
        m = len(vals)
        v = approx[car]["ride_cost_median"]
        ranks = [i for i, x in enumerate(vals) if x == v]
        assert ranks and min(abs(i - (m - 1) / 2) for i in ranks) <= max(1, 0.01 * m) + 0.5


def test_distinct_riders_estimate(spark, sf_mid):
    est = {r["car_id"]: r["riders_estimate"] for r in features.approx_distinct_riders_per_car(spark, sf_mid).collect()}
    exact = {r["car_id"]: r["user_id_nunique"] for r in features.ride_extra_reducers(spark, sf_mid).collect()}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.15 * v
        if v == 0:
            assert est[k] == 0


def test_approx_describe_close_to_exact(spark, sf_mid):
    exact = {r["column_name"]: r for r in reports.describe_numeric_rides(spark, sf_mid).collect()}
    approx = {r["column_name"]: r for r in reports.approx_describe_rides(spark, sf_mid).collect()}
    for c, a in approx.items():
        assert a["count"] == exact[c]["count"] and a["min"] == exact[c]["min"] and a["max"] == exact[c]["max"]
        spread = exact[c]["max"] - exact[c]["min"]
        assert abs(a["q50"] - exact[c]["q50"]) <= 0.05 * spread + 1e-9


@pytest.fixture(scope="module")
def small_model(spark, sf_mid):
    # Small settings keep the test quick; the jobs use the candidate table.
    feats = features.build_features(spark, sf_mid, outputs=("train",)).filter("target_class IS NOT NULL").drop("car_set")
    model = fit_classifier(feats, BoostParams(iterations=4, depth=2, learning_rate=0.3))
    return feats, model


def test_probabilities_sum_to_one_and_prediction_is_argmax(small_model):
    feats, model = small_model
    classes = model_classes(model)
    out = score(model, feats).collect()
    for r in out:
        probs = [r[f"p_{c}"] for c in classes]
        assert abs(sum(probs) - 1) < 1e-9 and all(0 <= p <= 1 for p in probs)
        assert r["prediction"] == classes[probs.index(max(probs))]


def test_reloaded_model_scores_the_same(spark, small_model):
    feats, model = small_model
    path = save_model(model, run_dir(spark, "test-model"))
    a = {r["car_id"]: r for r in score(model, feats).collect()}
    b = {r["car_id"]: r for r in score(load_model(path), feats).collect()}
    assert a == b


def test_unseen_category_and_missing_number_still_score(spark, small_model):
    feats, model = small_model
    odd = feats.limit(1).withColumn("model", F.lit("never seen")).withColumn("car_rating", F.lit(None).cast("double"))
    r = score(model, odd).first()
    assert r["prediction"] in model_classes(model)


def test_last_round_has_the_models_log_loss(spark, small_model):
    feats, model = small_model
    curve = losses_by_round(round_by_round(feats.withColumn("valid", F.lit(False)), BoostParams(iterations=4, depth=2, learning_rate=0.3), "valid"))
    last = curve.orderBy(F.desc("iteration")).first()
    assert last["iteration"] == 4 and last["valid_loss"] is None
    assert last["train_loss"] == pytest.approx(log_loss(score(model, feats, drop=("target_reg",))).first()["log_loss"], rel=1e-9)


def test_odd_tables_run_through_the_feature_job(spark, odd_dir):
    out = features.build_features(spark, odd_dir)
    cars = sum(spark.read.parquet(os.path.join(odd_dir, f"{t}.parquet")).count() for t in ("car_train", "car_test", "model_test"))
    assert out.count() == cars


def test_a_model_cut_to_fewer_rounds_is_the_shorter_fit(small_model):
    feats, model = small_model
    short = fit_classifier(feats, BoostParams(iterations=2, depth=2, learning_rate=0.3))
    rows = lambda m: sorted(tuple(r) for r in score(m, feats).select("car_id", *[f"p_{c}" for c in m.classes]).collect())
    assert rows(model.cut_to(2)) == rows(short)


def test_regularisation_changes_the_fit(small_model):
    feats, model = small_model
    strong = fit_classifier(feats, BoostParams(iterations=4, depth=2, learning_rate=0.3, l2_leaf_reg=300.0))
    assert abs(strong.leaves).max() < abs(model.leaves).max() / 2


def test_cross_validation_with_shared_prefixes(spark, small_model):
    from fleetlens.model.tuning import cross_validate

    feats, _ = small_model
    grid = [
        (1, BoostParams(iterations=2, depth=2, learning_rate=0.3)),
        (2, BoostParams(iterations=4, depth=2, learning_rate=0.3)),
        (3, BoostParams(iterations=2, depth=3, learning_rate=0.3)),
    ]
    shared = {r["candidate_id"]: r for r in cross_validate(feats, grid).collect()}
    alone = cross_validate(feats, grid[:1]).first()
    assert sorted(r["rank"] for r in shared.values()) == [1, 2, 3]
    assert all(0 <= r[f"fold_{f}"] <= 1 for r in shared.values() for f in range(3))
    assert [shared[1][f"fold_{f}"] for f in range(3)] == [alone[f"fold_{f}"] for f in range(3)]
    best = min(shared.values(), key=lambda r: r["rank"])
    assert best["mean_cv_recall"] == max(r["mean_cv_recall"] for r in shared.values())


def test_raw_table_profile_matches_pandas(spark, odd_dir):
    import pandas as pd

    out = {(r["table_name"], r["column_name"]): r for r in reports.raw_table_profile(spark, odd_dir).collect()}
    for table in ("car_train", "rides_info", "fix_info", "driver_info", "param_grid"):
        pdf = pd.read_parquet(os.path.join(odd_dir, f"{table}.parquet"))
        for i, c in enumerate(pdf.columns):
            r = out[(table, c)]
            assert r["position"] == i and r["row_count"] == len(pdf) and r["column_count"] == len(pdf.columns)
            assert r["non_null_count"] == int(pdf[c].notna().sum())
    assert out[("rides_info", "ingested_at")]["data_type"] == "timestamp_ntz"
    assert out[("rides_info", "ride_duration")]["data_type"] == "bigint"


def test_feature_drift_report_matches_numpy(spark, sf_mid):
    import numpy as np

    out = {r["feature"]: r for r in features.feature_drift_report(spark, sf_mid).collect()}
    feats = features.build_features(spark, sf_mid, outputs=("train", "test")).toPandas()
    assert set(out) == set(features.FEATURES)
    for f in ("ride_cost_mean", "destroy_degree_count", "speed_max_median"):
        tr = feats.loc[feats.car_set == "train", f].astype(float).to_numpy()
        te = feats.loc[feats.car_set == "test", f].astype(float).to_numpy()
        present = tr[~np.isnan(tr)]
        edges = np.quantile(present, [i / 10 for i in range(1, 10)]) if len(present) else np.array([])

        def shares(x):
            b = np.where(np.isnan(x), -1, np.searchsorted(np.round(edges, 9), np.round(x, 9), side="left"))
            return {k: max(np.mean(b == k), 1e-4) for k in set(b.tolist())}

        p, q = shares(tr), shares(te)
        psi = sum((q.get(k, 1e-4) - p.get(k, 1e-4)) * np.log(q.get(k, 1e-4) / p.get(k, 1e-4)) for k in set(p) | set(q))
        assert out[f]["psi"] == pytest.approx(psi, abs=1e-9)
        assert out[f]["train_missing_share"] == pytest.approx(np.mean(np.isnan(tr)))


def test_incremental_upsert_resumes_and_ignores_repeats(spark, sf_small):
    from fleetlens.plans import incremental
    from fleetlens.sources.tables import read_cars, read_repairs, read_rides

    cars, rides, repairs = read_cars(spark, sf_small), read_rides(spark, sf_small), read_repairs(spark, sf_small)
    state = run_dir(spark, "test-incremental")
    first = incremental.apply_pending_batches(spark, cars, rides, repairs, state, max_batches=5)
    assert len(first) == 5 and first[0] == incremental.REPAIR_BATCH
    while incremental.apply_pending_batches(spark, cars, rides, repairs, state, max_batches=40):
        pass
    assert incremental.apply_pending_batches(spark, cars, rides, repairs, state) == []
    stepwise = {(r["car_set"], r["car_id"]): r for r in incremental.read_current_features(spark, state).collect()}
    whole = {(r["car_set"], r["car_id"]): r for r in features.build_features(spark, sf_small).collect()}
    assert stepwise.keys() == whole.keys()
    for k, r in whole.items():
        for c in features.FEATURES:
            a, b = stepwise[k][c], r[c]
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-9)


def test_gate_on_stored_predictions(spark, sf_mid):
    from fleetlens.operators.evaluation import QualityGateError
    from fleetlens.plans.training import gate_predictions
    from fleetlens.sources.tables import read_table

    truth = read_table(spark, sf_mid, "model_test").filter("target_class IS NOT NULL")
    perfect = run_dir(spark, "test-gate-perfect")
    truth.select("car_id", F.col("target_class").alias("prediction")).write.parquet(perfect)
    assert all(r["passed"] for r in gate_predictions(spark, perfect, sf_mid).collect())
    wrong = run_dir(spark, "test-gate-wrong")
    truth.select("car_id", F.lit("none of them").alias("prediction")).write.parquet(wrong)
    with pytest.raises(QualityGateError):
        gate_predictions(spark, wrong, sf_mid)
