"""Hand-computed cases for the operators, on small tables built here."""

import math

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.columns import parse_ride_date
from fleetlens.functions.labels import with_label_codes
from fleetlens.functions.reducers import Reducer
from fleetlens.operators import evaluation as ev
from fleetlens.operators import profiling as prof
from fleetlens.operators.aggregate import group_aggregate
from fleetlens.operators.filters import ride_outlier_filter, row_predicate_filter, tail_filter
from fleetlens.operators.joins import AlignmentError, align_predictions, attach_features
from fleetlens.operators.sampling import holdout_quotas, stratified_folds, stratified_split
from fleetlens.sources.tables import read_csv


def test_spec_names_outputs_column_then_reducer(spark):
    df = spark.createDataFrame(
        [("van-7", 12, 3.5, None), ("cab-2", 90, 8.0, 1), ("van-7", 45, 6.5, 2), ("van-7", 3, 2.0, 5)],
        "plate string, minutes long, litres double, stops int",
    )
    out = group_aggregate(df, ["plate"], {"litres": ["max", "mean"], "stops": "count", "minutes": "median"})
    assert out.columns == ["plate", "litres_max", "litres_mean", "stops_count", "minutes_median"]
    assert {tuple(r) for r in out.collect()} == {("van-7", 6.5, 4.0, 2, 12.0), ("cab-2", 8.0, 8.0, 1, 90.0)}


def test_reducers_skip_missing_values(spark):
    df = spark.createDataFrame(
        [("a", 1.0), ("a", 2.0), ("a", float("nan")), ("b", None), ("b", float("nan")), (None, 5.0)],
        "k string, v double",
    )
    out = {r["k"]: r for r in group_aggregate(df, ["k"], {"v": ["mean", "median", "sum", "count"]}).collect()}
    assert set(out) == {"a", "b"}
    assert (out["a"]["v_mean"], out["a"]["v_median"], out["a"]["v_sum"], out["a"]["v_count"]) == (1.5, 1.5, 3.0, 2)
    assert (out["b"]["v_mean"], out["b"]["v_median"], out["b"]["v_sum"], out["b"]["v_count"]) == (None, None, 0.0, 0)


def test_unknown_reducer_and_empty_spec_are_errors(spark):
    df = spark.createDataFrame([("a", 1.0)], "k string, v double")
    with pytest.raises(ValueError):
        group_aggregate(df, ["k"], {"v": ["mode"]})
    with pytest.raises(ValueError):
        group_aggregate(df, ["k"], {})
    with pytest.raises(ValueError):
        group_aggregate(df, [], {"v": "sum"})


def test_custom_reducer(spark):
    df = spark.createDataFrame([("a", 1), ("a", 0), ("a", None), ("b", None)], "k string, r long")
    share = Reducer("share", lambda c: F.try_divide(F.count(F.when(c == 1, 1)), F.count(c)).cast("double"))
    out = {r["k"]: r["r_share"] for r in group_aggregate(df, ["k"], {"r": share}).collect()}
    assert out == {"a": 0.5, "b": None}


RIDES = "car_id string, ride_duration long, ride_cost double, distance double, rating double"


def test_outlier_bounds_are_strict_and_drop_missing(spark):
    rows = [
        ("ok", 299, 3999.0, 6999.0, 1.0),
        ("d", 300, 10.0, 10.0, 1.0),
        ("c", 10, 4000.0, 10.0, 1.0),
        ("x", 10, 10.0, 7000.0, 1.0),
        ("n", None, 10.0, 10.0, 1.0),
        ("nan", 10, float("nan"), 10.0, 1.0),
    ]
    kept = ride_outlier_filter(spark.createDataFrame(rows, RIDES)).collect()
    assert [r["car_id"] for r in kept] == ["ok"]


def test_tail_filter_drops_nan_and_null(spark):
    df = spark.createDataFrame([("a", 15001.0), ("b", 15000.0), ("c", float("nan")), ("d", None)], "car_id string, target_reg double")
    assert [r["car_id"] for r in tail_filter(df).collect()] == ["a"]


def test_left_join_keeps_cars_without_rows(spark):
    cars = spark.createDataFrame([("a",), ("b",)], "car_id string")
    rides = spark.createDataFrame([("a", 10, 10.0, 10.0, 1.0), ("b", 400, 10.0, 10.0, 1.0)], RIDES)
    feats = group_aggregate(ride_outlier_filter(rides), ["car_id"], {"ride_duration": ["sum"]})
    out = {r["car_id"]: r["ride_duration_sum"] for r in attach_features(cars, [feats]).collect()}
    assert out == {"a": 10, "b": None}


def test_align_fails_on_missing_or_repeated_keys(spark):
    truth = spark.createDataFrame([("1", "a"), ("2", "b")], "car_id string, target_class string")
    ok = spark.createDataFrame([("1", "a"), ("2", "a")], "car_id string, prediction string")
    assert align_predictions(truth, ok).count() == 2
    with pytest.raises(AlignmentError):
        align_predictions(truth, spark.createDataFrame([("1", "a")], "car_id string, prediction string"))
    with pytest.raises(AlignmentError):
        align_predictions(truth, spark.createDataFrame([("1", "a"), ("1", "b"), ("2", "a")], "car_id string, prediction string"))


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    r = prof.describe_numeric(df, ["v"]).first()
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 2.5, 4.75)
    assert r["std"] == pytest.approx(4.082483, abs=1e-6)


def test_describe_empty_column(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "v double")
    r = prof.describe_numeric(df, ["v"]).first()
    assert r["count"] == 0 and r["mean"] is None and r["q50"] is None


def test_histogram_last_bin_holds_max(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    assert [r["count"] for r in prof.histogram(df, "v", 3).orderBy("bin").collect()] == [3, 0, 1]


def test_histogram_constant_column_widens(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    out = prof.histogram(df, "v", 2).orderBy("bin").collect()
    assert out[0]["bin_lo"] == 4.5 and out[1]["bin_hi"] == 5.5 and sum(r["count"] for r in out) == 2


def test_box_stats(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,)], "v double")
    r = prof.box_stats(df, "v").first()
    assert (r["q1"], r["median"], r["q3"], r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)
    assert [x["v"] for x in prof.box_outliers(df, "v").collect()] == [100.0]


def test_label_codes(spark):
    df = spark.createDataFrame([("1", "b"), ("2", "a"), ("3", "b"), ("4", None)], "car_id string, target_class string")
    out = {r["car_id"]: r["label_code"] for r in with_label_codes(df).collect()}
    assert out == {"1": 1, "2": 0, "3": 1, "4": -1}


def test_holdout_quotas_largest_remainder():
    assert holdout_quotas({"a": 50, "b": 30, "c": 21}, 0.2) == {"a": 11, "b": 6, "c": 4}


def test_stratified_split_exact_and_stable(spark):
    rows = [(f"{c}{i}", c) for c, n in (("a", 50), ("b", 30), ("c", 21)) for i in range(n)]
    df = spark.createDataFrame(rows, "car_id string, target_class string")
    one = stratified_split(df)
    counts = {r[0]: r[1] for r in one.filter("split = 'holdout'").groupBy("target_class").count().collect()}
    assert counts == {"a": 11, "b": 6, "c": 4}
    two = stratified_split(df.repartition(7).orderBy(F.rand(3)))
    a = {r["car_id"]: r["split"] for r in one.collect()}
    b = {r["car_id"]: r["split"] for r in two.collect()}
    assert a == b


def test_single_row_class_is_an_error(spark):
    df = spark.createDataFrame([("1", "a"), ("2", "a"), ("3", "b")], "car_id string, target_class string")
    with pytest.raises(ValueError):
        stratified_split(df)


def test_folds_balanced_per_class(spark):
    rows = [(f"{c}{i}", c) for c, n in (("a", 50), ("b", 31), ("c", 2)) for i in range(n)]
    out = stratified_folds(spark.createDataFrame(rows, "car_id string, target_class string"))
    sizes = {}
    for r in out.groupBy("target_class", "fold").count().collect():
        sizes.setdefault(r[0], []).append(r[2])
    assert all(max(v) - min(v) <= 1 for c, v in sizes.items() if c != "c")
    assert sorted(sizes["c"]) == [1, 1]


METRIC_ROWS = [
    ("1", "a", "a", 0.75, 0.125, 0.125),
    ("2", "a", "a", 0.5, 0.25, 0.25),
    ("3", "a", "b", 0.25, 0.5, 0.25),
    ("4", "b", "b", 0.25, 0.5, 0.25),
    ("5", "b", "c", 0.25, 0.25, 0.5),
    ("6", "c", "c", 0.125, 0.125, 0.75),
]
METRIC_SCHEMA = "car_id string, target_class string, prediction string, p_a double, p_b double, p_c double"


def test_hand_computed_metrics(spark):
    df = spark.createDataFrame(METRIC_ROWS, METRIC_SCHEMA)
    m = ev.metrics_report(df).first()
    assert m["accuracy"] == pytest.approx(2 / 3)
    assert m["f1_macro"] == pytest.approx(59 / 90)
    assert m["f1_weighted"] == pytest.approx(61 / 90)
    assert m["recall"] == pytest.approx(13 / 18)
    assert m["roc_auc"] == pytest.approx(95 / 108)
    assert ev.log_loss(df).first()["log_loss"] == pytest.approx(0.789041, abs=1e-6)
    gate = {r["metric"]: r["passed"] for r in ev.quality_report(df).collect()}
    assert gate == {"accuracy": False, "f1_macro": False}
    with pytest.raises(ev.QualityGateError):
        ev.enforce_quality_gate(ev.quality_report(df))


def test_csv_missing_tokens_keep_numbers_numeric(spark, tmp_path):
    path = tmp_path / "cars.csv"
    path.write_text("car_id,car_rating\na,1.5\nb,NA\nc,\n")
    df = read_csv(spark, str(path))
    assert dict(df.dtypes)["car_rating"] == "double"
    assert [r["car_rating"] for r in df.orderBy("car_id").collect()] == [1.5, None, None]


def test_ride_dates(spark):
    texts = ["2025-03-01 10:20:30", "2025-03-01", "01.04.2025 08:48", "2025-02-30", "31.04.2025 10:00",
             " 2025-03-01", "unknown", "", None, "0000-00-00 00:00:00", "2025-03-01 24:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_ride_date(F.col("t")).cast("string")).collect()]
    assert got[:3] == ["2025-03-01 10:20:30", "2025-03-01 00:00:00", "2025-04-01 08:48:00"]
    assert got[3:] == [None] * 8


def test_a_ride_date_is_cast_once(spark):
    """Its parts are not read one by one, since every ride passes through this."""
    df = spark.createDataFrame([("2025-03-01 10:00:00",)], "t string").repartition(1).select(parse_ride_date(F.col("t")))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("cast(") == 1


def test_impossible_times_do_not_parse(spark):
    texts = ["2025-02-29", "2025-13-01", "2025-03-01 24:00:00", "2025-03-01 10:60:00", "2025-03-01 10:00:60", "31.04.2025 10:00", "01.03.2025 24:00", "2024-02-29", None]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    assert [r["t"] for r in df.where(parse_ride_date(F.col("t")).isNotNull()).collect()] == ["2024-02-29"]


def test_python_predicate_equals_column_predicate(spark):
    df = spark.createDataFrame([("a", 10, 1.0, 100.0, 1.0), ("b", 60, 1.0, 10.0, 1.0)], RIDES)
    py = row_predicate_filter(df, lambda b: b["distance"] > b["ride_duration"] * 2, ["distance", "ride_duration"])
    col = row_predicate_filter(df, F.col("distance") > F.col("ride_duration") * 2)
    assert [r["car_id"] for r in py.collect()] == [r["car_id"] for r in col.collect()] == ["a"]


def test_bootstrap_interval_brackets_mean(spark):
    import numpy as np

    rng = np.random.default_rng(1)
    vals = rng.normal(100, 10, 200)
    rows = [(f"k{i}", "g", float(v)) for i, v in enumerate(vals)] + [("solo", "h", 7.0)]
    df = spark.createDataFrame(rows, "car_id string, car_type string, target_reg double")
    out = {r["car_type"]: r for r in prof.bootstrap_mean_ci(df, "car_type", "target_reg", key="car_id").collect()}
    g = out["g"]
    means = [rng.choice(vals, len(vals)).mean() for _ in range(2000)]
    lo, hi = np.percentile(means, [2.5, 97.5])
    width = hi - lo
    assert g["ci_low"] <= g["mean_target_reg"] <= g["ci_high"]
    assert abs(g["ci_low"] - lo) <= 0.2 * width and abs(g["ci_high"] - hi) <= 0.2 * width
    assert out["h"]["ci_low"] == out["h"]["ci_high"] == 7.0


def test_auto_width_histogram_rule(spark):
    import numpy as np

    vals = [float(x) for x in np.random.default_rng(2).exponential(1000, 300) + 15001]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    out = prof.auto_width_histogram(df, "v").orderBy("bin").collect()
    n, r = len(vals), max(vals) - min(vals)
    q1, q3 = np.percentile(vals, [25, 75])
    w = min(r / (math.log2(n) + 1), 2 * (q3 - q1) / n ** (1 / 3))
    assert len(out) == max(1, math.ceil(r / w)) and sum(x["count"] for x in out) == n
    assert out[0]["bin_lo"] == min(vals) and out[0]["bin_hi"] == pytest.approx(min(vals) + w)


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    from fleetlens.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(5)
    a = np.concatenate([rng.normal(0, 1, 3000), np.full(500, 0.25), rng.exponential(50, 200)])
    rows = [("a", float(v)) for v in a] + [("b", 3.0)] * 7 + [("c", float(v)) for v in rng.integers(0, 5, 101)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(df, "g", "v", probs)
    for g in ("a", "b", "c"):
        vals = np.array([v for k, v in rows if k == g])
        assert got[g] == pytest.approx(list(np.quantile(vals, probs)), rel=0, abs=1e-12)


def test_quantiles_of_infinite_missing_and_tiny_values(spark):
    from fleetlens.operators.quantiles import exact_quantiles

    inf, nan = float("inf"), float("nan")
    rows = [("a", v) for v in (inf, 3.0, nan, None, -inf, -1e-300, 0.0, -0.0, 1e300)] + [("b", inf)] * 3 + [("c", nan), ("d", None)]
    got = exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "g", "v", [0.0, 1 / 6, 0.5, 5 / 6, 1.0])
    assert got == {"a": [-inf, -1e-300, 0.0, 1e300, inf], "b": [inf] * 5}


def test_medians_of_many_groups(spark):
    import numpy as np

    from fleetlens.operators.quantiles import group_medians

    rng = np.random.default_rng(3)
    rows = [(int(k), float(a), None if k % 5 == 0 else float(b)) for k, a, b in zip(rng.integers(0, 12_000, 40_000), rng.normal(size=40_000), rng.normal(size=40_000))]
    found = {r.k: r for r in group_medians(spark.createDataFrame(rows, "k long, a double, b double"), ["k"], ["a", "b"]).collect()}
    own = {}
    for k, a, b in rows:
        own.setdefault(k, []).append((a, b))
    assert found.keys() == own.keys()
    for k, values in own.items():
        assert found[k].a_median == pytest.approx(np.median([a for a, _ in values]), abs=1e-12)
        assert found[k].b_median is None if k % 5 == 0 else found[k].b_median == pytest.approx(np.median([b for _, b in values]), abs=1e-12)


def test_select_and_strict_drop(spark):
    from fleetlens.operators.filters import drop_columns, select_columns

    df = spark.createDataFrame([(1, 2, 3)], "a long, b long, c long")
    assert select_columns(df, positions=slice(1, 3)).columns == ["b", "c"]
    assert select_columns(df, ["c", "a"]).columns == ["c", "a"]
    assert drop_columns(df, ["b"]).columns == ["a", "c"]
    with pytest.raises(ValueError):
        drop_columns(df, ["zz"])
    assert drop_columns(df, ["zz"], missing_ok=True).columns == ["a", "b", "c"]


def test_feature_tables_round_trip_through_csv(spark, sf_small, tmp_path):
    from fleetlens.plans.features import build_features
    from fleetlens.sources.tables import read_csv

    out = build_features(spark, sf_small, outputs=("test",), csv_dir=str(tmp_path / "csv"))
    back = read_csv(spark, str(tmp_path / "csv" / "test"))
    assert back.count() == out.count()
    assert set(back.columns) == set(out.columns) - {"car_set"}
    a = {r["car_id"]: r["ride_cost_mean"] for r in out.collect()}
    b = {r["car_id"]: r["ride_cost_mean"] for r in back.collect()}
    assert all((a[k] is None and b[k] is None) or abs(a[k] - b[k]) < 1e-9 for k in a)


def test_split_ties_go_to_the_larger_class():
    assert holdout_quotas({"a": 2, "b": 6, "c": 7}, 0.2) == {"a": 0, "b": 1, "c": 2}
    assert holdout_quotas({"a": 50, "b": 30, "c": 21}, 0.2) == {"a": 11, "b": 6, "c": 4}


def test_a_final_line_break_makes_a_ride_date_invalid(spark):
    df = spark.createDataFrame([("2025-03-01\n",), ("2025-03-01 10:00:00\n",), ("2025-03-01",)], "t string")
    assert [r[0] is None for r in df.select(parse_ride_date(F.col("t"))).collect()] == [True, True, False]


def test_csv_keeps_quotes_commas_and_line_breaks(spark, tmp_path):
    from fleetlens.sources.sinks import write_csv

    rows = [('a "quoted" name', 1), ("with, comma", 2), ("two\nlines", 3), (None, 4)]
    write_csv(spark.createDataFrame(rows, "model string, n long"), str(tmp_path / "cars"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "cars")).collect()), key=lambda r: r[1]) == rows


def test_a_record_keeps_a_missing_metric(spark, tmp_path):
    from fleetlens.sources.sinks import read_record, write_record

    write_record(spark.createDataFrame([(None, 0.5)], "roc_auc double, accuracy double"), str(tmp_path / "metrics"))
    row = read_record(spark, str(tmp_path / "metrics")).select("roc_auc", "accuracy").first()
    assert tuple(row) == (None, 0.5)
