"""Property tests: operators against pandas and NumPy on generated tables."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlens.operators import profiling as prof
from fleetlens.operators.aggregate import group_aggregate

values = st.one_of(st.none(), st.just(float("nan")), st.integers(-50, 50).map(float))
rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), values), min_size=0, max_size=40)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, data):
    return spark.createDataFrame(data, "k string, v double")


@SETTINGS
@given(rows)
def test_group_aggregate_matches_pandas(spark, data):
    got = {r["k"]: r for r in group_aggregate(_frame(spark, data), ["k"], {"v": ["mean", "median", "sum", "count", "min", "max"]}).collect()}
    pdf = pd.DataFrame(data, columns=["k", "v"], dtype=object).dropna(subset=["k"])
    pdf["v"] = pd.to_numeric(pdf["v"])
    want = pdf.groupby("k")["v"].agg(["mean", "median", "sum", "count", "min", "max"]) if len(pdf) else pd.DataFrame()
    assert set(got) == set(want.index)
    for k, r in got.items():
        for name in ["mean", "median", "sum", "count", "min", "max"]:
            w = want.loc[k, name]
            g = r[f"v_{name}"]
            if w is None or (isinstance(w, float) and math.isnan(w)):
                assert g is None
            else:
                assert g == pytest.approx(float(w), abs=1e-9)


@SETTINGS
@given(st.lists(st.integers(-1000, 1000).map(float), min_size=1, max_size=60), st.integers(1, 31))
def test_histogram_matches_numpy(spark, data, bins):
    df = spark.createDataFrame([(v,) for v in data], "v double")
    got = [r["count"] for r in prof.histogram(df, "v", bins).orderBy("bin").collect()]
    lo, hi = min(data), max(data)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    want, _ = np.histogram(data, bins=bins, range=(lo, hi))
    assert got == list(want)


@SETTINGS
@given(st.lists(values, min_size=0, max_size=50))
def test_describe_matches_pandas(spark, data):
    df = spark.createDataFrame([(v,) for v in data], "v double")
    r = prof.describe_numeric(df, ["v"]).first()
    s = pd.Series([v for v in data if v is not None and not math.isnan(v)], dtype=float)
    assert r["count"] == len(s)
    if len(s):
        d = s.describe()
        assert r["mean"] == pytest.approx(d["mean"]) and r["min"] == d["min"] and r["max"] == d["max"]
        assert [r["q25"], r["q50"], r["q75"]] == pytest.approx([d["25%"], d["50%"], d["75%"]], abs=1e-9)
        if len(s) > 1:
            assert r["std"] == pytest.approx(d["std"], abs=1e-9)
        else:
            assert r["std"] is None


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(2, 500), min_size=1, max_size=12), st.sampled_from([0.1, 0.2, 0.25, 0.5]))
def test_holdout_quotas_are_exact_and_proportional(sizes, fraction):
    from fleetlens.operators.sampling import holdout_quotas

    classes = {f"c{i}": n for i, n in enumerate(sizes)}
    quotas = holdout_quotas(classes, fraction)
    n = sum(sizes)
    h = math.ceil(fraction * n)
    assert sum(quotas.values()) == h
    for c, k in classes.items():
        assert abs(quotas[c] - h * k / n) < 1


@SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "a", "a", "b", "c"]), st.integers(0, 20).map(lambda i: i / 20), st.integers(0, 5)),
        min_size=1,
        max_size=80,
    )
)
def test_bucketed_running_sum_matches_pandas(spark, data):
    from pyspark.sql import functions as F

    from fleetlens.operators.ranking import preceding_sum, share_bucket

    rows = [(g, s, w, i) for i, (g, s, w) in enumerate(data)]
    df = spark.createDataFrame(rows, "g string, s double, w long, id long")
    out = preceding_sum(df, ["g"], [F.col("s"), F.col("id")], share_bucket(F.col("s")), F.col("w"), "before")
    got = {r["id"]: r["before"] for r in out.collect()}
    pdf = pd.DataFrame(rows, columns=["g", "s", "w", "id"]).sort_values(["g", "s", "id"])
    pdf["before"] = pdf.groupby("g")["w"].cumsum() - pdf["w"]
    assert got == dict(zip(pdf["id"], pdf["before"]))


def _python_ride_ts(text):
    import datetime as dt
    import re

    layouts = [
        (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
        (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
        (r"\d{2}\.\d{2}\.\d{4} \d{2}:\d{2}", "%d.%m.%Y %H:%M"),
    ]
    for pattern, fmt in layouts:
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


parts = st.tuples(st.integers(1990, 2030), st.integers(0, 14), st.integers(0, 33), st.integers(0, 25), st.integers(0, 61), st.integers(0, 61))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([0, 1, 2]), parts), min_size=1, max_size=30))
def test_ride_dates_match_python(spark, data):
    from pyspark.sql import functions as F

    from fleetlens.functions.columns import parse_ride_date

    texts = []
    for layout, (y, mo, d, h, mi, s) in data:
        if layout == 0:
            texts.append(f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}")
        elif layout == 1:
            texts.append(f"{y:04d}-{mo:02d}-{d:02d}")
        else:
            texts.append(f"{d:02d}.{mo:02d}.{y:04d} {h:02d}:{mi:02d}")
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_ride_date(F.col("t"))).collect()]
    assert got == [_python_ride_ts(t) for t in texts]
