"""Table profiles and the numbers behind the analysis charts.

Everything returns a DataFrame. Statistics skip missing values (NULL and
NaN). Per-series statistics that shape a second pass (bin edges, fences,
bandwidths) are one row per series and are read on the driver as literals,
so the second pass is a plain scan with no join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.columns import col, nan_to_null, present
from fleetlens.operators.quantiles import exact_quantiles

QUANTILES = [0.25, 0.5, 0.75]
#: Rows that a bootstrap weighs at once, and groups whose sums a task holds.
RESAMPLED = 1000


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: position, type, row count, column count and present values.

    A single aggregate counts everything in one scan.
    """
    fields = df.schema.fields
    counts = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = col(f.name)
        ok = present(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.isNotNull()
        counts.append(F.count(F.when(ok, 1)).alias(f"_n{i}"))
    row = df.agg(*counts)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(i).alias("position"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"_n{i}").alias("non_null_count"),
                )
                for i, f in enumerate(fields)
            ]
        )
    )
    return row.select(F.col("_rows").alias("row_count"), per_column.alias("c")).select(
        F.lit(table_name).alias("table_name"),
        "c.column_name",
        "c.position",
        "c.data_type",
        "row_count",
        F.lit(len(fields)).alias("column_count"),
        "c.non_null_count",
    )


def to_long(df: DataFrame, columns: list[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """Stack ``columns`` into (name, value) rows, values as double with NaN as NULL.

    Other columns of ``df`` are carried along.
    """
    keep = [c for c in df.columns if c not in columns]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias(name), nan_to_null(col(c).cast("double")).alias(value)) for c in columns])
    )
    return df.select(*[col(c) for c in keep], stacked.alias("_kv")).select(*keep, f"_kv.{name}", f"_kv.{value}")


def describe_numeric(df: DataFrame, columns: list[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column.

    Exact quartiles interpolate linearly at position p*(count-1); the
    approximate mode returns present values within ``1/accuracy`` of the rank.
    """
    spark = df.sparkSession
    long = to_long(df.select(*[col(c) for c in columns]), columns).filter(F.col("value").isNotNull())
    moments = {"count": F.count, "mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    if exact:
        values = [nan_to_null(col(c).cast("double")) for c in columns]
        row = df.agg(*[f(v) for v in values for f in moments.values()]).first()
        stats = [(c, *row[i * len(moments) : (i + 1) * len(moments)]) for i, c in enumerate(columns)]
        qs = exact_quantiles(long, "column_name", "value", QUANTILES)
        stats = spark.createDataFrame(stats, "column_name string, count bigint, mean double, std double, min double, max double")
        quartiles = spark.createDataFrame(
            [(c, [float(x) for x in q]) for c, q in qs.items()], "column_name string, _q array<double>"
        )
        stats = stats.join(quartiles, "column_name", "left")
    else:
        q = F.percentile_approx(F.col("value"), F.array(*[F.lit(p) for p in QUANTILES]), accuracy)
        stats = long.groupBy("column_name").agg(*[f("value").alias(name) for name, f in moments.items()], q.alias("_q"))
    all_columns = spark.createDataFrame([(c,) for c in columns], "column_name string")
    out = all_columns.join(stats, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        "std",
        F.col("min").cast("double").alias("min"),
        *[F.col("_q")[i].cast("double").alias(f"q{int(p * 100)}") for i, p in enumerate(QUANTILES)],
        F.col("max").cast("double").alias("max"),
    )
    return out


def _bin_index(x: Column, lo: Column, w: Column, n: Column) -> Column:
    """Bin of ``x`` among ``n`` bins [lo + i*w, lo + (i+1)*w); the last also holds the top.

    The first guess from division is corrected against the bin edges as
    computed, so edge values land exactly where the edges say.
    """
    i = F.least(F.floor((x - lo) / w), n - 1)
    i = F.when(x < lo + i * w, i - 1).otherwise(i)
    i = F.when((i < n - 1) & (x >= lo + (i + 1) * w), i + 1).otherwise(i)
    return F.greatest(i, F.lit(0)).cast("int")


def _lookup(series_values: dict, key: Column) -> Column:
    return F.create_map(*[x for k, v in series_values.items() for x in (F.lit(k), F.lit(v))])[key]


def binned_counts(long: DataFrame, series: str, value: str, edges: dict[str, tuple[float, float, int]]) -> DataFrame:
    """Counts of ``value`` per series and bin, with every bin present (empty ones as 0).

    ``edges`` maps a series to (lo, width, bins); series not in it are dropped.
    """
    spark = long.sparkSession
    s = F.col(series)
    known = long.filter(F.col(value).isNotNull() & s.isin(*edges.keys()))
    lo = _lookup({k: float(v[0]) for k, v in edges.items()}, s)
    w = _lookup({k: float(v[1]) for k, v in edges.items()}, s)
    n = _lookup({k: int(v[2]) for k, v in edges.items()}, s)
    counts = known.select(s.alias("series"), _bin_index(F.col(value), lo, w, n).alias("bin")).groupBy(
        "series", "bin"
    ).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.createDataFrame(
        [(k, i, lo_ + i * w_, lo_ + (i + 1) * w_) for k, (lo_, w_, n_) in edges.items() for i in range(int(n_))],
        "series string, bin int, bin_lo double, bin_hi double",
    )
    return grid.join(counts, ["series", "bin"], "left").select(
        F.col("series").alias(series),
        "bin",
        "bin_lo",
        "bin_hi",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def equal_width_edges(long: DataFrame, series: str, value: str, bins: dict[str, int]) -> dict[str, tuple[float, float, int]]:
    """(lo, width, bins) per series from its min and max; equal min and max widen by 0.5 each way."""
    rows = (
        long.filter(F.col(value).isNotNull())
        .groupBy(series)
        .agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
        .collect()
    )
    edges = {}
    for r in rows:
        if r[series] not in bins:
            continue
        lo, hi = float(r["lo"]), float(r["hi"])
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        n = bins[r[series]]
        edges[r[series]] = (lo, (hi - lo) / n, n)
    return edges


def histograms(long: DataFrame, series: str, value: str, bins: dict[str, int]) -> DataFrame:
    """Equal-width histograms of several series in two scans, whatever their number."""
    return binned_counts(long, series, value, equal_width_edges(long, series, value, bins))


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram of one column: bin, bin_lo, bin_hi, count."""
    long = df.select(F.lit(column).alias("_series"), nan_to_null(col(column).cast("double")).alias("_v"))
    return histograms(long, "_series", "_v", {column: bins}).drop("_series")


def auto_width_histogram(df: DataFrame, column: str) -> DataFrame:
    """Histogram whose bin width is the smaller of the Sturges and Freedman-Diaconis widths.

    w = min(R / (log2(n) + 1), 2 * IQR / n^(1/3)), Sturges alone when IQR is
    0; k = max(1, ceil(R / w)) bins of width w from the minimum. When the range
    is 0 there is one bin over [min - 0.5, max + 0.5].
    """
    v = nan_to_null(col(column).cast("double"))
    values = df.select(v.alias("_v")).filter(F.col("_v").isNotNull())
    stats = values.agg(F.count("_v").alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi")).first()
    n = stats["n"]
    if not n:
        return df.sparkSession.createDataFrame([], "bin int, bin_lo double, bin_hi double, count bigint")
    lo, hi = float(stats["lo"]), float(stats["hi"])
    r = hi - lo
    if r == 0:
        edges = {"v": (lo - 0.5, 1.0, 1)}
    else:
        q1, q3 = exact_quantiles(values.withColumn("_g", F.lit("v")), "_g", "_v", [0.25, 0.75])["v"]
        iqr = float(q3 - q1)
        w = r / (math.log2(n) + 1)
        if iqr > 0:
            w = min(w, 2 * iqr / n ** (1 / 3))
        edges = {"v": (lo, w, max(1, math.ceil(r / w)))}
    long = values.select(F.lit("v").alias("_series"), F.col("_v"))
    return binned_counts(long, "_series", "_v", edges).drop("_series")


def density_curves(long: DataFrame, series: str, value: str, bins: dict[str, int], points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points per series, Scott bandwidth.

    h = s * n^(-1/5); density(x) = sum exp(-((x - v) / h)^2 / 2) / (n h sqrt(2 pi));
    count_scale = density * n * (max - min) / bins. Values are first counted
    per distinct value, then each distinct value adds its kernel to the fixed
    grid; the sums are partial-aggregated before the shuffle. Series with
    fewer than two values or no spread give no rows.
    """
    vals = long.filter(F.col(value).isNotNull())
    stats = vals.groupBy(series).agg(
        F.count(value).alias("n"), F.stddev_samp(value).alias("s"), F.min(value).alias("lo"), F.max(value).alias("hi")
    ).collect()
    params = {}
    for r in stats:
        if r[series] in bins and r["n"] >= 2 and r["s"] and r["s"] > 0:
            params[r[series]] = (r["n"], r["s"] * r["n"] ** -0.2, float(r["lo"]), float(r["hi"]))
    spark = long.sparkSession
    if not params:
        return spark.createDataFrame([], "series string, point int, x double, density double, count_scale double")
    s = F.col(series)
    lo = _lookup({k: p[2] for k, p in params.items()}, s)
    step = _lookup({k: (p[3] - p[2]) / (points - 1) for k, p in params.items()}, s)
    h = _lookup({k: p[1] for k, p in params.items()}, s)
    distinct = vals.filter(s.isin(*params.keys())).groupBy(series, value).agg(F.count(F.lit(1)).alias("_c"))
    grid = distinct.select(
        s.alias("series"), F.col(value).alias("_v"), "_c", lo.alias("_lo"), step.alias("_step"), h.alias("_h"),
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
    )
    x = F.col("_lo") + F.col("point") * F.col("_step")
    kernel = F.col("_c") * F.exp(-F.pow((x - F.col("_v")) / F.col("_h"), 2) / 2)
    sums = grid.groupBy("series", "point").agg(F.sum(kernel).alias("_k"))
    n = _lookup({k: float(p[0]) for k, p in params.items()}, F.col("series"))
    hh = _lookup({k: p[1] for k, p in params.items()}, F.col("series"))
    lo2 = _lookup({k: p[2] for k, p in params.items()}, F.col("series"))
    step2 = _lookup({k: (p[3] - p[2]) / (points - 1) for k, p in params.items()}, F.col("series"))
    width = _lookup({k: (p[3] - p[2]) / bins[k] for k, p in params.items()}, F.col("series"))
    density = F.col("_k") / (n * hh * math.sqrt(2 * math.pi))
    return sums.select(
        "series",
        F.col("point").cast("int").alias("point"),
        (lo2 + F.col("point") * step2).alias("x"),
        density.alias("density"),
        (density * n * width).alias("count_scale"),
    )


def box_fences(df: DataFrame, column: str, whisker: float = 1.5) -> dict:
    """Quartiles and fences of a column, read on the driver (one row)."""
    values = df.select(F.lit("v").alias("_g"), nan_to_null(col(column).cast("double")).alias("_v"))
    values = values.filter(F.col("_v").isNotNull())
    n = values.count()
    if not n:
        return {"n": 0, "q1": None, "median": None, "q3": None, "low": None, "high": None}
    q1, med, q3 = (float(x) for x in exact_quantiles(values, "_g", "_v", QUANTILES)["v"])
    iqr = q3 - q1
    return {"n": n, "q1": q1, "median": med, "q3": q3, "low": q1 - whisker * iqr, "high": q3 + whisker * iqr}


def box_stats(df: DataFrame, column: str, whisker: float = 1.5) -> DataFrame:
    """n, quartiles, whiskers (furthest values inside the fences) and the outlier count."""
    spark = df.sparkSession
    f = box_fences(df, column, whisker)
    schema = "n bigint, q1 double, median double, q3 double, lower_whisker double, upper_whisker double, outliers bigint"
    if not f["n"]:
        return spark.createDataFrame([(0, None, None, None, None, None, 0)], schema)
    v = nan_to_null(col(column).cast("double"))
    low, high = F.lit(f["low"]), F.lit(f["high"])
    return df.agg(
        F.lit(f["n"]).cast("long").alias("n"),
        F.lit(f["q1"]).alias("q1"),
        F.lit(f["median"]).alias("median"),
        F.lit(f["q3"]).alias("q3"),
        F.min(F.when(v >= low, v)).alias("lower_whisker"),
        F.max(F.when(v <= high, v)).alias("upper_whisker"),
        F.count(F.when((v < low) | (v > high), 1)).alias("outliers"),
    )


def box_outliers(df: DataFrame, column: str, whisker: float = 1.5) -> DataFrame:
    """The rows of ``df`` whose ``column`` lies beyond the box-plot fences."""
    f = box_fences(df, column, whisker)
    if not f["n"]:
        return df.limit(0)
    v = nan_to_null(col(column).cast("double"))
    return df.filter((v < F.lit(f["low"])) | (v > F.lit(f["high"])))


def category_mean(df: DataFrame, groups: list[str], value: str, count_name: str = "cars") -> DataFrame:
    """Per group (NULL keys dropped): rows with a present value, and their mean."""
    v = nan_to_null(col(value).cast("double"))
    data = df.dropna(subset=groups)
    return data.groupBy(*[col(g) for g in groups]).agg(
        F.count(v).alias(count_name), F.avg(v).alias(f"mean_{value}")
    )


def _poisson_one(rows: np.ndarray, replicates: int, terms: int = 12) -> np.ndarray:
    """A Poisson(1) draw for every row's hash and replicate, by the inverse distribution function."""
    mixed = rows.astype(np.uint64)[:, None] + np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    uniform = ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53
    below = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(terms)])
    return np.sum([uniform >= edge for edge in below], axis=0, dtype=np.uint8)


def bootstrap_mean_ci(
    df: DataFrame,
    group: str,
    value: str,
    key: str,
    replicates: int = 1000,
    level: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Per group: n, exact mean and a bootstrap interval of the mean.

    Poisson bootstrap: in replicate b every row gets a Poisson(1) weight drawn
    from a seeded hash of (key, b). No row is copied: each task adds up the weighted
    sums of all replicates in one array per group, and only these are shuffled.
    The interval is the (1-level)/2 and (1+level)/2 quantiles of the replicate means.
    """
    v = nan_to_null(col(value).cast("double"))
    data = df.select(col(group).alias("_g"), col(key).alias("_k"), v.alias("_v")).filter(
        F.col("_g").isNotNull() & F.col("_v").isNotNull()
    )
    exact = data.groupBy("_g").agg(F.count("_v").alias("n"), F.avg("_v").alias("mean"))

    def resample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}

        def added() -> pa.RecordBatch:
            groups = list(sums)
            total, weight = (pa.array([sums[g][side] for g in groups], pa.list_(pa.float64())) for side in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(groups, kind), total, weight], ["_g", "_sums", "_weights"])

        for batch in batches:
            kind = batch.column(0).type
            codes = batch.column(0).dictionary_encode()
            numbers, names = codes.indices.to_numpy(), codes.dictionary.to_pylist()
            hashes, values = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            for at in range(0, len(values), RESAMPLED):
                part = slice(at, at + RESAMPLED)
                weights = _poisson_one(hashes[part], replicates).astype(float)
                for number in np.unique(numbers[part]):
                    own = numbers[part] == number
                    total = sums.setdefault(names[number], np.zeros((2, replicates)))
                    total += np.stack([values[part][own] @ weights[own], weights[own].sum(axis=0)])
            if len(sums) > RESAMPLED:
                yield added()
                sums.clear()
        if sums:
            yield added()

    hashed = data.select("_g", F.xxhash64(F.lit(seed), F.col("_k")).alias("_k"), "_v")
    group_type = data.schema["_g"].dataType.simpleString()
    totals = hashed.mapInArrow(resample, f"_g {group_type}, _sums array<double>, _weights array<double>")
    weighted = (
        totals.select("_g", F.posexplode(F.arrays_zip("_sums", "_weights")).alias("_b", "_own"))
        .groupBy("_g", "_b").agg(F.sum("_own._sums").alias("_sw"), F.sum("_own._weights").alias("_n"))
    )
    lo_p, hi_p = (1 - level) / 2, (1 + level) / 2
    ci = (
        weighted.filter(F.col("_n") > 0)
        .groupBy("_g")
        .agg(F.percentile(F.col("_sw") / F.col("_n"), F.array(F.lit(lo_p), F.lit(hi_p))).alias("_ci"))
    )
    out = exact.join(ci, "_g", "left")
    low = F.least(F.col("_ci")[0], F.col("mean"))
    high = F.greatest(F.col("_ci")[1], F.col("mean"))
    return out.select(
        F.col("_g").alias(group),
        F.col("n").cast("long").alias("n"),
        F.col("mean").alias(f"mean_{value}"),
        F.when(F.col("n") == 1, F.col("mean")).otherwise(low).alias("ci_low"),
        F.when(F.col("n") == 1, F.col("mean")).otherwise(high).alias("ci_high"),
    )


def top_and_bottom(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The first and last ``n`` rows by ``key`` as (end, rank, row...); a top-k, not a full sort."""
    from pyspark.sql import Window

    head = df.orderBy(F.col(key).asc()).limit(n)
    tail = df.orderBy(F.col(key).desc()).limit(n)

    def ranked(part: DataFrame, end: str, asc: bool) -> DataFrame:
        w = Window.orderBy(F.col(key).asc() if asc else F.col(key).desc())
        return part.select(F.lit(end).alias("end"), F.row_number().over(w).cast("int").alias("rank"), *df.columns)

    return ranked(head, "head", True).unionByName(ranked(tail, "tail", False))
