"""Exact quantiles of any number of groups, however large, in bounded memory.

Equal values of a group are first counted together, before the shuffle. The
counts then get the number of rows before them from a running sum that is
cut into buckets of neighbouring values, so that neither a group nor a column is
sorted in one task, and a task holds no more than one row at a time. The wanted
ranks are picked by comparing positions.

Quantiles are linear interpolations at position p * (n - 1) of the sorted
values, like numpy's default and DuckDB's ``quantile_cont``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.ranking import preceding_sum, value_bucket

def ranked_values(df: DataFrame, groups: list[str], value: str) -> DataFrame:
    """Each distinct present value of a group, as a double, with its ``rows`` and the rows ``before`` it."""
    number = F.col(value).cast("double")
    present = df.select(*groups, number.alias(value)).where(F.col(value).isNotNull() & ~F.isnan(value))
    counts = present.groupBy(*groups, value).agg(F.count("*").alias("rows"))
    return preceding_sum(counts, groups, [F.col(value)], value_bucket(F.col(value)), F.col("rows"), "before")


def grouped_quantiles(df: DataFrame, groups: list[str], value: str, probs: list[float], out: str = "quantiles") -> DataFrame:
    """One row per group with present values: the group and an array of its quantiles at ``probs``. Groups with a null key are left out."""
    ranked = ranked_values(df, groups, value)
    sizes = ranked.groupBy(*groups).agg(F.sum("rows").alias("_n"))
    placed = ranked.join(sizes, groups)

    def at(position: Column) -> Column:
        return F.max(F.when((F.col("before") <= position) & (position < F.col("before") + F.col("rows")), F.col(value)))

    picked, found = [], []
    for k, p in enumerate(probs):
        position = F.lit(float(p)) * (F.col("_n") - 1)
        picked += [at(F.floor(position)).alias(f"_low{k}"), at(F.ceil(position)).alias(f"_high{k}")]
        low, high = F.col(f"_low{k}"), F.col(f"_high{k}")
        found.append(F.when(low == high, low).otherwise(low + (position - F.floor(position)) * (high - low)))
    return placed.groupBy(*groups, "_n").agg(*picked).select(*groups, F.array(*found).alias(out))


def group_medians(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``<column>_median`` of each group for columns whose values hardly repeat; groups without any value are left out."""
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("_column"), F.col(c).cast("double").alias("_value")) for c in columns]))
    long = df.select(*keys, each.alias("_own")).select(*keys, "_own.*")
    medians = grouped_quantiles(long, [*keys, "_column"], "_value", [0.5])
    own = lambda c: F.max(F.when(F.col("_column") == c, F.col("quantiles")[0]))
    return medians.groupBy(*keys).agg(*[own(c).alias(f"{c}_median") for c in columns])


def exact_quantiles(long: DataFrame, group: str, value: str, probs: list[float]) -> dict[str, list[float]]:
    """{group: [quantile per prob]} on the driver, for few groups such as columns or series."""
    keyed = long.select(F.col(group).cast("string").alias("g"), F.col(value).alias("v"))
    return {r["g"]: list(r["quantiles"]) for r in grouped_quantiles(keyed, ["g"], "v", probs).collect()}
