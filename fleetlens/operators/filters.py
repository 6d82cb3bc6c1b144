"""Row filters: outlier bounds, the long-lived tail, segments, row predicates."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.columns import col, segment_of

# Upper bounds of a plausible ride: under 300 minutes, cost under 4000, distance under 7000.
RIDE_BOUNDS = {"ride_duration": 300, "ride_cost": 4000, "distance": 7000}

# Time to breakdown above which a car belongs to the long-lived tail.
TAIL_BOUND = 15000


def below_bounds(bounds: dict[str, float]) -> Column:
    """True when every column is strictly below its bound.

    A NULL fails the comparison, and so does NaN, which Spark orders above
    every number, so a missing value drops the row.
    """
    return reduce(lambda a, b: a & b, [col(c) < F.lit(v) for c, v in bounds.items()])


def bound_filter(df: DataFrame, bounds: dict[str, float]) -> DataFrame:
    """Keep rows strictly below every bound; the predicate reaches the Parquet scan."""
    return df.filter(below_bounds(bounds))


def ride_outlier_filter(rides: DataFrame, bounds: dict[str, float] = RIDE_BOUNDS) -> DataFrame:
    """Keep only plausible rides."""
    return bound_filter(rides, bounds)


def tail_filter(df: DataFrame, column: str = "target_reg", bound: float = TAIL_BOUND) -> DataFrame:
    """Rows whose ``column`` is strictly above ``bound``; NULL and NaN are dropped."""
    c = col(column)
    return df.filter((c > F.lit(bound)) & ~F.isnan(c))


def with_segment(cars: DataFrame, column: str = "car_type") -> DataFrame:
    """Add ``segment`` ('elite', 'common') and drop cars in neither, by exact type."""
    return cars.withColumn("segment", segment_of(col(column))).filter(F.col("segment").isNotNull())


def row_predicate_filter(
    df: DataFrame,
    predicate: Column | Callable[[pd.DataFrame], pd.Series],
    columns: list[str] | None = None,
) -> DataFrame:
    """Keep the rows for which ``predicate`` is true.

    A ``Column`` predicate stays in the JVM and can reach the scan. A Python
    callable is applied batch-wise by a pandas UDF to the listed columns (as a
    pandas DataFrame) and must return a boolean Series; NULL results drop the
    row.
    """
    if isinstance(predicate, Column):
        return df.filter(predicate)
    if columns is None:
        columns = df.columns

    @F.pandas_udf(T.BooleanType())
    def keep(batch: pd.DataFrame) -> pd.Series:
        return predicate(batch).fillna(False).astype(bool)

    return df.filter(keep(F.struct(*[col(c) for c in columns])))


def select_columns(df: DataFrame, columns: list[str] | None = None, positions: slice | None = None) -> DataFrame:
    """Keep columns by name (all when none are given) or by a slice of positions."""
    if positions is not None:
        return df.select(*[col(c) for c in df.columns[positions]])
    if columns is None:
        return df
    absent = [c for c in columns if c not in df.columns]
    if absent:
        raise ValueError(f"columns {absent} are not in the table")
    return df.select(*[col(c) for c in columns])


def drop_columns(df: DataFrame, columns: list[str], missing_ok: bool = False) -> DataFrame:
    """Drop ``columns``; an absent column is an error unless ``missing_ok``."""
    absent = [c for c in columns if c not in df.columns]
    if absent and not missing_ok:
        raise ValueError(f"columns {absent} are not in the table")
    return df.drop(*[c for c in columns if c in df.columns])
