"""Named reducers for aggregation specs.

A spec maps a column to reducer names, as in ``{"ride_cost": ["mean",
"median"]}``. Every name resolves to a built-in Spark aggregate, all of which
aggregate partially before the shuffle, so a car holding a large share of the
rows is pre-combined on every map task instead of landing whole in one task.
Statistics skip missing values, like pandas: a sum over no present value is 0,
a mean or median NULL.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Reducer:
    """A named aggregate: ``build`` maps the input column to an aggregate column."""

    name: str
    build: Callable[[Column], Column]


def _sum_or_zero(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0))


def _approx_median(accuracy: int) -> Callable[[Column], Column]:
    def build(c: Column) -> Column:
        return F.percentile_approx(c, 0.5, accuracy).cast("double")

    return build


NAMED_REDUCERS: dict[str, Callable[[Column], Column]] = {
    "mean": F.avg,
    # Exact median, the middle pair averaged. The partial buffer holds one
    # count per distinct value of the group.
    "median": lambda c: F.median(c).cast("double"),
    "sum": _sum_or_zero,
    "count": F.count,
    "min": F.min,
    "max": F.max,
    "std": F.stddev_samp,
    "var": F.var_samp,
    "nunique": F.count_distinct,
    "size": lambda c: F.count(F.lit(1)),
    # Approximate variants for groups too large or too varied for exact ones.
    # The quantile sketch keeps its rank error within 1/accuracy.
    "approx_median": _approx_median(10000),
    "approx_nunique": lambda c: F.approx_count_distinct(c, 0.01),
}


def resolve(reducer: str | Reducer) -> Reducer:
    if isinstance(reducer, Reducer):
        return reducer
    if isinstance(reducer, str):
        try:
            return Reducer(reducer, NAMED_REDUCERS[reducer])
        except KeyError:
            raise ValueError(f"unknown reducer {reducer!r}; known: {sorted(NAMED_REDUCERS)}") from None
    raise TypeError(f"a reducer is a name or a Reducer, not {type(reducer).__name__}")
