"""Keyed roll-ups driven by an aggregation spec, and the fleet's two presets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlens.functions.columns import clean_nans, col
from fleetlens.functions.reducers import Reducer, resolve

Spec = dict[str, "str | Reducer | list[str | Reducer]"]

# Per-car repair features: destroy_degree mean, median, count; work_duration sum, mean.
REPAIR_SPEC: Spec = {
    "destroy_degree": ["mean", "median", "count"],
    "work_duration": ["sum", "mean"],
}

# Per-car ride features over plausible rides.
RIDE_SPEC: Spec = {
    "rating": ["mean", "median"],
    "ride_duration": ["mean", "median", "sum"],
    "ride_cost": ["mean", "median"],
    "speed_avg": ["mean", "median"],
    "speed_max": ["mean", "median"],
    "stop_times": ["mean", "median", "sum"],
    "distance": ["mean", "median", "sum"],
    "refueling": ["sum"],
}


def spec_items(spec: Spec) -> list[tuple[str, Reducer]]:
    """Flatten a spec into (column, reducer) pairs, in spec order.

    A bare reducer counts as a list of one.
    """
    items = []
    for column, reducers in spec.items():
        if isinstance(reducers, (str, Reducer)):
            reducers = [reducers]
        if not reducers:
            raise ValueError(f"no reducers given for column {column!r}")
        items.extend((column, resolve(r)) for r in reducers)
    return items


def output_names(spec: Spec) -> list[str]:
    return [f"{c}_{r.name}" for c, r in spec_items(spec)]


def group_aggregate(
    df: DataFrame,
    keys: list[str],
    spec: Spec,
    used_columns: list[str] | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Group ``df`` by ``keys`` and apply ``spec``; outputs are named ``<column>_<reducer>``.

    Rows with a missing key form no group. NaN counts as missing. Only the
    keys and the spec's columns are read, so the scan reads nothing else.
    With ``ordered`` the groups come sorted by their keys (a range-partitioned
    sort); otherwise their order is unspecified.
    """
    if not keys:
        raise ValueError("group_aggregate needs at least one key")
    items = spec_items(spec)
    if not items:
        raise ValueError("group_aggregate needs a non-empty spec")
    available = used_columns if used_columns is not None else df.columns
    needed = list(dict.fromkeys(keys + [c for c, _ in items]))
    absent = [c for c in needed if c not in available]
    if absent:
        raise ValueError(f"columns {absent} are not in the input")
    data = clean_nans(df.select(*[col(c) for c in needed]))
    data = data.dropna(subset=keys)
    exprs = [r.build(col(c)).alias(f"{c}_{r.name}") for c, r in items]
    out = data.groupBy(*[col(k) for k in keys]).agg(*exprs)
    return out.orderBy(*[col(k) for k in keys]) if ordered else out
