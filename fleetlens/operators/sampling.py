"""Stratified holdout splits and cross-validation folds.

Each car's place comes from a seeded hash of its key, ranked within its class
(see ``ranking``), so the result does not depend on input order or
partitioning and a large class is ranked across many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.ranking import rank_in_group


def holdout_quotas(class_sizes: dict[str, int], fraction: float) -> dict[str, int]:
    """Per-class holdout sizes by largest remainder.

    The holdout has ``ceil(fraction * n)`` rows; each class gets the floor of
    its share, and the rest go one each to the largest fractional parts (ties:
    larger class, then class name in code-point order).
    """
    n = sum(class_sizes.values())
    h = math.ceil(fraction * n)
    quotas = {c: h * k // n for c, k in class_sizes.items()}
    left = h - sum(quotas.values())
    order = sorted(class_sizes, key=lambda c: (-(h * class_sizes[c] % n), -class_sizes[c], c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def class_sizes(df: DataFrame, label: str) -> dict[str, int]:
    """Rows per class; one row per class reaches the driver."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def stratified_split(
    df: DataFrame,
    label: str = "target_class",
    key: str = "car_id",
    fraction: float = 0.2,
    seed: int = 42,
    out: str = "split",
) -> DataFrame:
    """Mark each labelled row 'holdout' or 'train', with exact per-class holdout sizes.

    Rows with a NULL label are left out. A class of a single row is an error,
    as it cannot be in both parts.
    """
    labelled = df.filter(F.col(label).isNotNull())
    sizes = class_sizes(labelled, label)
    single = sorted(c for c, k in sizes.items() if k < 2)
    if single:
        raise ValueError(f"classes with a single row cannot be split: {single}")
    quotas = holdout_quotas(sizes, fraction)
    quota = F.create_map(*[x for c, q in sorted(quotas.items()) for x in (F.lit(c), F.lit(q))])
    ranked = rank_in_group(labelled, [label], key, seed, "_rank")
    return ranked.withColumn(
        out, F.when(F.col("_rank") <= quota[F.col(label)], F.lit("holdout")).otherwise(F.lit("train"))
    ).drop("_rank")


def stratified_folds(
    df: DataFrame,
    label: str = "target_class",
    key: str = "car_id",
    folds: int = 3,
    seed: int = 42,
    out: str = "fold",
) -> DataFrame:
    """Assign each labelled row a fold 0..folds-1; per class, fold sizes differ by at most one."""
    labelled = df.filter(F.col(label).isNotNull())
    ranked = rank_in_group(labelled, [label], key, seed + 1, "_rank")
    return ranked.withColumn(out, ((F.col("_rank") - 1) % folds).cast("int")).drop("_rank")
