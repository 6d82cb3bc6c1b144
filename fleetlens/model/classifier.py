"""The breakdown classifier on Spark tables: fitting, scoring, saving and loading.

Every fit uses all of its labelled rows. Up to ``ONE_TASK_ROWS`` of them go to one task,
and many fits run side by side; beyond that, tasks add up the gradient histograms of
all fits together. Both ways give the same trees, and no rows pass through the driver.
Scoring is distributed over the table to score.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.model.booster import Booster, BoostParams, fit_booster
from fleetlens.model.distributed import Fit, fit_side_by_side

#: Labelled rows up to which a fit is one task: a tree then takes about as long as the Spark jobs that
#: would grow it over many tasks, and the rows take some hundred megabytes.
ONE_TASK_ROWS = 250_000
NOT_FEATURES = {"car_id", "car_set", "target_reg", "target_class", "split", "fold", "segment", "prediction"}


def feature_columns(df: DataFrame, exclude=NOT_FEATURES) -> tuple[list[str], list[str]]:
    """(text columns, number columns) used as features."""
    texts = [f.name for f in df.schema if f.name not in exclude and isinstance(f.dataType, T.StringType)]
    numbers = [f.name for f in df.schema if f.name not in exclude and isinstance(f.dataType, (T.NumericType, T.BooleanType))]
    return texts, numbers


def fit_models(
    train: DataFrame, jobs: list[tuple], label: str = "target_class", part: str | None = None, exclude=NOT_FEATURES
) -> list[Booster]:
    """Fit one classifier per job on the labelled rows of ``train``.

    A job is the settings, the value of the column ``part`` whose rows it leaves out (or None) and, if any, the features that it does without.
    """
    labelled = train.where(F.col(label).isNotNull())
    texts, numbers = feature_columns(train, exclude | ({part} if part else set()))
    used = lambda names, without=(): [c for c in names if c not in without]
    fits = [Fit(params, used(numbers, *without), used(texts, *without), left_out) for params, left_out, *without in jobs]
    sizes = {r[0]: r[1] for r in labelled.groupBy(F.col(part) if part else F.lit(None)).count().collect()}
    if max(sum(sizes.values()) - (0 if f.left_out is None else sizes.get(f.left_out, 0)) for f in fits) > ONE_TASK_ROWS:
        return fit_side_by_side(labelled, label, fits, part)
    mine = F.explode(F.array_compact(F.array(*[
        F.lit(i) if f.left_out is None else F.when(~F.col(part).eqNullSafe(f.left_out), i) for i, f in enumerate(fits)
    ])))
    used_by_any = list(dict.fromkeys(c for f in fits for c in [*f.numbers, *f.texts]))
    dealt = labelled.select(F.col(f"`{label}`"), *[F.col(f"`{c}`") for c in used_by_any], mine.alias("_fit"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All rows of a task belong to one fit."""
        if own := list(batches):
            rows = pa.Table.from_batches(own).to_pandas()
            job = int(rows["_fit"].iloc[0])
            model = fit_booster(rows, label, fits[job].numbers, fits[job].texts, fits[job].params)
            yield pa.RecordBatch.from_pydict({"job": [job], "model": [pickle.dumps(model)]})

    found = dealt.repartitionById(len(fits), F.col("_fit")).mapInArrow(fit, "job bigint, model binary").collect()
    if len(found) < len(fits):
        raise ValueError("need at least two classes to train, found no labelled rows")
    return [pickle.loads(r["model"]) for r in sorted(found)]


def fit_classifier(train: DataFrame, params: BoostParams, label: str = "target_class", exclude=NOT_FEATURES) -> Booster:
    """Fit the classifier on the labelled rows of ``train``."""
    return fit_models(train, [(params, None)], label, exclude=exclude)[0]


def over_all_cores(df: DataFrame, key: str = "car_id") -> DataFrame:
    """The rows dealt over all cores. Many trees take long over a table that is small enough in bytes to be one task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def model_classes(model: Booster) -> list[str]:
    return model.classes


def score(model: Booster, df: DataFrame, drop=("target_class", "target_reg")) -> DataFrame:
    """Apply ``model`` to ``df`` after dropping target columns; adds prediction and p_<class>.

    The prediction is the class with the largest probability, ties going to the
    first in code-point order. Other columns pass through unchanged.
    """
    own = df.drop(*[c for c in drop if c in df.columns])
    names = [*model.numbers, *model.texts]

    @F.pandas_udf("array<double>")
    def probabilities(features: pd.DataFrame) -> pd.Series:
        return pd.Series(list(model.probabilities(features)))

    found = own.withColumn("_found", probabilities(F.struct(*[F.col(f"`{c}`") for c in names])))
    p = [F.col("_found")[i] for i in range(len(model.classes))]
    best = reduce(lambda done, i: done.when(p[i] == F.array_max("_found"), F.lit(model.classes[i])), range(len(p)), F)
    added = {"prediction", *(f"p_{c}" for c in model.classes)}
    return found.select(
        *[F.col(f"`{c}`") for c in own.columns if c not in added], best.alias("prediction"),
        *[x.alias(f"p_{c}") for x, c in zip(p, model.classes)],
    )


def save_model(model: Booster, path: str) -> str:
    """Save as three tables: classes, feature columns and trees. ``path`` must be new."""
    spark = SparkSession.active()
    spark.createDataFrame([(model.classes, model.start.tolist())], "classes array<string>, start array<double>").write.parquet(f"{path}/classes")
    columns = [(i, c, b.tolist(), None) for i, (c, b) in enumerate(zip(model.numbers, model.borders))]
    columns += [(len(columns) + i, c, None, list(k)) for i, (c, k) in enumerate(zip(model.texts, model.categories))]
    spark.createDataFrame(columns, "position int, name string, borders array<double>, categories array<string>").write.parquet(f"{path}/columns")
    trees = [(i, c.tolist(), k.tolist(), v.tolist()) for i, (c, k, v) in enumerate(zip(model.columns, model.cuts, model.leaves))]
    spark.createDataFrame(trees, "tree int, columns array<int>, cuts array<int>, leaves array<array<double>>").write.parquet(f"{path}/trees")
    return path


def load_model(path: str) -> Booster:
    spark = SparkSession.active()
    head = spark.read.parquet(f"{path}/classes").first()
    columns = spark.read.parquet(f"{path}/columns").orderBy("position").collect()
    trees = spark.read.parquet(f"{path}/trees").orderBy("tree").collect()
    numbers, texts = [r for r in columns if r.borders is not None], [r for r in columns if r.borders is None]
    return Booster(
        head.classes, [r.name for r in numbers], [r.name for r in texts], [np.array(r.borders) for r in numbers],
        [r.categories for r in texts], np.array(head.start), np.array([r["columns"] for r in trees]),
        np.array([r.cuts for r in trees]), np.array([r.leaves for r in trees]),
    )
