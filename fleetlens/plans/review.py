"""What people check: labels that similar cars contradict, and what speaks for a prediction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.model.classifier import fit_models
from fleetlens.operators.profiling import to_long
from fleetlens.operators.quantiles import exact_quantiles
from fleetlens.operators.sampling import stratified_folds
from fleetlens.plans.features import build_features
from fleetlens.plans.training import default_params, scoring_model
from fleetlens.session import run_dir
from fleetlens.sources.sinks import write_csv, write_parquet

REASONS = 3


def suspect_labels(spark: SparkSession, base_dir: str, out_dir: str | None = None, folds: int = 3) -> DataFrame:
    """Labelled cars with the class that a classifier fitted without them expects, and whether that contradicts the label.

    A label is suspect if another class is likelier, and at least as likely as that class's own
    cars are on average. Writes the suspect cars as a CSV list under ``out_dir``; labels and saved models stay as they are.
    """
    out_dir = out_dir or run_dir(spark, "label-review")
    cars = build_features(spark, base_dir, outputs=("train", "model_test")).where("target_class is not null")
    folded = stratified_folds(cars, folds=folds)
    params = default_params(spark, base_dir)
    models = spark.sparkContext.broadcast(fit_models(folded, [(params, fold) for fold in range(folds)], part="fold"))

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for fold, model in enumerate(models.value):
                own = frame[frame["fold"] == fold]
                if len(own):
                    p, each = model.probabilities(own), np.arange(len(own))
                    label = pd.Index(model.classes).get_indexer(own["target_class"])
                    yield own[["car_set", "car_id", "target_class"]].assign(
                        label_probability=np.where(label >= 0, p[each, np.maximum(label, 0)], 0.0),
                        likely_class=np.array(model.classes)[p.argmax(axis=1)], likely_probability=p.max(axis=1),
                    )

    judged = folded.mapInPandas(
        judge, "car_set string, car_id string, target_class string, label_probability double, likely_class string, likely_probability double"
    )
    judged = spark.read.parquet(write_parquet(judged, f"{out_dir}/cars"))
    usual = judged.groupBy(F.col("target_class").alias("likely_class")).agg(F.avg("label_probability").alias("_usual"))
    contradicted = (F.col("likely_class") != F.col("target_class")) & (F.col("likely_probability") >= F.col("_usual"))
    found = judged.join(usual, "likely_class", "left").select(*judged.columns, F.coalesce(contradicted, F.lit(False)).alias("suspect"))
    write_csv(found.where("suspect").drop("suspect"), f"{out_dir}/suspects")
    return found


def typical_values(cars: DataFrame, numbers: list[str], texts: list[str]) -> dict[str, float | str | None]:
    """The median of each number and the most frequent value of each text; missing values are skipped."""
    medians = exact_quantiles(to_long(cars.select(*numbers), numbers), "column_name", "value", [0.5])
    found = {c: medians.get(c, [None])[0] for c in numbers}
    for c in texts:
        top = cars.where(F.col(c).isNotNull()).groupBy(c).count().orderBy(F.desc("count"), c).first()
        found[c] = top[c] if top else None
    return found


def prediction_reasons(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """For each car to score, the features that speak most for its predicted class.

    ``effect`` is by how much the class's probability falls when only this feature takes its typical value.
    """
    model = scoring_model(spark, base_dir, model_path)
    names = sorted([*model.numbers, *model.texts])
    typical = typical_values(build_features(spark, base_dir, outputs=("train",)), model.numbers, model.texts)

    def explain(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            p, each = model.probabilities(frame), np.arange(len(frame))
            said = p.argmax(axis=1)
            effects = np.stack([
                p[each, said] - model.probabilities(frame.assign(**{c: typical[c]}).astype({c: object if c in model.texts else float}))[each, said]
                for c in names
            ], axis=1) if len(frame) else np.zeros((0, len(names)))
            order = np.argsort(-effects, axis=1, kind="stable")
            for rank in range(REASONS):
                feature = order[:, rank]
                numeric = np.array([c in model.numbers for c in names])[feature]
                values = frame[names].apply(lambda column: pd.to_numeric(column, errors="coerce") if column.name in model.numbers else np.nan)
                yield pd.DataFrame({
                    "car_id": frame["car_id"], "prediction": np.array(model.classes)[said], "rank": rank + 1, "feature": np.array(names)[feature],
                    "value": np.where(numeric, values.to_numpy(float, na_value=np.nan)[each, feature], np.nan),
                    "typical": np.array([typical[c] if c in model.numbers and typical[c] is not None else np.nan for c in names], float)[feature],
                    "effect": effects[each, feature],
                })

    cars = build_features(spark, base_dir, outputs=("test",)).select("car_id", *names)
    return cars.mapInPandas(explain, "car_id string, prediction string, rank int, feature string, value double, typical double, effect double")
