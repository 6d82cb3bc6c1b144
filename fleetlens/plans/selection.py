"""Which features are worth having: trials of candidate features and the importance of those in use."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.model.classifier import feature_columns, fit_classifier
from fleetlens.model.tuning import cross_validate
from fleetlens.operators.aggregate import Spec, group_aggregate, output_names
from fleetlens.operators.filters import ride_outlier_filter
from fleetlens.operators.joins import attach_features
from fleetlens.operators.quantiles import group_medians
from fleetlens.plans.activity import rider_features
from fleetlens.plans.features import build_features
from fleetlens.plans.training import default_params, labelled_train_features
from fleetlens.session import run_dir
from fleetlens.sources.sinks import write_parquet
from fleetlens.sources.tables import read_rides

# Driving style varies continuously, so its medians are taken apart, in memory that doesn't grow with a car's rides.
DRIVING_SPEC: Spec = {"user_ride_quality": ["mean"], "deviation_normal": ["mean"]}
#: Cars among which one task exchanges values.
EXCHANGED = 20_000


def feature_set_trial(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated macro recall with and without each group of candidate features.

    The groups are the riders of a car and its driving style. All sets see the
    same folds and settings, so ``gain`` over ``base`` is due to the features.
    All fits run side by side.
    """
    riders = rider_features(spark, base_dir)
    rides = ride_outlier_filter(read_rides(spark, base_dir))
    driving = group_aggregate(rides, ["car_id"], DRIVING_SPEC)
    medians = group_medians(rides, ["car_id"], list(DRIVING_SPEC))
    everything = attach_features(labelled_train_features(spark, base_dir), [riders, driving, medians])
    cars = spark.read.parquet(write_parquet(everything, run_dir(spark, "feature-trial")))
    about_riders, about_driving = riders.drop("car_id").columns, output_names(DRIVING_SPEC) + medians.drop("car_id").columns
    left_out = {"base": about_riders + about_driving, "riders": about_driving, "driving": about_riders, "all": []}
    params = default_params(spark, base_dir)
    tried = cross_validate(cars, [(k, params) for k in range(len(left_out))], without=dict(enumerate(left_out.values())))
    rows = [
        (name, sum(map(len, feature_columns(cars.drop(*columns)))), found.fold_0, found.fold_1, found.fold_2, found.mean_cv_recall)
        for (name, columns), found in zip(left_out.items(), sorted(tried.collect(), key=lambda r: r.candidate_id))
    ]
    return spark.createDataFrame(
        [(*row, row[-1] - rows[0][-1]) for row in rows],
        "feature_set string, features int, fold_0 double, fold_1 double, fold_2 double, mean_cv_recall double, gain double",
    )


def feature_importance(spark: SparkSession, base_dir: str, repeats: int = 5, seed: int = 42) -> DataFrame:
    """How much macro recall on the gate cars drops when the values of one feature change places.

    Every repeat deals the cars at random into blocks of about ``EXCHANGED``,
    and values change places within a block, so no task holds the whole table.
    """
    model = fit_classifier(labelled_train_features(spark, base_dir), default_params(spark, base_dir))
    gate = build_features(spark, base_dir, outputs=("model_test",)).where("target_class is not null")
    names = sorted([*model.numbers, *model.texts])
    blocks = 1 + gate.count() // EXCHANGED
    dealt = gate.select("car_id", "target_class", *names, F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("repeat"))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "repeat", "car_id"), F.lit(blocks)))

    def exchange(key: tuple, cars: pd.DataFrame) -> pd.DataFrame:
        cars = cars.sort_values("car_id", ignore_index=True)
        random = np.random.default_rng([seed, *map(int, key)])
        parts = []
        for name in [None, *names]:
            tried = cars if name is None else cars.assign(**{name: cars[name].take(random.permutation(len(cars))).array})
            said = np.array(model.classes)[model.probabilities(tried).argmax(axis=1)]
            right = pd.DataFrame({"class_label": cars["target_class"], "correct": said == cars["target_class"]})
            counts = right.groupby("class_label")["correct"].agg(["size", "sum"]).reset_index()
            parts.append(counts.set_axis(["class_label", "cars", "correct"], axis=1).assign(feature=name, repeat=key[0]))
        return pd.concat(parts)[["repeat", "feature", "class_label", "cars", "correct"]]

    counts = dealt.groupBy("repeat", "block").applyInPandas(
        exchange, "repeat int, feature string, class_label string, cars bigint, correct bigint"
    )
    # A row per repeat, feature and class, whatever the number of cars.
    found = counts.groupBy("repeat", "feature", "class_label").agg((F.sum("correct") / F.sum("cars")).alias("recall")).toPandas()
    found = found.sort_values("class_label").fillna({"feature": ""})
    recalls = found.groupby(["feature", "repeat"])["recall"].mean().unstack("repeat")
    baseline = float(recalls.loc[""].iloc[0])
    drops = (baseline - recalls.drop(index="")).mean(axis=1)
    order = sorted(drops.items(), key=lambda item: (-item[1], item[0]))
    return spark.createDataFrame(
        [(name, baseline, baseline - float(drop), float(drop), rank) for rank, (name, drop) in enumerate(order, 1)],
        "feature string, baseline_recall double, permuted_recall double, importance double, rank int",
    )
