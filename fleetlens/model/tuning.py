"""Cross-validated search over candidate settings, and the course of a fit round by round.

Candidates that differ only in their number of rounds form a family: boosting adds
tree after tree, so the longest fit holds the shorter ones. All held-out rows
are measured, in one pass over the table that scores each row after every round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.model.booster import Booster, BoostParams, softmax
from fleetlens.model.classifier import fit_models, over_all_cores
from fleetlens.operators.sampling import stratified_folds


def candidate_grid(param_grid: DataFrame) -> list[tuple[int, BoostParams]]:
    """(candidate_id, settings) for each row of a candidate table; bounded by the candidates."""
    return [(int(r["candidate_id"]), BoostParams.from_row(r)) for r in param_grid.orderBy("candidate_id").collect()]


def cross_validate(
    train: DataFrame, candidates: list[tuple[int, BoostParams]], label: str = "target_class", key: str = "car_id",
    folds: int = 3, seed: int = 42, without: dict[int, list[str]] | None = None,
) -> DataFrame:
    """Macro recall of every candidate on each held-out fold, their mean and rank.

    Rank 1 is the largest mean; ties go to the lower candidate id. What a
    category or a border is, each fit learns from its own training folds.
    ``without`` names the features that a candidate does without, if any.
    """
    spark = train.sparkSession
    families: dict[tuple[BoostParams, tuple[str, ...]], list[tuple[int, int]]] = {}
    for cid, p in candidates:
        families.setdefault((replace(p, iterations=0), tuple((without or {}).get(cid, ()))), []).append((cid, p.iterations))
    # Tasks start in this order, so the longest fits come first.
    longest = sorted(families.items(), key=lambda f: -max(n for _, n in f[1]) * f[0][0].depth)
    jobs = [(family, members, fold) for family, members in longest for fold in range(folds)]
    folded = stratified_folds(train, label, key, folds, seed)
    fits = [(replace(family, iterations=max(n for _, n in members)), fold, unused) for (family, unused), members, fold in jobs]
    models = spark.sparkContext.broadcast(fit_models(folded, fits, label, "fold"))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for (_, members, fold), model in zip(jobs, models.value):
                own = frame[frame["fold"] == fold]
                for rounds, raw in enumerate(model.raised(own), 1) if len(own) else ():
                    for cid in [cid for cid, n in members if n == rounds]:
                        correct = np.array(model.classes)[softmax(raw).argmax(axis=1)] == own[label]
                        counts = correct.astype(int).groupby(own[label]).agg(["size", "sum"]).reset_index()
                        yield counts.set_axis(["truth", "cars", "correct"], axis=1).assign(candidate_id=cid, fold=fold)

    found = over_all_cores(folded, key).mapInPandas(measure, "truth string, cars bigint, correct bigint, candidate_id bigint, fold int")
    recalls = (
        found.groupBy("candidate_id", "fold", "truth").agg((F.sum("correct") / F.sum("cars")).alias("recall"))
        .groupBy("candidate_id").pivot("fold", list(range(folds))).agg(F.avg("recall"))
    )
    names = [f"fold_{f}" for f in range(folds)]
    settings = spark.createDataFrame(
        [(cid, p.iterations, p.depth, p.learning_rate, p.l2_leaf_reg, p.border_count) for cid, p in candidates],
        "candidate_id bigint, iterations bigint, depth bigint, learning_rate double, l2_leaf_reg double, border_count bigint",
    )
    scored = settings.join(recalls.toDF("candidate_id", *names), "candidate_id")
    scored = scored.withColumn("mean_cv_recall", sum(F.col(n) for n in names) / folds)
    order = Window.orderBy(F.desc("mean_cv_recall"), "candidate_id")
    rows = scored.withColumn("rank", F.row_number().over(order))
    return spark.createDataFrame(rows.collect(), rows.schema)


def best_candidate(results: DataFrame, candidates: list[tuple[int, BoostParams]]) -> tuple[int, BoostParams]:
    best = results.filter(F.col("rank") == 1).first()["candidate_id"]
    return next((cid, p) for cid, p in candidates if cid == best)


def round_by_round(
    df: DataFrame, params: BoostParams, valid: str, label: str = "target_class", key: str = "car_id", model: Booster | None = None
) -> DataFrame:
    """Fit on rows where the column ``valid`` is false, unless ``model`` is that fit, and follow each class on both sides after every round.

    Columns: ``iteration, valid, class_label, cars, loss`` (sum of -ln p of the true class) and ``correct``.
    """
    parted = df.where(F.col(label).isNotNull()).withColumn("fold", F.col(valid).cast("int"))
    fitted = df.sparkSession.sparkContext.broadcast(model or fit_models(parted.drop(valid), [(params, 1)], label, "fold")[0])

    def follow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = fitted.value
        for frame in frames:
            truth = pd.Index(model.classes).get_indexer(frame[label])
            known = np.maximum(truth, 0)
            sides = frame.groupby([valid, label])
            side, cars = sides.ngroup().to_numpy(), sides.size().rename("cars").rename_axis(["valid", "class_label"]).reset_index()
            found = []
            for rounds, raw in enumerate(model.raised(frame), 1) if len(frame) else ():
                p = softmax(raw)
                own = np.where(truth >= 0, p[np.arange(len(p)), known], 0)
                loss = np.bincount(side, -np.log(np.maximum(own, 1e-300)), len(cars))
                correct = np.bincount(side[p.argmax(axis=1) == truth], minlength=len(cars))
                found.append(cars.assign(loss=loss, correct=correct, iteration=rounds))
            if found:
                yield pd.concat(found)

    schema = "valid boolean, class_label string, cars bigint, loss double, correct bigint, iteration int"
    sums = [F.sum(c).alias(c) for c in ("cars", "loss", "correct")]
    followed = over_all_cores(parted.drop("fold").where(F.col(valid).isNotNull()), key)
    return followed.mapInPandas(follow, schema).groupBy("iteration", "valid", "class_label").agg(*sums)


def losses_by_round(followed: DataFrame) -> DataFrame:
    """``iteration, train_loss, valid_loss``: the mean loss of both sides after every round."""
    mean = lambda side: F.sum(F.when(side, F.col("loss"))) / F.sum(F.when(side, F.col("cars")))
    return followed.groupBy("iteration").agg(mean(~F.col("valid")).alias("train_loss"), mean(F.col("valid")).alias("valid_loss"))


def as_records(spark: SparkSession, params: BoostParams, candidate_id: int | None = None) -> DataFrame:
    """The chosen settings as a one-row parameters record."""
    return spark.createDataFrame(
        [(candidate_id, *params.as_dict().values(), "MultiClass")],
        "candidate_id bigint, iterations bigint, depth bigint, learning_rate double, l2_leaf_reg double, border_count bigint, loss_function string",
    )
