"""Key joins: attaching roll-ups to cars, and pairing predictions with truth."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_car_sets(cars: dict[str, DataFrame], set_column: str = "car_set") -> DataFrame:
    """Stack car tables by column name, tagging each row with its set.

    Columns missing from a table (the targets of unlabelled cars) are NULL.
    """
    frames = [df.select(F.lit(name).alias(set_column), *df.columns) for name, df in cars.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def attach_features(cars: DataFrame, rollups: list[DataFrame], key: str = "car_id") -> DataFrame:
    """Left-join each roll-up to the cars on ``key``; every car row is kept.

    The roll-ups are aggregated before the join, so no fact rows multiply.
    Cars without rows in a roll-up get NULL in all of its columns. No join
    hint is given: roll-ups grow with the fleet, and the planner (with
    adaptive execution) picks a broadcast only when the measured side is small.
    """
    out = cars
    for r in rollups:
        out = out.join(r, on=key, how="left")
    return out


class AlignmentError(ValueError):
    """Predictions and truth do not pair one-to-one by key."""


def align_predictions(
    truth: DataFrame,
    predictions: DataFrame,
    key: str = "car_id",
    label: str = "target_class",
    prediction: str = "prediction",
) -> DataFrame:
    """Pair each prediction with its true label by key, failing on bad keys.

    A key on one side only, or repeated on either side, raises
    ``AlignmentError``. One aggregate over both sides' keys finds either case.
    """
    t = truth.select(key, label)
    p = predictions.select(key, prediction)
    sides = t.select(key, F.lit(1).alias("_t"), F.lit(0).alias("_p")).unionByName(
        p.select(key, F.lit(0).alias("_t"), F.lit(1).alias("_p"))
    )
    bad = (
        sides.groupBy(key)
        .agg(F.sum("_t").alias("_t"), F.sum("_p").alias("_p"))
        .filter((F.col("_t") != 1) | (F.col("_p") != 1))
        .limit(1)
        .collect()
    )
    if bad:
        r = bad[0]
        what = "repeated" if max(r["_t"], r["_p"]) > 1 else "present on one side only"
        raise AlignmentError(f"{key} {r[key]!r} is {what}")
    return t.join(p, on=key, how="inner").select(
        key, label, prediction, (F.col(label) == F.col(prediction)).alias("correct")
    )


def align_by_position(
    truth: DataFrame, predictions: DataFrame, position: str = "position", label: str = "target_class", prediction: str = "prediction"
) -> DataFrame:
    """Pair predictions that have no key with the truth by their record numbers, all of which stay.

    Tables of different lengths raise ``AlignmentError``. ``correct`` is null without a label.
    """
    sizes = truth.count(), predictions.count()
    if sizes[0] != sizes[1]:
        raise AlignmentError(f"{sizes[0]} records with the truth, but {sizes[1]} predictions")
    return truth.join(predictions.select(position, prediction), position).withColumn("correct", F.col(label) == F.col(prediction))
