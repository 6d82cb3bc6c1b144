"""Label encoding: class names to codes 0..K-1 in code-point order, missing as -1."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def class_codes(df: DataFrame, label: str) -> DataFrame:
    """(label, code) for the distinct non-NULL labels, codes in code-point order.

    The window runs over the distinct labels only, whose number is the number
    of classes.
    """
    distinct = df.select(label).filter(F.col(label).isNotNull()).distinct()
    return distinct.withColumn("_code", (F.row_number().over(Window.orderBy(label)) - 1).cast("int"))


def with_label_codes(df: DataFrame, label: str = "target_class", out: str = "label_code") -> DataFrame:
    codes = class_codes(df, label)
    return df.join(codes, on=label, how="left").withColumn(out, F.coalesce(F.col("_code"), F.lit(-1))).drop("_code")
