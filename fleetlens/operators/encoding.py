"""Text columns with many values as class shares, without a row's own label in its features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.ranking import preceding_sum


def _by_class(df: DataFrame, columns: list[str], label: str, classes: list[str]) -> DataFrame:
    """A row per row, column and class, with ``hit`` and ``labelled`` as numbers; a null value is a value of its own."""
    value = lambda c: F.coalesce(F.concat(F.lit("="), F.col(f"`{c}`")), F.lit("null"))
    own = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("value")) for c in columns]))
    long = df.withColumn("_own", own).select(*df.columns, "_own.*")
    long = long.withColumn("class_label", F.explode(F.array(*[F.lit(c) for c in classes])))
    return long.withColumns({
        "hit": F.coalesce((F.col(label) == F.col("class_label")).cast("long"), F.lit(0)), "labelled": F.col(label).isNotNull().cast("long"),
    })


def class_shares(train: DataFrame, others: DataFrame, columns: list[str], label: str = "target_class", key: str = "car_id") -> DataFrame:
    """``seen`` and ``share`` of every class among the labelled rows with the same value, per row and text column.

    A training row looks at the labelled rows before it in the order of its key's MD5 digest, so
    its own label stays out; ``others`` look at all labelled training rows. Shares lean to equal ones
    where little was seen. The other columns of both tables, apart from the text columns and the label, are kept.
    """
    classes = sorted(r[0] for r in train.select(label).distinct().collect() if r[0] is not None)
    groups = ["column_name", "value", "class_label"]
    long = _by_class(train, columns, label, classes).withColumn("_digest", F.md5(F.col(key)))
    order, bucket = [F.col("_digest"), F.col(key)], F.conv(F.substring("_digest", 1, 3), 16, 10).cast("int")
    before = preceding_sum(long, groups, order, bucket, F.col("hit"), "_of_class")
    before = preceding_sum(before, groups, order, bucket, F.col("labelled"), "seen")
    totals = long.groupBy(*groups).agg(F.sum("hit").alias("_of_class"), F.sum("labelled").alias("seen"))
    apart = _by_class(others.withColumn(label, F.lit(None).cast("string")), columns, label, classes).join(totals, groups, "left")
    kept = [c for c in others.columns if c not in (*columns, label)]
    share = (F.col("_of_class") + 1 / max(1, len(classes))) / (F.col("seen") + 1)
    return before.select(*kept, "column_name", "class_label", "_of_class", "seen").unionByName(
        apart.select(*kept, "column_name", "class_label", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("_of_class", "seen")])
    ).select(*kept, "column_name", "class_label", "seen", share.alias("share"))
