"""Exact deduplication of texts that differ in white space at most.

A first pass over the texts' digests builds a Bloom filter of those that may
stand more than once. In the second pass only rows that it holds are shuffled
and compared by their full digest; all others are unique and pass straight
through.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.bitfilter import BITS_PER_ROW, MOST_BITS, BitFilter
from fleetlens.llm.tables import written


def text_digest(text: str) -> Column:
    """SHA-256 of a text in UTF-8, each run of white space read as one space and null as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def repeated_texts(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_rows: int = MOST_BITS // BITS_PER_ROW,
) -> DataFrame:
    """One row per row of ``df``: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the smallest id stays; null ids come last, and of
    rows with the same id and text just one stays. Null texts equal empty ones.
    Larger tables are parted by hash, so that each part of about ``part_rows``
    rows has a full filter of its own.
    """
    parts = 1 + df.count() // part_rows
    digests = written(
        df.select(F.col(id_col).alias("id"), F.unhex(text_digest(text_col)).alias("digest"))
        .withColumn("hash", F.xxhash64("digest"))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("part", F.pmod("hash", F.lit(parts)).cast("int")),
        "digests", "part",
    )
    marks = []
    for part in range(parts):
        own = digests.where(F.col("part") == part)
        own = own.withColumn("held", BitFilter(own, "hash", least=2).may_hold("hash"))
        marks.append(written(own, "marked") if parts > 1 else own)
    marked = functools.reduce(DataFrame.unionByName, marks)
    often = marked.where("held").drop("held")
    groups = written(
        often.groupBy("digest").agg(
            F.min(F.struct(F.col("id").isNull().alias("missing"), "id", "row")).alias("first"),
            F.count("*").alias("group_size"),
        ),
        "groups",
    )
    compared = often.join(groups, "digest").select(
        "id", "digest", F.col("first.id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept")
    )
    alone = marked.where("not held").select(
        "id", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    return alone.unionByName(compared).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df`` that :func:`repeated_texts` keeps, with all their columns."""
    digested = df.withColumn("_digest", text_digest(text_col)).withColumn("_hash", F.xxhash64("_digest"))
    marked = digested.withColumn("_held", BitFilter(digested.select("_hash"), "_hash", least=2).may_hold("_hash"))
    order = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"))
    often = written(marked.where("_held").withColumn("_order", order), "repeated")
    first = often.groupBy("_digest").agg(F.min("_order").alias("_order"))
    same = (often["_digest"] == first["_digest"]) & often["_order"].eqNullSafe(first["_order"])
    kept = often.join(first, same, "left_semi").dropDuplicates(["_digest"])
    return marked.where("not _held").select(df.columns).unionByName(kept.select(df.columns))


def repeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find every document whose text repeats another's, and the copy to keep."""
    return repeated_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
