"""Clean a document table and pack it into training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.exact import drop_repeats
from fleetlens.llm.languages import UNKNOWN, identify_languages, learn_languages
from fleetlens.llm.near import drop_similar
from fleetlens.llm.packing import pack_documents
from fleetlens.llm.quality import learn_quality, score_quality
from fleetlens.llm.tables import written

#: Documents below this probability of good quality go: all that the classifier predicts to be junk.
LEAST_QUALITY = 0.5
#: Documents sent to Python at once; it bounds the text that each task holds.
BATCH_ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the table's own labels teach."""
    small_batches(spark)
    found = identify_languages(docs, learn_languages(docs))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_gain") > 0)).select(docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the classifier doesn't take for junk; it learns from the table ``labels``."""
    small_batches(spark)
    net = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, net).where(F.col("quality_score") >= LEAST_QUALITY).select(docs.columns)


def no_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    small_batches(spark)
    return drop_repeats(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    small_batches(spark)
    return drop_similar(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents that are left into sequences of 4096 tokens."""
    small_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("quality classifier", good_quality),
    ("exact deduplication", no_repeats),
    ("n-gram similarity join", no_near_copies),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``; each reads what the one before it wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
