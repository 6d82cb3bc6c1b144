"""Session helpers: where jobs put their outputs and intermediate tables.

Jobs write into the shared folder that the cluster names in
``spark.checkpoint.dir``; it is read from the session, never from the local
machine, so that every executor sees the same files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs, from ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/fleetlens/{name}-{uuid.uuid4().hex[:12]}"


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet. Any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def remember(spark: SparkSession, tables: str, kind: str, path: str) -> None:
    """Note that ``path`` holds the newest result of a kind for a folder of raw tables, for this and other processes."""
    row = spark.createDataFrame([(tables.rstrip("/"), kind, path, time.time_ns())], "tables string, kind string, path string, at bigint")
    row.coalesce(1).write.mode("append").parquet(f"{shared_dir(spark)}/fleetlens/results")


def newest(spark: SparkSession, tables: str, kind: str) -> str | None:
    """Where the newest result of a kind was saved by any process, or None."""
    found = read_if_there(spark, f"{shared_dir(spark)}/fleetlens/results")
    if found is None:
        return None
    row = found.where((found["tables"] == tables.rstrip("/")) & (found["kind"] == kind)).orderBy(found["at"].desc()).first()
    return row["path"] if row else None
