"""Writers: feature tables, predictions, run records and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet, replacing earlier output.

    With ``partition_by`` only the partitions present in ``df`` are replaced,
    so a job that writes some of its outputs leaves the others in place.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as UTF-8 CSV with a header, replacing earlier output. White space and microseconds are kept."""
    kept = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    df.write.mode("overwrite").options(header=True, encoding="UTF-8", escape='"', **kept).csv(path)
    return path


def write_predictions(df: DataFrame, path: str, key: str = "car_id", fmt: str = "parquet") -> str:
    """Write one prediction per input row, keeping the row key beside it."""
    cols = [key, "prediction"] + [c for c in df.columns if c.startswith("p_")]
    out = df.select(*cols)
    return write_csv(out, path) if fmt == "csv" else write_parquet(out, path)


def write_record(df: DataFrame, path: str) -> str:
    """Store a small run record (parameters, metrics) as JSON lines."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path


def read_record(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    return spark.read.option("multiLine", multiline).json(path)
