"""Readers for the fleet's raw tables (Parquet or CSV) with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.sources.records import csv_records
from fleetlens.sources.schemas import CAR_TABLES, SCHEMAS

# Tokens that pandas' CSV reader treats as missing by default.
PANDAS_NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


FORMAT_SETTING = "spark.fleetlens.tableFormat"


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read one raw table from ``base_dir`` with its declared schema.

    Without ``fmt``, the session setting ``spark.fleetlens.tableFormat`` decides
    (``parquet`` or ``csv``), so every job runs on either kind of folder.
    """
    schema, fmt = SCHEMAS[name], fmt or spark.conf.get(FORMAT_SETTING, "parquet")
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(table_path(base_dir, name, "parquet"))
    if fmt == "csv":
        return read_csv(spark, table_path(base_dir, name, "csv"), schema)
    raise ValueError(f"unknown format {fmt!r}")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    null_tokens: list[str] | None = None,
    position: str | None = None,
) -> DataFrame:
    """Read a CSV file, or a folder of them, with a header; many tasks read a large file.

    Every field is read as text, the missing-value tokens are turned into
    ``NULL`` and the columns are then cast to ``schema`` by name. Without a
    schema, types are inferred on the cleaned text, so a column holding ``NA``
    among numbers still comes out numeric. ``position`` names a column for the
    number of each record in file order, from 1.
    """
    tokens = PANDAS_NULL_TOKENS if null_tokens is None else null_tokens
    options = {"escape": '"', "multiLine": "true"}
    names = spark.read.options(header=True, **options).csv(path).columns
    records = csv_records(spark, path, skip_blank=len(names) > 1)
    fields = F.from_csv("record", ", ".join(f"_{k} string" for k in range(len(names))), options)
    raw = records.select("position", fields.alias("fields"))
    cleaned = raw.select(
        *([F.col("position").alias(position)] if position else []),
        *[
            F.when(F.col(f"fields._{k}").isin(tokens), F.lit(None)).otherwise(F.col(f"fields._{k}")).alias(c)
            for k, c in enumerate(names)
        ],
    )
    if schema is not None:
        missing = [f.name for f in schema.fields if f.name not in cleaned.columns]
        if missing:
            raise ValueError(f"CSV file {path} lacks columns {missing}")
        known = {f.name for f in schema.fields}
        return cleaned.select(
            *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields],
            *[F.col(f"`{c}`") for c in cleaned.columns if c not in known],
        )
    return _infer_types(cleaned)


def _infer_types(df: DataFrame) -> DataFrame:
    """Cast text columns to bigint or double when every present value parses."""
    checks = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        checks.append(F.bool_and(col.isNull() | col.try_cast("bigint").isNotNull()).alias(f"l_{c}"))
        checks.append(F.bool_and(col.isNull() | col.try_cast("double").isNotNull()).alias(f"d_{c}"))
    row = df.agg(*checks).first()
    out = []
    for c in df.columns:
        col = F.col(f"`{c}`")
        if row[f"l_{c}"]:
            out.append(col.cast("bigint").alias(c))
        elif row[f"d_{c}"]:
            out.append(col.cast("double").alias(c))
        else:
            out.append(col.alias(c))
    return df.select(*out)


def read_cars(spark: SparkSession, base_dir: str, sets=("train", "test", "model_test")) -> dict[str, DataFrame]:
    return {s: read_table(spark, base_dir, CAR_TABLES[s]) for s in sets}


def read_rides(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rides_info")


def read_repairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fix_info")
