"""Parquet tables: read, write and reuse of stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwell.session import path_has_data

WRITE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder."""
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write Parquet in one of the standard modes, optionally partitioned."""
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header line, as one file (for small report tables)."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON lines as one file (for small report records)."""
    df.coalesce(1).write.mode("overwrite").json(path)


def stored_or_build(spark: SparkSession, path: str, build) -> DataFrame:
    """Reuse the table stored at ``path`` when it holds data; else build it, write it and read it back."""
    if not path_has_data(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
