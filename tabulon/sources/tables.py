"""Named Parquet tables below one base folder (``<base_dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored below ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    """Several tables at once, in the order named."""
    return [table(spark, base_dir, n) for n in names]
