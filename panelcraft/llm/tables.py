"""Intermediate tables and document reading shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcraft.session import scratch_path


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table, ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Later steps read the columns they need from the table, so the work before it
    runs once and survives the loss of executors.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
