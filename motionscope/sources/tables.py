"""Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motionscope.session import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the data folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def samples(spark: SparkSession, root: str) -> DataFrame:
    """The landed sensor samples (``motion_samples``)."""
    return read_table(spark, root, "motion_samples")
