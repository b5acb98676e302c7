"""Reading documents and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionscope.session import new_work_dir, table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the data folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    The copy outlives lost executors and starts a short plan.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Send Python at most ``rows`` rows at a time in jobs run meanwhile, as whole texts fill larger batches with much memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def in_split(key: str, folds: int, fold: int = 0):
    """True for rows whose crc32 of ``key`` written as text leaves ``fold`` modulo ``folds``; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def even_keys(spark: SparkSession, parts: int) -> np.ndarray:
    """One int key for each of ``parts`` partitions, so that ``repartition(parts, key)`` gives each its own."""
    key = F.col("id").cast("int")
    found = spark.range(parts * 24).groupBy(F.pmod(F.hash(key), F.lit(parts)).alias("part")).agg(F.min(key).alias("key"))
    keys = np.arange(parts, dtype=np.int32) + np.int32(parts * 24)
    for part, value in found.toArrow().to_pandas().itertuples(index=False):
        keys[part] = value
    return keys
