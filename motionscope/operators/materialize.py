"""Cutting the lineage of intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame

from motionscope.session import new_work_dir


def checkpoint_small(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write an intermediate result as a Parquet table below the checkpoint folder and read it back.

    The table lives in the shared folder named by ``spark.checkpoint.dir``,
    so it survives the loss of executors, and the returned DataFrame starts
    a fresh, short plan.  One write job computes the input once, where an
    RDD checkpoint of an uncached input computes it twice.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
