"""Joins against small per-group tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest per-group table sent whole to every task.  Group tables here hold
# one row per device, activity and sensor, so they stay far below this.
BROADCAST_ROW_LIMIT = 200_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``big`` with a table of group statistics.

    The statistics are materialised once and counted; when they fit under
    ``max_rows`` they are broadcast so the sample rows are never shuffled,
    otherwise the join falls back to a shuffled join planned by Spark.
    """
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
