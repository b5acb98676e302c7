"""Connected components of link tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionscope.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """The lowest node that each linked node reaches: columns node, component.

    ``edges`` has columns a and b of type long.  Every round joins each node's
    neighbours to the lowest among them, first the higher ones and then the
    lower ones, until only stars around the lowest nodes are left.  No round
    gathers a node's neighbours in one place, and each is written to the
    shared folder.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    links, before = stored(links, "links"), None
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")) \
            .select("node", F.least("node", "least").alias("least"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"),
                                                                      F.col("least").alias("low")).distinct()
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high")
        links = stored(small.select(F.col("low").alias("high"), F.col("least").alias("low")).where("high <> low")
                       .union(lowest).distinct(), "links")
        after = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")) \
        .union(links.select("low", "low").distinct())
