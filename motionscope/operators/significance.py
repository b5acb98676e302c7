"""Rank tests over groups of any size."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motionscope.operators.joins import join_small
from motionscope.operators.materialize import checkpoint_small


def chi_squared_tail(x: float, df: int) -> float:
    """Probability that a chi-squared variable with ``df`` degrees of freedom exceeds ``x``."""
    half = max(x, 0.0) / 2
    if half == 0:
        return 1.0
    # A finite sum for whole degrees: each term is the one before times half / power.
    power = 0.0 if df % 2 == 0 else 0.5
    total = 0.0 if df % 2 == 0 else math.erfc(math.sqrt(half))
    while power < df / 2:
        total += math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        power += 1
    return min(total, 1.0)


def kruskal_wallis(values: DataFrame, by: Sequence[str], label: str, value: str = "value") -> DataFrame:
    """Whether ``value`` differs between the labels of each group, tested on ranks with ties at their mean.

    Equal values are counted before anything is ordered, so the work after
    that grows with the distinct values, and no value is held in one place
    however frequent it is.  Ranks are running counts: within ranges of values
    first, then over the ranges' totals.  Rank sums are taken around the mean
    rank in whole numbers, so neither order nor size costs digits.

    One row per group: n, n_labels, df, h, p_value and effect, h / (n - 1).
    The last three are null with one label or if all values are equal.
    Null values are left out.
    """
    by = list(by)
    seen = values.where(F.col(value).isNotNull()).groupBy(*by, value, label).agg(F.count(F.lit(1)).alias("m")) \
        .groupBy(*by, value).agg(F.sum("m").alias("t"), F.collect_list(F.struct(F.col(label).alias("label"), "m")).alias("of"))
    # Written once, as each range's number must stay the same in all later uses.
    ranges = checkpoint_small(seen.repartitionByRange(*by, value).withColumn("range", F.spark_partition_id()), "value-ranges")
    totals = ranges.groupBy(*by, "range").agg(F.sum("t").alias("held"), F.count(F.lit(1)).alias("distinct"),
                                              F.sum(F.expr("pow(t, 3) - t")).alias("tied"))
    group = Window.partitionBy(*by)
    totals = totals.select(
        *by, "range", F.sum("held").over(group).alias("n"), F.sum("distinct").over(group).alias("n_values"),
        F.sum("tied").over(group).alias("ties"),
        (F.sum("held").over(group.orderBy("range")) - F.col("held")).alias("below"))
    inside = Window.partitionBy(*by, "range").orderBy(value)
    # Twice the distance of the mean rank of a value's copies from the mean of all ranks.
    off = F.expr("2 * (below + upto) - t - n").alias("off")
    ranked = join_small(ranges.withColumn("upto", F.sum("t").over(inside)), totals, [*by, "range"])
    labels = ranked.select(*by, "n", "n_values", "ties", off, F.inline("of")) \
        .groupBy(*by, "n", "n_values", "ties", "label").agg(
            F.sum("m").alias("m"), F.sum(F.expr("cast(m as decimal(19,0)) * cast(off as decimal(19,0))")).alias("off"))
    spread = F.expr("sum(pow(cast(off as double), 2) / m)")
    size = F.col("n").cast("double")
    sides = labels.groupBy(*by, "n", "n_values", "ties").agg(F.count(F.lit(1)).alias("n_labels"), spread.alias("spread"))
    found = sides.select(
        *by, "n", "n_labels", (F.col("n_labels") - 1).alias("df"),
        F.when((F.col("n_labels") > 1) & (F.col("n_values") > 1),
               3 * F.col("spread") / (size * (size + 1)) / (1 - F.col("ties") / (size * size * size - size))).alias("h"))
    schema = T.StructType([*found.schema, T.StructField("p_value", T.DoubleType())])

    def tail(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(p_value=[None if pd.isna(h) else chi_squared_tail(h, df) for h, df in
                                        zip(frame["h"], frame["df"])])

    return found.mapInPandas(tail, schema).withColumn("effect", F.col("h") / (F.col("n") - 1))
