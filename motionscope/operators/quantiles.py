"""Exact and approximate quantiles per group, IQR fences and box statistics.

Exact quantiles interpolate linearly at position ``p * (n - 1)`` of a group's
sorted non-null values.  They are found without sorting all values: a sketch
brackets each wanted rank between two values, one pass counts what lies outside
the brackets, and only values inside are kept, equal ones as one row with their
number.  Running counts over those rows give exact ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionscope.operators.joins import join_small
from motionscope.operators.materialize import checkpoint_small
from motionscope.schema import IQR_MULTIPLIER

QUARTILES = (0.25, 0.75)
BOX_LEVELS = (0.25, 0.5, 0.75)
APPROX_ACCURACY = 10_000
# Sketches that bracket a rank are off by up to a share of 1 / BRACKET_ACCURACY of the group.
BRACKET_ACCURACY = 2_000


def _level_name(p: float) -> str:
    return {0.25: "q1", 0.5: "median", 0.75: "q3"}.get(p, f"p{int(round(p * 1000)):03d}")


def _brackets(values: DataFrame, by: list[str], levels: Sequence[float], accuracy: int, margin: float) -> DataFrame:
    """Per group and level the values ``_from`` and ``_to`` between which the wanted ranks lie, as arrays.

    Groups too small for the margin to span a few ranks are bracketed whole.
    """
    v = F.col("_v")
    near = [p + side * margin for side in (-1, 1) for p in levels]
    sketch = F.percentile_approx(v, [min(max(p, 0.0), 1.0) for p in near], accuracy)
    found = values.groupBy(*by).agg(F.count(v).alias("_n"), F.min(v).alias("_min"), F.max(v).alias("_max"), sketch.alias("_q"))
    whole = F.col("_n") * margin < 4
    ends = [F.when(whole | F.lit(not 0 < p < 1), F.col("_min" if i < len(levels) else "_max")).otherwise(F.col("_q")[i])
            for i, p in enumerate(near)]
    return found.select(*by, F.array(*ends[:len(levels)]).alias("_from"), F.array(*ends[len(levels):]).alias("_to"))


def running_sums(counted: DataFrame, by: list[str], order: list[str], sums: Sequence[str], parts: int) -> DataFrame:
    """``counted`` with ``<sum>_upto``, the running sum in ``order`` within ``by``, and ``<sum>_all``, that of the group.

    Sums run within ranges first, then over the ranges' totals, so no group has to fit into one task.
    """
    # Written once, as each range's number must stay the same in all later uses.
    ranges = checkpoint_small(counted.repartitionByRange(parts, *by, *order).withColumn("_range", F.spark_partition_id()),
                              "value-ranges")
    group = Window.partitionBy(*by)
    totals = ranges.groupBy(*by, "_range").agg(*(F.sum(c).alias(c) for c in sums)).select(
        *by, "_range", *(F.sum(c).over(group).alias(f"{c}_all") for c in sums),
        *((F.sum(c).over(group.orderBy("_range")) - F.col(c)).alias(f"{c}_before") for c in sums))
    inside = Window.partitionBy(*by, "_range").orderBy(*order)
    joined = join_small(ranges.withColumns({f"{c}_upto": F.sum(c).over(inside) for c in sums}), totals, [*by, "_range"])
    return joined.withColumns({f"{c}_upto": F.col(f"{c}_before") + F.col(f"{c}_upto") for c in sums}) \
        .drop("_range", *(f"{c}_before" for c in sums))


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str = "value", levels: Sequence[float] = BOX_LEVELS,
                    num_partitions: int | None = None, accuracy: int = BRACKET_ACCURACY) -> DataFrame:
    """One row per group with a non-null value: ``by``, ``n`` and one column per level.

    Columns are named q1, median, q3 for the quartiles and pNNN otherwise.
    A smaller ``accuracy`` makes smaller sketches and keeps more values.
    """
    by = list(by)
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = df.select(*by, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    margin = 2 / accuracy
    while True:
        result = checkpoint_small(_quantiles_between(values, by, levels, parts, accuracy, margin))
        names = [_level_name(p) for p in levels]
        # A wanted rank outside its bracket has no value; a margin of 1 takes in every rank.
        if margin >= 1 or result.where(" OR ".join(f"{c} IS NULL" for c in names)).isEmpty():
            return result
        margin *= 10


def _quantiles_between(values: DataFrame, by: list[str], levels: Sequence[float], parts: int, accuracy: int,
                       margin: float) -> DataFrame:
    v = F.col("_v")
    placed = join_small(values, _brackets(values, by, levels, accuracy, margin), by)
    above = [F.size(F.filter(ends, test)) for ends, test in (("_from", lambda x: v >= x), ("_to", lambda x: v > x))]
    # Brackets reached and left: their sum orders the stretches between all ends, and only inside a bracket do they differ.
    counted = placed.select(*by, (above[0] + above[1]).alias("_zone"), F.when(above[0] > above[1], v).alias("_v")) \
        .groupBy(*by, "_zone", "_v").agg(F.count(F.lit(1)).alias("_m"))
    ranked = running_sums(counted, by, ["_zone", "_v"], ["_m"], parts).withColumnRenamed("_m_all", "_n")

    aggs, cols = [], []
    for i, p in enumerate(levels):
        place = F.lit(float(p)) * (F.col("_n") - 1)
        for end, rank in (("lo", F.floor(place)), ("hi", F.ceil(place))):
            held = (F.col("_m_upto") - F.col("_m") <= rank) & (rank < F.col("_m_upto"))
            aggs.append(F.max(F.when(held, v)).alias(f"_{end}{i}"))
        share = place - F.floor(place)
        cols.append((F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * share).alias(_level_name(p)))
    return ranked.groupBy(*by, "_n").agg(*aggs).select(*by, F.col("_n").alias("n"), *cols)


def approx_quantiles(df: DataFrame, by: Sequence[str], value: str = "value",
                     levels: Sequence[float] = BOX_LEVELS, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Like :func:`exact_quantiles` but from mergeable sketches in one aggregation.

    A returned quantile is a value of the group whose rank is within
    ``n / accuracy`` of the exact one; ``n`` stays exact.
    """
    by = list(by)
    arr = F.percentile_approx(F.col(value), [float(p) for p in levels], accuracy)
    agg = (df.where(F.col(value).isNotNull()).groupBy(*by)
           .agg(F.count(F.col(value)).alias("n"), arr.alias("_q")))
    return agg.select(*by, "n", *[F.col("_q")[i].alias(_level_name(p)) for i, p in enumerate(levels)])


def quantiles(df: DataFrame, by: Sequence[str], value: str = "value",
              levels: Sequence[float] = BOX_LEVELS, exact: bool = True) -> DataFrame:
    """Exact quantiles by default; ``exact=False`` uses sketches for very large inputs."""
    if exact:
        return exact_quantiles(df, by, value, levels)
    return approx_quantiles(df, by, value, levels)


def add_fences(q: DataFrame, multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """Append iqr = q3 - q1 and the fences q1 - m*iqr and q3 + m*iqr."""
    iqr = F.col("q3") - F.col("q1")
    m = F.lit(float(multiplier))
    return q.withColumns({"iqr": iqr, "lower": F.col("q1") - m * iqr, "upper": F.col("q3") + m * iqr})


def iqr_fences(long: DataFrame, by: Sequence[str], exact: bool = True,
               multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """Quartiles, IQR and fences of ``value`` per ``by`` group (a long magnitude table)."""
    q = quantiles(long, by, "value", QUARTILES, exact=exact)
    return add_fences(q, multiplier).select(*by, "n", "q1", "q3", "iqr", "lower", "upper")


def wide_fences(fences: DataFrame, by: Sequence[str], sensors: Sequence[str]) -> DataFrame:
    """One row per group with ``<sensor>_lower`` and ``<sensor>_upper`` columns."""
    by = list(by)
    aggs = []
    for s in sensors:
        is_s = F.col("sensor") == F.lit(s)
        aggs += [F.max(F.when(is_s, F.col("lower"))).alias(f"{s}_lower"),
                 F.max(F.when(is_s, F.col("upper"))).alias(f"{s}_upper")]
    return fences.groupBy(*by).agg(*aggs)


def box_stats(long: DataFrame, by: Sequence[str], exact: bool = True,
              multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """Box-plot statistics of ``value`` per group: n, quartiles, whiskers and flier count.

    Whiskers are the most extreme observations inside the fences, never
    inside the box; fliers are values strictly outside the fences.
    """
    by = list(by)
    values = long.where(F.col("value").isNotNull())
    q = add_fences(quantiles(values, by, "value", BOX_LEVELS, exact=exact), multiplier)
    v = F.col("value")
    joined = join_small(values.select(*by, "value"), q.select(*by, "lower", "upper"), by)
    edges = joined.groupBy(*by).agg(
        F.min(F.when(v >= F.col("lower"), v)).alias("_lo_obs"),
        F.max(F.when(v <= F.col("upper"), v)).alias("_hi_obs"),
        F.count_if((v < F.col("lower")) | (v > F.col("upper"))).alias("n_fliers"))
    return (q.join(edges, by).select(
        *by, "n", "q1", "median", "q3",
        F.least(F.col("q1"), F.col("_lo_obs")).alias("whisker_lo"),
        F.greatest(F.col("q3"), F.col("_hi_obs")).alias("whisker_hi"),
        F.col("n_fliers").cast("bigint").alias("n_fliers")))


def box_fliers(long: DataFrame, by: Sequence[str], ids: Sequence[str],
               multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """The individual values strictly outside their group's fences, with ``side``."""
    by = list(by)
    values = long.where(F.col("value").isNotNull())
    fences = iqr_fences(values, by, multiplier=multiplier)
    v = F.col("value")
    joined = join_small(values, fences.select(*by, "lower", "upper"), by)
    side = F.when(v < F.col("lower"), F.lit("low")).when(v > F.col("upper"), F.lit("high"))
    return joined.select(*ids, *[c for c in by if c not in ids], "value", side.alias("side")).where(
        F.col("side").isNotNull())
