"""IQR and z-score outlier detectors and their per-group summaries.

Detectors return their input rows with boolean flag columns.  Group
statistics (fences, moments) come from one aggregation and are joined back
to the rows as a small table, so sample rows are scanned, never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionscope.functions.vectors import strictly_outside, zscore
from motionscope.operators.features import magnitudes_long
from motionscope.operators.joins import join_small
from motionscope.operators.quantiles import iqr_fences, wide_fences
from motionscope.schema import IQR_MULTIPLIER, NORMS, SENSORS, ZSCORE_THRESHOLDS


def iqr_outliers(df: DataFrame, by: Sequence[str] = ("activity",), sensors: Sequence[str] = SENSORS,
                 exact: bool = True, multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """Flag magnitudes strictly outside their group's 1.5 IQR fences.

    Adds ``<sensor>_out`` per sensor (false when the magnitude is null) and
    ``is_outlier``, their OR, so a row flagged by several sensors counts once.
    """
    by = list(by)
    long = magnitudes_long(df, ids=by, sensors=sensors)
    fences = wide_fences(iqr_fences(long, by + ["sensor"], exact=exact, multiplier=multiplier), by, sensors)
    joined = join_small(df, fences, by, how="left")
    flags = {f"{s}_out": strictly_outside(NORMS[s], f"{s}_lower", f"{s}_upper") for s in sensors}
    any_flag = F.lit(False)
    for name in flags:
        any_flag = any_flag | F.col(name)
    out = joined.withColumns(flags).withColumn("is_outlier", any_flag)
    return out.drop(*[f"{s}_{e}" for s in sensors for e in ("lower", "upper")])


def split_outliers(flagged: DataFrame, flag: str = "is_outlier") -> tuple[DataFrame, DataFrame]:
    """The inlier rows and the outlier rows of a flagged table; every row lands in exactly one."""
    is_out = F.coalesce(F.col(flag), F.lit(False))
    return flagged.where(~is_out), flagged.where(is_out)


def outlier_density(flagged: DataFrame, by: Sequence[str], flag: str = "is_outlier") -> DataFrame:
    """Rows, flagged rows and their percentage per group."""
    by = list(by)
    agg = flagged.groupBy(*by).agg(F.count(F.lit(1)).alias("n_total"),
                                   F.count_if(F.col(flag)).cast("bigint").alias("n_outliers"))
    return agg.withColumn("outlier_pct", F.lit(100.0) * F.col("n_outliers") / F.col("n_total"))


def outlier_count(flagged: DataFrame, flag: str = "is_outlier") -> DataFrame:
    """One row: all rows and flagged rows (zeros for an empty input)."""
    return flagged.agg(F.count(F.lit(1)).alias("n_total"),
                       F.coalesce(F.count_if(F.col(flag)), F.lit(0)).cast("bigint").alias("n_outliers"))


def group_moments(df: DataFrame, by: Sequence[str] = ("activity",), sensors: Sequence[str] = SENSORS) -> DataFrame:
    """Count, mean and population deviation of each magnitude per group, one row per group."""
    aggs = []
    for s in sensors:
        c = F.col(NORMS[s])
        aggs += [F.count(c).alias(f"{s}_n"), F.avg(c).alias(f"{s}_mean"), F.stddev_pop(c).alias(f"{s}_sd")]
    return df.groupBy(*by).agg(*aggs)


def group_moments_long(df: DataFrame, by: Sequence[str] = ("activity",),
                       sensors: Sequence[str] = SENSORS) -> DataFrame:
    """Moments as one row per group and sensor with a non-null value: n, mean, sd."""
    by = list(by)
    wide = group_moments(df, by, sensors)
    entries = [F.struct(F.lit(s).alias("sensor"), F.col(f"{s}_n").alias("n"),
                        F.col(f"{s}_mean").alias("mean"), F.col(f"{s}_sd").alias("sd")) for s in sensors]
    return wide.select(*by, F.inline(F.array(*entries))).where(F.col("n") > 0)


def zscores(df: DataFrame, by: Sequence[str] = ("activity",), sensors: Sequence[str] = SENSORS) -> DataFrame:
    """Add ``z_<sensor>`` per sensor and ``max_abs_z``, the greatest defined |z|.

    Deviations are population deviations over the group's non-null values;
    a zero or null deviation leaves z null.  Outliers take part in their own
    mean and deviation.
    """
    by = list(by)
    moments = group_moments(df, by, sensors)
    joined = join_small(df, moments, by, how="left")
    zs = {f"z_{s}": zscore(NORMS[s], f"{s}_mean", f"{s}_sd") for s in sensors}
    out = joined.withColumns(zs)
    out = out.withColumn("max_abs_z", F.greatest(*[F.abs(F.col(n)) for n in zs]) if len(zs) > 1
                         else F.abs(F.col(next(iter(zs)))))
    return out.drop(*[f"{s}_{m}" for s in sensors for m in ("n", "mean", "sd")])


def zscore_outliers(df: DataFrame, threshold: float = 3.0, by: Sequence[str] = ("activity",),
                    sensors: Sequence[str] = SENSORS) -> DataFrame:
    """Flag rows where any magnitude has |z| strictly above ``threshold``; null never flags."""
    out = zscores(df, by, sensors)
    return out.withColumn("is_outlier", F.coalesce(F.col("max_abs_z") > F.lit(float(threshold)), F.lit(False)))


def zscore_sweep(df: DataFrame, thresholds: Sequence[float] = ZSCORE_THRESHOLDS,
                 by: Sequence[str] = ("activity",), count_by: Sequence[str] | None = None,
                 sensors: Sequence[str] = SENSORS) -> DataFrame:
    """Rows and z-score outliers per ``count_by`` group for several thresholds.

    The largest |z| of each row is computed once; every threshold is then a
    conditional count in the same aggregation, so rows are never repeated.
    ``count_by`` defaults to the moment groups ``by``.
    """
    count_by = list(by if count_by is None else count_by)
    scored = zscores(df, by, sensors)
    m = F.col("max_abs_z")
    aggs = [F.count(F.lit(1)).alias("n_total")]
    aggs += [F.count_if(m > F.lit(float(t))).cast("bigint").alias(f"_t{i}") for i, t in enumerate(thresholds)]
    agg = scored.groupBy(*count_by).agg(*aggs)
    entries = [F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_t{i}").alias("n_outliers"))
               for i, t in enumerate(thresholds)]
    return agg.select(*count_by, "n_total", F.inline(F.array(*entries)))
