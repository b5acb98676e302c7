"""SQL fragments shared by the reference queries of the jobs (DuckDB dialect)."""

# Magnitudes of each sensor: null when an axis is null or NaN.  NaN is tested
# through its text form, which parquet statistics cannot fold away.
MAGNITUDES_CTE = """
m AS (
  SELECT *,
    CASE WHEN CAST(acc_x AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(acc_y AS VARCHAR) NOT IN ('nan', '-nan')
          AND CAST(acc_z AS VARCHAR) NOT IN ('nan', '-nan')
         THEN sqrt(acc_x * acc_x + acc_y * acc_y + acc_z * acc_z) END AS acc_norm,
    CASE WHEN CAST(gyro_x AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(gyro_y AS VARCHAR) NOT IN ('nan', '-nan')
          AND CAST(gyro_z AS VARCHAR) NOT IN ('nan', '-nan')
         THEN sqrt(gyro_x * gyro_x + gyro_y * gyro_y + gyro_z * gyro_z) END AS gyro_norm,
    CASE WHEN CAST(mag_x AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(mag_y AS VARCHAR) NOT IN ('nan', '-nan')
          AND CAST(mag_z AS VARCHAR) NOT IN ('nan', '-nan')
         THEN sqrt(mag_x * mag_x + mag_y * mag_y + mag_z * mag_z) END AS mag_norm
  FROM motion_samples
)"""

# Long form: one row per sample and sensor.
LONG_CTE = """
l AS (
  SELECT sample_id, participant_id, device_id, activity, 'acc' AS sensor, acc_norm AS value FROM m
  UNION ALL SELECT sample_id, participant_id, device_id, activity, 'gyro', gyro_norm FROM m
  UNION ALL SELECT sample_id, participant_id, device_id, activity, 'mag', mag_norm FROM m
)"""


def fences_cte(keys: str, source: str = "l", name: str = "f") -> str:
    """Exact quartiles and 1.5 IQR fences of ``value`` per ``keys`` and sensor."""
    return f"""
{name} AS (
  SELECT {keys}, sensor, count(value) AS n,
         quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3,
         quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
         quantile_cont(value, 0.25) - 1.5e0 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS lower,
         quantile_cont(value, 0.75) + 1.5e0 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS upper
  FROM {source} WHERE value IS NOT NULL GROUP BY {keys}, sensor
)"""


def iqr_flags_cte(keys: str, rows: str = "m", fences: str = "f", name: str = "flags") -> str:
    """Per-row IQR flags against the fences of ``keys``; null never flags."""
    join = " AND ".join(f"{fences}_{{s}}.{k} = r.{k}" for k in [k.strip() for k in keys.split(",")])
    parts = []
    for s in ("acc", "gyro", "mag"):
        parts.append(f"LEFT JOIN {fences} AS {fences}_{s} ON {join.format(s=s)} AND {fences}_{s}.sensor = '{s}'")
    outs = ",\n         ".join(
        f"coalesce(r.{s}_norm < {fences}_{s}.lower OR r.{s}_norm > {fences}_{s}.upper, false) AS {s}_out"
        for s in ("acc", "gyro", "mag"))
    return f"""
{name} AS (
  SELECT r.*,
         {outs}
  FROM {rows} AS r
  {chr(10).join('  ' + p for p in parts)}
)"""


def moments_cte(keys: str, rows: str = "m", name: str = "mo") -> str:
    """Mean and population deviation of each magnitude per ``keys``."""
    cols = ",\n         ".join(
        f"avg({s}_norm) AS {s}_mean, stddev_pop({s}_norm) AS {s}_sd" for s in ("acc", "gyro", "mag"))
    return f"""
{name} AS (
  SELECT {keys},
         {cols}
  FROM {rows} GROUP BY {keys}
)"""


def zscores_cte(keys: str, rows: str = "m", moments: str = "mo", name: str = "z") -> str:
    """Per-row z-scores and their largest absolute value."""
    join = " AND ".join(f"{moments}.{k} = r.{k}" for k in [k.strip() for k in keys.split(",")])
    zs = ",\n         ".join(
        f"CASE WHEN {moments}.{s}_sd <> 0 THEN (r.{s}_norm - {moments}.{s}_mean) / {moments}.{s}_sd END AS z_{s}"
        for s in ("acc", "gyro", "mag"))
    return f"""
{name}0 AS (
  SELECT r.*,
         {zs}
  FROM {rows} AS r LEFT JOIN {moments} ON {join}
),
{name} AS (
  SELECT *, greatest(abs(z_acc), abs(z_gyro), abs(z_mag)) AS max_abs_z FROM {name}0
)"""
