"""Column expressions on sensor axes and magnitudes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c) -> Column:
    """True when ``c`` is neither null nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c) -> Column:
    """``c`` with NaN replaced by null, so statistics leave it out."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def magnitude(x, y, z) -> Column:
    """Euclidean norm sqrt(x*x + y*y + z*z), squares summed x, y, z.

    Null when any axis is null or NaN.
    """
    x, y, z = _col(x), _col(y), _col(z)
    valid = is_number(x) & is_number(y) & is_number(z)
    return F.when(valid, F.sqrt(x * x + y * y + z * z))


def all_numbers(*cols) -> Column:
    """True when every column is neither null nor NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_number(c)
    return cond


def all_finite(*cols) -> Column:
    """True when no column is null, NaN or infinite."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.coalesce(F.abs(_col(c)) < F.lit(float("inf")), F.lit(False))
    return cond


def finite_magnitude(x, y, z) -> Column:
    """Like :func:`magnitude`, and also null when an axis is infinite."""
    return F.when(all_finite(x, y, z), magnitude(x, y, z))


def strictly_outside(v, lower, upper) -> Column:
    """True when ``v`` lies strictly below ``lower`` or above ``upper``; null never flags."""
    v = _col(v)
    return F.coalesce((v < _col(lower)) | (v > _col(upper)), F.lit(False))


def zscore(v, mean, sd) -> Column:
    """(v - mean) / sd; null when the value or deviation is null or the deviation is 0."""
    v, mean, sd = _col(v), _col(mean), _col(sd)
    return F.when(sd.isNotNull() & (sd != 0), (v - mean) / sd)
