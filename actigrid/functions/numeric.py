"""Numeric helpers that keep the null and NaN behaviour of plain float arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(value: str | Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; null and NaN pass through unchanged.

    Spark's least/greatest skip nulls and rank NaN highest, so they are guarded.
    """
    v = _col(value)
    return (F.when(v.isNull() | F.isnan(v), v)
            .when(v < F.lit(lo), F.lit(lo).cast("double"))
            .when(v > F.lit(hi), F.lit(hi).cast("double"))
            .otherwise(v))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; null when den is 0 or null (never raises under ANSI)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def accel_tangent(anglez: str | Column) -> Column:
    """Arm angle in radians, clipped to +-0.99999, as the horizontal/vertical split uses it."""
    return clip((_col(anglez) / F.lit(180.0)) * F.lit(math.pi), -0.99999, 0.99999)


def horizontal_accel(anglez: str | Column, enmo: str | Column) -> Column:
    """axay = sqrt((enmo + 1)^2 / (1 + t^2)) with t from accel_tangent."""
    t = accel_tangent(anglez)
    return F.sqrt(F.pow(_col(enmo) + F.lit(1.0), 2) / (F.lit(1.0) + t * t))


def vertical_accel(anglez: str | Column, enmo: str | Column) -> Column:
    """az = t * axay."""
    return accel_tangent(anglez) * horizontal_accel(anglez, enmo)
