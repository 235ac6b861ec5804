"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals, halves away from zero.

    Spark's ``round`` rounds the decimal form of a double half-up on its
    magnitude, so ``1.005`` becomes ``1.01`` and ``-1.005`` becomes ``-1.01``.
    A mean of cent amounts that is exactly a half in decimal may come out of a
    floating-point sum a hair below it (``20.244999999999997``); rounding to nine
    places first removes that noise, so the result does not depend on the order
    in which Spark happened to add the values.
    """
    x = F.col(c) if isinstance(c, str) else c
    return F.round(F.round(x, 9), places)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when ``den`` is 0 or null (ANSI-safe)."""
    return F.try_divide(num.cast("double"), den.cast("double"))
