"""Decimal rounding that survives binary floating point.

``round(x, n)`` on a double rounds the stored binary value, so a mean such as
2.675 (stored as 2.67499...) can go either way depending on the engine. ``rnd``
first scales and snaps to 6 decimals, which absorbs summation-order noise, then
rounds half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rnd(c: Column | str, places: int) -> Column:
    """Round half away from zero to ``places`` decimals."""
    col = F.col(c) if isinstance(c, str) else c
    scale = float(10**places)
    return F.round(F.round(col * F.lit(scale), 6), 0) / F.lit(scale)
