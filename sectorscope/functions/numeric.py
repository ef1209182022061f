"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL, so that it fails comparisons instead of sorting above every number."""
    return F.nanvl(F.col(col) if isinstance(col, str) else col, F.lit(None).cast("double"))


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals the way the snapshot writer does.

    The scaled binary value decides: ``x * 10^d`` is rounded to the nearest
    integer with ties to even, then divided back.  So 1.015 gives 1.01 and
    8.345 gives 8.35 at two decimals (``bround`` works on the decimal text and
    disagrees).  Adding 0.0 turns -0.0 into 0.0.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)
