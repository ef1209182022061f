"""Signal predicates of the report panel.

Overheated: RSI at or above the hot bound, or %B above 1 (price over the
upper band).  Undervalued: RSI at or below the cold bound, or %B below 0.
RSI bounds are inclusive, %B bounds strict, overheated wins when both hold,
and a NULL satisfies no comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOT_RSI = 70.0
COLD_RSI = 30.0

OVERHEATED = "overheated"
UNDERVALUED = "undervalued"
NORMAL = "normal"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_overheated(rsi: Column | str = "rsi", pct_b: Column | str = "pct_b", hot: float = HOT_RSI) -> Column:
    """True when the overheated predicate holds; NULL or false otherwise."""
    return (_c(rsi) >= F.lit(hot)) | (_c(pct_b) > F.lit(1.0))


def is_undervalued(rsi: Column | str = "rsi", pct_b: Column | str = "pct_b", cold: float = COLD_RSI) -> Column:
    return (_c(rsi) <= F.lit(cold)) | (_c(pct_b) < F.lit(0.0))


def signal_status(
    rsi: Column | str = "rsi", pct_b: Column | str = "pct_b", hot: float = HOT_RSI, cold: float = COLD_RSI
) -> Column:
    """overheated / undervalued / normal, in that order of precedence."""
    return (
        F.when(is_overheated(rsi, pct_b, hot), F.lit(OVERHEATED))
        .when(is_undervalued(rsi, pct_b, cold), F.lit(UNDERVALUED))
        .otherwise(F.lit(NORMAL))
    )


def change_direction(change: Column | str = "change_pct") -> Column:
    """up / down / flat from the sign of the change; NULL stays NULL."""
    c = _c(change)
    return F.when(c > 0, F.lit("up")).when(c < 0, F.lit("down")).when(c == 0, F.lit("flat"))
