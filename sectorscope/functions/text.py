"""Display text of the report panel and ranking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def shortest_decimal_text(col: Column | str) -> Column:
    """Shortest decimal text that reads back as the same double, e.g. 1.0, -0.82, 0.56.

    Spark's double-to-string cast already gives the shortest digits, but in
    scientific notation for very small or very large magnitudes; there the
    point moves within the digits of that text, so none is lost.
    """
    c = _c(col)
    text = c.cast("string")
    sign = F.when(c < 0, "-").otherwise("")
    digits = F.regexp_replace(F.regexp_replace(F.regexp_extract(text, r"([0-9.]+)E", 1), r"\.", ""), "0+$", "")
    whole = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int") + 1  # digits before the point
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -whole), digits)
    fraction = F.when(F.length(digits) > whole, F.substr(digits, whole + 1)).otherwise("0")
    large = F.concat(F.rpad(digits, whole, "0"), F.lit("."), fraction)
    return F.when(text.contains("E"), F.concat(sign, F.when(whole <= 0, small).otherwise(large))).otherwise(text)


def signed_change_text(col: Column | str = "change_pct") -> Column:
    """Change as display text: a '+' prefix only for a positive change."""
    c = _c(col)
    body = shortest_decimal_text(c)
    return F.when(c > 0, F.concat(F.lit("+"), body)).otherwise(body)


def ticker_symbol(code: Column | str, suffix: str = ".T") -> Column:
    """Exchange symbol of an instrument code, e.g. 1617 -> 1617.T, to match ticker-keyed bars."""
    return F.concat(_c(code), F.lit(suffix))


def fixed_decimals(col: Column | str, digits: int) -> Column:
    """Fixed-point text with exactly ``digits`` decimals; NULL stays NULL."""
    c = _c(col)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.format_string(f"%.{digits}f", c))
