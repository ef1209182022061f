"""Column expressions shared by the operators: rounding, signals and text."""

from sectorscope.functions.numeric import nan_to_null, round_half_even
from sectorscope.functions.signals import (
    change_direction,
    is_overheated,
    is_undervalued,
    signal_status,
)
from sectorscope.functions.text import fixed_decimals, shortest_decimal_text, signed_change_text, ticker_symbol

__all__ = [
    "nan_to_null",
    "round_half_even",
    "change_direction",
    "is_overheated",
    "is_undervalued",
    "signal_status",
    "fixed_decimals",
    "signed_change_text",
    "shortest_decimal_text",
    "ticker_symbol",
]
