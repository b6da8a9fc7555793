"""Column expressions shared by the operators."""

from kpiwatch.functions.exact import div_half_up, round_half_up
from kpiwatch.functions.formatting import currency_whole, grouped_integer, percent_text

__all__ = ["div_half_up", "round_half_up", "currency_whole", "grouped_integer", "percent_text"]
