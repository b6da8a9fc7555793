"""Display formats of the verification reports (US English)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def currency_whole(value: Column) -> Column:
    """Whole currency amount with thousands separators: ``$1,234,568``."""
    rounded = F.round(value, 0)
    return F.concat(F.lit("$"), F.format_number(rounded, 0))


def grouped_integer(value: Column) -> Column:
    """Integer with thousands separators: ``12,345``."""
    return F.format_number(value, 0)


def percent_text(value: Column) -> Column:
    """A decimal already rounded to two places, with a percent sign: ``27.35%``."""
    return F.concat(value.cast("string"), F.lit("%"))
