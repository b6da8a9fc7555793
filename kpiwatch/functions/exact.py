"""Exact decimal rounding.

Spark's decimal division rounds its quotient at a fixed scale before any
later ``round`` sees it, so a ratio lying just below a half-way point can be
rounded twice and come out one unit high.  These helpers divide integers
instead, so every percentage and average that is stored rounded is exact and
rounds half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_INT = DecimalType(38, 0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def div_half_up(num, den, scale: int = 2, in_scale: int = 4,
                precision: int = 25) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    ``num`` and ``den`` are decimal or integral columns with at most
    ``in_scale`` decimal places.  The result is ``decimal(precision, scale)``,
    or null when either input is null or ``den`` is 0.
    """
    num, den = _col(num), _col(den)
    a = (num * F.lit(10 ** (in_scale + scale))).cast(_INT)
    b = (den * F.lit(10 ** in_scale)).cast(_INT)
    x = F.abs(a) * F.lit(2) + F.abs(b)
    y = F.abs(b) * F.lit(2)
    # Floor division on non-negative integers, kept exact in decimals.
    q = ((x - x % y) / y).cast(_INT)
    signed = F.when((a < 0) != (b < 0), -q).otherwise(q)
    value = (signed / F.lit(10 ** scale)).cast(DecimalType(precision, scale))
    return F.when(b != 0, value)


def round_half_up(value, scale: int = 2, precision: int = 25) -> Column:
    """Round a decimal column half away from zero, keeping ``scale`` places."""
    return F.round(_col(value), scale).cast(DecimalType(precision, scale))


_WIDE = DecimalType(38, 18)


def mean_of(value) -> Column:
    """Aggregate: the mean of ``value`` as a double, independent of row order.

    A sum of doubles depends on the order rows arrive in, so a mean computed
    that way can change in its last bits with the partitioning.  The values
    are summed exactly as decimals (at most 18 decimal places are kept from a
    double input) and divided once.  Null when there is no non-null value.
    """
    v = _col(value)
    n = F.count(v)
    return F.when(n > 0, F.sum(v.cast(_WIDE)).cast("double") / n.cast("double"))


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or ISO string.

    A Python datetime passed to ``F.lit`` is read in the session time zone;
    going through its ISO text keeps wall-clock times exactly as given.
    """
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
