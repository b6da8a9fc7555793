"""Exact half-away-from-zero rounding against Python's decimal module."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from kpiwatch.functions.exact import div_half_up
from kpiwatch.operators.pricing import price_change_percent

cents = st.integers(min_value=-10**11, max_value=10**11).map(lambda c: Decimal(c).scaleb(-2))


def _exact(num: Decimal, den: Decimal, scale: int) -> Decimal:
    # Python decimals at a precision wide enough that the quotient is exact
    # before the final half-up quantize.
    from decimal import localcontext

    with localcontext() as ctx:
        ctx.prec = 60
        return (num / den).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=1, max_size=40))
def test_div_half_up_matches_integer_rounding(spark, pairs):
    schema = StructType([StructField("n", DecimalType(15, 2)), StructField("d", DecimalType(15, 2))])
    df = spark.createDataFrame(pairs, schema)
    got = [r[0] for r in df.select(div_half_up(F.col("n"), F.col("d"), 2)).collect()]
    for (n, d), g in zip(pairs, got):
        want = None if d == 0 else _exact(n, d, 2)
        assert g == want, (n, d, g, want)


def test_half_way_cases_round_away_from_zero(spark):
    # 1/8 = 0.125 -> 0.13 and -0.125 -> -0.13; 2/3 -> 0.67; 0.01/3 -> 0.00
    rows = [(Decimal("1.00"), Decimal("8.00")), (Decimal("-1.00"), Decimal("8.00")),
            (Decimal("2.00"), Decimal("3.00")), (Decimal("0.01"), Decimal("3.00"))]
    schema = StructType([StructField("n", DecimalType(15, 2)), StructField("d", DecimalType(15, 2))])
    got = [r[0] for r in spark.createDataFrame(rows, schema).select(div_half_up("n", "d", 2)).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.67"), Decimal("0.00")]


def test_price_change_percent_cases(spark):
    rows = [(Decimal("100.00"), Decimal("110.00")), (Decimal("100.00"), Decimal("80.00")),
            (Decimal("0.00"), Decimal("5.00")), (Decimal("-3.00"), Decimal("5.00")),
            (Decimal("3.00"), Decimal("4.00")), (None, Decimal("4.00"))]
    schema = StructType([StructField("old_price", DecimalType(10, 2)), StructField("new_price", DecimalType(10, 2))])
    got = [r[0] for r in spark.createDataFrame(rows, schema).select(price_change_percent()).collect()]
    assert got == [Decimal("10.00"), Decimal("-20.00"), None, None, Decimal("33.33"), None]
