"""Report formats: whole currency, grouped integers and percent text."""

from decimal import Decimal

from pyspark.sql import functions as F

from kpiwatch.functions.exact import div_half_up
from kpiwatch.functions.formatting import currency_whole, grouped_integer, percent_text


def test_formats(spark):
    rows = [(Decimal("1234567.50"), 1234567, Decimal("2735"), 100),
            (Decimal("0.49"), 0, Decimal("1"), 8),
            (Decimal("999.50"), 1000, Decimal("-5"), 2)]
    df = spark.createDataFrame(rows, "amount decimal(25,2), units bigint, msum decimal(15,2), n bigint")
    got = df.select(
        currency_whole(F.col("amount")), grouped_integer(F.col("units")),
        percent_text(div_half_up(F.col("msum"), F.col("n"), 2)),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("$1,234,568", "1,234,567", "27.35%"),
        ("$0", "0", "0.13%"),
        ("$1,000", "1,000", "-2.50%"),
    ]
