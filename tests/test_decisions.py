import pytest
from pyspark.sql import functions as F

from pricetide.functions.decisions import min_change, sale_tax, trade_action

CASES = [
    (149, 100, "Nothing"),
    (150, 50, "Buy"),
    (150, 49.9, "Nothing"),
    (999, -50, "Sell"),
    (1000, 99, "Nothing"),
    (1000, 100, "Buy"),
    (2000, 100, "Nothing"),
    (10000, -501, "Sell"),
    (49999, 2500, "Buy"),
    (50000, 9000, "Nothing"),
    (500, None, "Nothing"),
]


def test_action_boundaries(spark):
    df = spark.createDataFrame([(float(p), None if f is None else float(f)) for p, f, _ in CASES], "p double, f double")
    tax, minimum = sale_tax(F.col("p")), min_change(F.col("p"))
    got = [r.a for r in df.select(trade_action(F.col("f"), tax, minimum).alias("a")).collect()]
    assert got == [a for _, _, a in CASES]


def test_buy_on_rise_swaps_actions(spark):
    df = spark.createDataFrame([(500.0, 60.0), (500.0, -60.0)], "p double, f double")
    got = [r.a for r in df.select(
        trade_action(F.col("f"), sale_tax(F.col("p")), min_change(F.col("p")), buy_on="rise").alias("a")).collect()]
    assert got == ["Sell", "Buy"]


def test_tax(spark):
    assert spark.range(1).select(sale_tax(F.lit(999.0)).alias("t")).first().t == pytest.approx(49.95)
