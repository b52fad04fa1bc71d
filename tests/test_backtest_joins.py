"""Trades on past prices, and joins with very frequent keys. All rows are made up for the test."""

import random
from collections import Counter

from pyspark.sql import functions as F

from pricetide.operators.features import card_feature_rows
from pricetide.operators.joins import split_join
from pricetide.operators.report import baseline_report
from pricetide.plans.forecast_jobs import backtest_trades
from pricetide.session import work_root
from tests.helpers import card_rows, pack


def _cards(spark, histories):
    return card_rows(spark, [
        {"dataset": "d", "player_id": i, "name": "N", "scrape_date": "2021-12-01",
         "pc_prices": pack([(f"Oct {day + 1}, 2021", p) for day, p in enumerate(prices)])}
        for i, prices in histories.items()
    ])


def test_trades_match_reports_on_every_shortened_history(spark, tmp_path):
    rng = random.Random(4)
    histories = {i: [rng.choice([0, 200, 400, 600, 900, 1100, 1500, 2500]) for _ in range(12)] for i in range(1, 25)}
    histories[0] = [1000, 1200, 0, 1000, 600, 1500]
    histories[25] = [0, 0]
    _cards(spark, histories).write.parquet(f"{tmp_path}/cards.parquet")

    shortened = {100 * i + n: prices[: n + 1] for i, prices in histories.items() for n in range(len(prices))}
    report = baseline_report(card_feature_rows(_cards(spark, shortened), None))
    action = {r.player_id: r.action for r in report.collect()}
    expected = []
    for i, prices in histories.items():
        held = None
        days = [(pos, p) for pos, p in enumerate(prices) if p > 0]
        for pos, price in days:
            if action[100 * i + pos] == "Buy" and held is None:
                held = (pos, price)
            elif action[100 * i + pos] == "Sell" and held is not None:
                expected.append((i, *held, pos, price, True))
                held = None
        if held is not None:
            expected.append((i, *held, *days[-1], False))

    got = backtest_trades(spark, str(tmp_path)).collect()
    found = sorted((r.player_id, r.buy_pos, r.buy_price, r.sell_pos, r.sell_price, r.sold) for r in got)
    assert found == sorted(expected) and {r.sold for r in got} == {True, False}
    assert [(r.buy_pos, r.sell_pos, r.profit) for r in got if r.player_id == 0] == [(4, 5, 825.0)]
    totals = spark.read.parquet(f"{work_root(spark, str(tmp_path))}/reports/backtest_totals").first()
    assert (totals.purchases, totals.sales) == (len(got), sum(r.sold for r in got))


def test_a_frequent_key_is_joined_in_several_tasks(spark):
    many = spark.createDataFrame([("hot", i) for i in range(2000)] + [("cold", -1), (None, -2), ("alone", -3)], "k string, u int")
    few = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("cold", "c"), (None, "d")], "k string, c string")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = split_join(few, many, ["k"], rows_per_part=50).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    assert Counter((r.k, r.c, r.u) for r in joined) == Counter(
        [("hot", c, i) for c in "ab" for i in range(2000)] + [("cold", "c", -1)]
    )
    assert max(Counter(r.task for r in joined).values()) < len(joined) / 2
