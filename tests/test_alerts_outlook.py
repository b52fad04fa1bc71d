"""Alerts raised by streamed prices, and forecasts of the coming days with their ranges."""

import math
import random
import re
from datetime import datetime

import pytest

from pricetide.operators.alerts import price_alerts
from pricetide.operators.outlook import outlook
from pricetide.plans import forecast_jobs, stream_jobs
from pricetide.schemas import PRICE_UPDATES_SCHEMA
from tests.helpers import card_rows, pack


def day(k):
    return f"Oct {k}, 2021"


def deliver(spark, folder, number, histories, name="price_updates_{}"):
    """An update file with one row per (player_id, packed history)."""
    at = datetime(2021, 11, number)
    rows = [
        tuple({"batch_file": f"u{number}", "dataset": "a", "player_id": i, "new_pc_prices": h, "scraped_at": at, "loaded_at": at}.get(c)
              for c in PRICE_UPDATES_SCHEMA.names)
        for i, h in histories
    ]
    spark.createDataFrame(rows, PRICE_UPDATES_SCHEMA).write.parquet(f"{folder}/{name.format(number)}.parquet")


def test_each_alert_is_raised_once(spark, tmp_path):
    old = [(day(1), 1000), (day(2), 2000)]
    card_rows(spark, [
        {"dataset": "a", "player_id": 1, "scrape_date": "2021-10-03", "pc_prices": pack(old)},
        {"dataset": "a", "player_id": 2, "scrape_date": "2021-10-03", "pc_prices": "broken"},
    ]).write.parquet(f"{tmp_path}/cards.parquet")
    # From 2000: 100 is exactly the tax; then the day without a price is passed over; 50,000 and more have no minimum.
    longer = old + [(day(3), 2100), (day(4), 0), (day(5), 2300), (day(6), 60000), (day(7), 1000)]
    first = [(1, pack(longer)), (1, pack(longer)), (None, pack(longer)), (2, pack(old)), (2, "['x', 1"), (3, None)]
    raised = {(1, day(5), 2100.0, 2300.0), (1, day(6), 2300.0, 60000.0), (2, day(2), 1000.0, 2000.0)}
    got = lambda: sorted(tuple(r)[1:] for r in stream_jobs.stream_price_alerts(spark, str(tmp_path)).collect())
    deliver(spark, tmp_path, 1, first)
    assert got() == sorted(raised)
    deliver(spark, tmp_path, 2, [(1, pack(old + [(day(3), 2100)])), *first[:1], (4, pack([(day(1), 200), (day(2), 249), (day(3), 300)]))])
    raised.add((4, day(3), 249.0, 300.0))
    assert got() == sorted(raised)
    assert got() == sorted(raised)


def test_short_and_broken_histories_raise_no_alert(spark):
    cells = ["[]", None, "['x'", pack([(day(1), 500)]), pack([(day(1), 0), (day(2), 0)]), pack([(day(1), 0), (day(2), 200), (day(3), 300)])]
    rows = [("a", k, c) for k, c in enumerate(cells)] + [("a", None, cells[-1]), (None, 5, cells[-1]), (None, 5, cells[-1])]
    got = price_alerts(spark.createDataFrame(rows, "dataset string, player_id long, cell string"), "cell").collect()
    assert sorted(map(tuple, got), key=str) == [("a", 5, day(3), 200.0, 300.0), (None, 5, day(3), 200.0, 300.0)]


def test_priced_days_are_picked_once_per_history(spark):
    """Picking them again for every pair of days would cost the square of a history's length."""
    found = price_alerts(spark.createDataFrame([], "dataset string, player_id long, cell string"), "cell")
    plan = found._jdf.queryExecution().analyzed().toString()
    assert len(re.findall(r"filter\(h#\d+\.entries", plan)) == 1


def wandering(seed, days, step):
    r, price = random.Random(seed), 5000.0
    found = []
    for k in range(days):
        price *= math.exp(r.gauss(0, step))
        found.append((f"D, {k}", round(price, 2)))
    return found


def test_ranges_hold_nine_prices_in_ten(spark):
    """Histories wander at random, each at its own pace; the last seven days are kept back."""
    made = {k: wandering(k, 120, 0.01 if k % 2 else 0.1) for k in range(300)}
    rows = [("a", k, pack(h[:-7])) for k, h in made.items()]
    got = outlook(spark.createDataFrame(rows, "dataset string, player_id long, pc_prices string")).collect()
    assert len(got) == 2100
    held = [r.low <= made[r.player_id][112 + r.days_ahead][1] <= r.high for r in got]
    assert 0.85 <= sum(held) / len(held) <= 0.95
    for pace in (0, 1):  # quiet cards have their own, narrower ranges
        part = [h for h, r in zip(held, got) if r.player_id % 2 == pace]
        assert 0.82 <= sum(part) / len(part) <= 0.97


def test_short_odd_and_missing_histories(spark):
    cells = [pack([(day(1), 500)]), pack([(day(1), 0)]), "[]", None, "['x'", pack([(day(k), 700) for k in range(1, 20)] + [(day(20), 0)])]
    frame = spark.createDataFrame([("a", k, c) for k, c in enumerate(cells)], "dataset string, player_id long, pc_prices string")
    got = outlook(frame, 3).collect()
    assert sorted((r.player_id, r.days_ahead) for r in got) == [(k, d) for k in (0, 5) for d in (1, 2, 3)]
    assert all(0 < r.low <= r.forecast <= r.high < math.inf for r in got)
    assert {r.last_price for r in got} == {500.0, 700.0} and {r.length for r in got} == {1, 20}
    assert outlook(frame.limit(0)).count() == 0


def test_actual_prices_come_from_later_updates_only(spark, tmp_path):
    before = [(day(k), 400 + k) for k in range(1, 11)]
    card_rows(spark, [{"dataset": "a", "player_id": k, "scrape_date": "2021-10-11", "pc_prices": pack(before)} for k in (1, 2)]).write.parquet(
        f"{tmp_path}/cards.parquet"
    )
    deliver(spark, tmp_path, 1, [(1, pack(before + [(day(11), 900), (day(12), 0), (day(13), 950)])), (3, pack(before))], "price_updates")
    got = {(r.player_id, r.days_ahead): r for r in forecast_jobs.price_outlook(spark, str(tmp_path)).collect()}
    assert len(got) == 14
    assert [got[1, d].actual for d in range(1, 8)] == [900.0, None, 950.0, None, None, None, None]
    assert all(got[2, d].actual is None for d in range(1, 8))
    assert all(got[1, d].forecast == pytest.approx(got[2, d].forecast) for d in range(1, 8))
