"""Day-to-day volatility of cards and changes between two trade reports."""

import datetime as dt

import pytest

from pricetide.plans import card_jobs, update_jobs
from pricetide.schemas import PRICE_UPDATES_SCHEMA
from tests.helpers import card_rows, pack


def history(*prices):
    return pack([(f"Oct {day}, 2021", price) for day, price in enumerate(prices, 1)])


def save(spark, folder, histories):
    rows = [
        {"player_id": i, "dataset": "d", "name": "n", "data_version": "v", "position": "ST", "rating": 80, "pc_prices": cell,
         "xbox_prices": "[]", "ps_prices": "[]", "scrape_date": "2022-01-01", "scraped_url": "u"}
        for i, cell in histories.items()
    ]
    card_rows(spark, rows).write.parquet(f"{folder}/cards.parquet")
    return str(folder)


def test_volatility_of_moves(spark, tmp_path):
    folder = save(spark, tmp_path, {1: history(1000, 1200, 0, 1200, 900), 2: history(700, 700, 700), 3: history(500), 4: history(0)})
    found = {r.player_id: r for r in card_jobs.card_volatility(spark, folder).collect() if r.platform == "pc"}
    assert set(found) == {1, 2, 3}
    assert found[1].moves == 3 and found[1].move_stddev == pytest.approx(251.661, abs=1e-3)
    assert found[1].too_volatile == (found[1].move_stddev > found[1].min_change)
    assert (found[2].moves, found[2].move_stddev, found[2].too_volatile) == (2, 0.0, False)
    assert (found[3].moves, found[3].move_stddev, found[3].too_volatile) == (0, None, None)


def test_drift_between_reports(spark, tmp_path):
    steady, rising = history(1000, 1010), history(1000, 5000, 9000)
    folder = save(spark, tmp_path, {1: steady, 2: steady})
    day = lambda n: dt.datetime(2023, 1, n)
    updates = [("f1", "d", 1, "n", rising, None, None, day(1), day(2)), ("f2", "d", 3, "new", steady, None, None, day(3), day(4))]
    spark.createDataFrame(updates + updates[:1], PRICE_UPDATES_SCHEMA).write.parquet(f"{folder}/price_updates.parquet")
    drift = lambda *times: [tuple(r) for r in update_jobs.report_drift(spark, folder, *times).collect()]
    assert drift() == [("d", 2, 3, 2, 1)]
    assert drift(day(2), day(4)) == [("d", 2, 3, 2, 0)]
    assert drift(day(4), day(1)) == [("d", 3, 2, 2, 1)]
    shape = {r.table_name: r.rows for r in update_jobs.refresh_shape(spark, folder).collect()}
    assert shape == {"cards": 2, "price_updates": 3, "refreshed": 2}
