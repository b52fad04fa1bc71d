import datetime as dt

from pyspark.sql import functions as F

from pricetide.operators.cards import reduce_cards
from pricetide.operators.updates import late_rows, merge_latest, refresh_prices
from pricetide.schemas import PRICE_UPDATES_SCHEMA
from tests.helpers import card_rows


def updates(spark, rows):
    return spark.createDataFrame(rows, PRICE_UPDATES_SCHEMA)


def t(day, hour=0):
    return dt.datetime(2023, 1, day, hour)


def upd(batch, pid, pc, scraped, loaded, name="n", xbox=None, ps=None, dataset="d"):
    return (batch, dataset, pid, name, pc, xbox, ps, scraped, loaded)


def test_refresh_is_an_inner_join_that_multiplies(spark):
    cards = card_rows(spark, [dict(player_id=i, dataset="d", pc_prices="[]", scrape_date="x", scraped_url="u")
                              for i in (1, 2, 3)])
    new = updates(spark, [upd("f", i, None if i == 2 else "['Jan 1, 2023', 5]", t(1), t(2)) for i in (2, 3, 3, 4)]
                  + [upd("f", None, "[]", t(1), t(2))])
    got = sorted((r.player_id, r.pc_prices) for r in refresh_prices(cards, new).collect())
    assert got == [(2, None), (3, "['Jan 1, 2023', 5]"), (3, "['Jan 1, 2023', 5]")]


def test_latest_scrape_wins_whatever_the_order(spark):
    cards = card_rows(spark, [dict(player_id=1, dataset="d", name="old", pc_prices="[old]", xbox_prices="[oldx]",
                                   scrape_date="x", scraped_url="u")])
    rows = [
        upd("f1", 1, "[a]", t(3), t(4), xbox="[ax]"),
        upd("f2", 1, "[late]", t(1), t(9)),         # scraped earlier, delivered later
        upd("f2", 1, None, t(5), t(9)),             # newest scrape without a PC cell
        upd("f3", 2, "[new card]", t(2), t(3), name="fresh"),
        upd("f3", None, "[no id]", t(8), t(9)),
    ]
    a = merge_latest(cards, updates(spark, rows))
    b = merge_latest(cards, updates(spark, list(reversed(rows)) + rows[:2]))  # reordered, a file twice
    cols = ["dataset", "player_id", "name", "pc_prices", "xbox_prices", "last_scraped_at"]
    ga = sorted(tuple(r) for r in a.select(*cols).collect())
    gb = sorted(tuple(r) for r in b.select(*cols).collect())
    assert ga == gb
    assert ga == [("d", 1, "old", "[a]", "[ax]", t(5)), ("d", 2, "fresh", "[new card]", None, t(2))]


def test_late_rows_match_brute_force(spark):
    rows = [
        upd("w1", 1, "[]", t(1), t(2)),
        upd("w2", 1, "[]", t(5), t(6)),
        upd("w3", 1, "[]", t(3), t(9)),   # late: t(5) was loaded earlier
        upd("w3", 2, "[]", t(3), t(9)),
        upd("w3", 1, "[]", t(3), t(9)),   # the same file loaded twice
    ]
    got = [(r.batch_file, r.player_id, r.newer_scraped_at) for r in late_rows(updates(spark, rows)).collect()]
    assert got == [("w3", 1, t(5))]


def test_reduction_prefers_latest_scrape(spark):
    cards = card_rows(spark, [
        dict(player_id=1, dataset="d", pc_prices="[b]", scrape_date="2023-01-02", scraped_url="u"),
        dict(player_id=1, dataset="d", pc_prices="[a]", scrape_date="2023-01-02", scraped_url="u"),
        dict(player_id=1, dataset="d", pc_prices="[z]", scrape_date="2023-01-01", scraped_url="u"),
        dict(player_id=1, dataset="e", pc_prices=None, scrape_date="2023-01-01", scraped_url="u"),
        dict(player_id=1, dataset="e", pc_prices="[x]", scrape_date="2023-01-01", scraped_url="u"),
    ])
    got = sorted((r.dataset, r.pc_prices) for r in reduce_cards(cards).collect())
    assert got == [("d", "[b]"), ("e", "[x]")]
    assert reduce_cards(cards).where(F.col("dataset") == "d").count() == 1
