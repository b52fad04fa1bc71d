"""Five hand-traced cards from history to ranked report."""

import pytest
from pyspark.sql import functions as F

from pricetide.operators.cards import reduce_cards
from pricetide.operators.encoding import fit_category_codes
from pricetide.operators.features import card_feature_rows, explode_features
from pricetide.operators.report import baseline_report, first_per_action
from tests.helpers import card_rows, pack

D = ["Oct 1, 2021", "Oct 2, 2021", "Oct 3, 2021", "Oct 4, 2021", "Oct 5, 2021"]


@pytest.fixture(scope="module")
def five_cards(spark):
    def card(pid, name, version, position, rating, prices):
        return dict(player_id=pid, dataset="d", name=name, data_version=version, position=position, rating=rating,
                    pc_prices=pack(list(zip(D, prices))), scrape_date="2021-10-06", scraped_url="u")
    rows = [
        card(30, "Ada", "gold", "ST", 88, [1000, 1200, 1000, 0, 600]),
        card(10, "Bo", "Icon", "CM", 91, [20000, 24000]),
        card(20, "Cy", "gold", "GK", 75, [500]),
        card(40, "Di", "TOTW", "CB", 80, []),
        card(50, "Ed", "Icon", "ST", 95, [90000, 60000]),
    ]
    # An exact repeat and an older scrape of card 10 are reduced away.
    rows.append(dict(rows[1]))
    rows.append(dict(rows[1], scrape_date="2021-09-01", pc_prices=pack([(D[0], 1)])))
    reduced = reduce_cards(card_rows(spark, rows))
    return card_feature_rows(reduced, fit_category_codes(reduced))


def test_codes_follow_code_point_order(spark, five_cards):
    codes = {(r.player_id): (r.data_version, r.position) for r in five_cards.collect()}
    assert codes[10] == (0.0, 1.0)   # Icon, CM
    assert codes[30] == (2.0, 3.0)   # gold, ST
    assert codes[40] == (1.0, 0.0)   # TOTW, CB: coded although it has no price


def test_feature_rows(five_cards):
    got = sorted(
        (r.player_id, r.pos, r.price, r.future_price, r.price_change)
        for r in explode_features(five_cards).collect()
    )
    assert got == [
        (10, 0, 20000.0, 24000.0, -4000.0),
        (10, 1, 24000.0, None, None),
        (20, 0, 500.0, None, None),
        (30, 0, 1000.0, 1200.0, -200.0),
        (30, 1, 1200.0, 600.0, 600.0),
        (30, 4, 600.0, None, None),
        (50, 0, 90000.0, 60000.0, 30000.0),
        (50, 1, 60000.0, None, None),
    ]


def test_daily_labels_keep_repeated_prices(spark):
    from pricetide.operators.features import labelled_points

    df = spark.createDataFrame([([(0, "a", 1000.0), (1, "b", 1000.0), (2, "c", 0.0), (3, "d", 900.0)],)],
                               "e array<struct<pos:int,date:string,price:double>>")
    kept = df.select(labelled_points(F.col("e"), dedup=False).alias("k")).first().k
    assert [(k.pos, k.price_change) for k in kept] == [(0, 0.0), (1, 100.0), (3, None)]


def test_report(five_cards):
    report = baseline_report(five_cards)
    got = {r.player_id: r for r in report.collect()}
    assert [got[p].rank for p in (50, 30, 10, 20)] == [1, 2, 3, 4]
    assert got[50].action == "Nothing" and got[50].min_change is None and got[50].tax == pytest.approx(3750)
    assert got[30].action == "Buy" and got[30].current_price == pytest.approx(933.3333333) and got[30].min_change == 50
    assert got[10].action == "Sell" and got[10].min_change == 250 and got[10].tax == pytest.approx(1100)
    assert got[20].action == "Nothing" and got[20].avg_price_change is None
    assert got[30].data_version == "gold" and got[10].position == "CM"
    assert 40 not in got
    top = first_per_action(report, 1).collect()
    assert sorted((r.action, r.player_id) for r in top) == [("Buy", 30), ("Nothing", 50), ("Sell", 10)]


def test_a_report_sums_up_each_card_once(spark, five_cards):
    seen = spark.sparkContext.accumulator(0)

    def counted(name):
        seen.add(1)
        return name

    cards = five_cards.withColumn("name", F.udf(counted, "string").asNondeterministic()("name"))
    assert baseline_report(cards).count() == 4
    assert seen.value == 5
