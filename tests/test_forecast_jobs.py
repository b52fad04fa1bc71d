"""Forecasts held against later prices, other datasets and other cards."""

import math

import pytest
from pyspark.sql import functions as F

from pricetide.ml import fair
from pricetide.operators.encoding import codes_for_others, fit_category_codes
from pricetide.operators.outcomes import next_new_prices
from pricetide.plans import card_jobs, forecast_jobs
from pricetide.schemas import LABEL, MODEL_FEATURES
from tests.helpers import card_rows, pack

DAYS = [f"Oct {d}, 2021" for d in range(1, 10)]


def test_next_price_is_the_next_one_new_to_the_card(spark):
    histories = {
        1: [500, 600, 500, 600, 700, 500],  # 500 and 600 return before 700 comes
        2: [500, 600, 500],  # nothing new after 600
        3: [800, 900],  # rewritten: the start is gone
        4: [0, 600, 0, 650],
    }
    cards = card_rows(spark, [dict(player_id=i, dataset="d", pc_prices=pack(list(zip(DAYS, h)))) for i, h in histories.items()]
                      + [dict(player_id=5, dataset="d", pc_prices="['Oct 1, 2021', -]"), dict(player_id=6, dataset="d")])
    starts = spark.createDataFrame([("d", i, 600.0) for i in range(1, 8)], "dataset string, player_id long, price double")
    found = {r.player_id: r.next_price for r in next_new_prices(starts, cards).collect()}
    assert found == {1: 700.0, 2: None, 3: None, 4: 650.0, 5: None, 6: None, 7: None}


def test_codes_for_categories_that_a_dataset_lacks(spark):
    cards = card_rows(spark, [
        dict(player_id=k, dataset=d, data_version=v, position="ST")
        for k, (d, v) in enumerate([("a", "Gold"), ("a", "TOTW"), ("b", "Hero"), ("b", "TOTW"), ("b", "Zeta"), ("b", "Base"), ("b", None)])
    ])
    codes = codes_for_others(fit_category_codes(cards)).where("column_name = 'data_version'")
    found = {(r.model_dataset, r.category): (r.code, r.known) for r in codes.collect()}
    assert {c: v for (m, c), v in found.items() if m == "a"} == {
        "0": (-0.5, False), "Base": (-0.5, False), "Gold": (0.0, True), "Hero": (0.5, False), "TOTW": (1.0, True), "Zeta": (1.5, False),
    }
    assert found["b", "Gold"] == (1.5, False) and found["b", "Hero"] == (2.0, True)


@pytest.fixture(scope="module")
def attributes(spark):
    """Made-up cards whose price grows with two attributes; dataset ``two`` has two cards, ``one`` has one."""
    features = [F.pmod(F.xxhash64(F.lit(k), "id"), F.lit(9)).cast("double").alias(c) for k, c in enumerate(MODEL_FEATURES)]
    dataset = F.when(F.col("id") < 300, "many").when(F.col("id") < 302, "two").otherwise("one")
    cards = spark.range(303).select(dataset.alias("dataset"), F.col("id").alias("player_id"), *features)
    return cards.withColumn("current_price", F.exp(6 + F.col(MODEL_FEATURES[0]) / 4 + F.col(MODEL_FEATURES[1]) / 8)).cache()


def estimates(cards):
    return {r.player_id: r.fair_price for r in fair.fair_prices(cards).collect()}


def test_fair_price_ignores_the_cards_own_price(attributes):
    before = estimates(attributes)
    dearer = F.when(F.col("player_id") == 7, 1e9).otherwise(F.col("current_price"))
    after = estimates(attributes.withColumn("current_price", dearer))
    assert after[7] == before[7]
    assert sum(after[i] != before[i] for i in range(300)) > 100  # other cards do see it
    prices = {r.player_id: r.current_price for r in attributes.collect()}
    assert before[302] is None
    assert before[300] == pytest.approx(prices[301]) and before[301] == pytest.approx(prices[300])
    assert sum(abs(math.log(before[i] / prices[i])) for i in range(300)) / 300 < 0.2


def test_large_datasets_are_fitted_on_a_sample(attributes):
    grouped = fair.with_groups(attributes, 5)
    models = fair.fit_fair_models(grouped, fair.FairPriceConfig(fitted_cards=60, trees=3))
    assert {k for k in models if k[0] == "many"} == {("many", g) for g in range(5)}


def test_fair_prices_beat_the_mean(spark, sf001):
    rows = forecast_jobs.fair_prices(spark, sf001).toPandas()
    assert rows.fair_price.notna().all()
    for _, cards in rows.groupby("dataset"):
        if len(cards) >= 100:
            error = (cards.current_price - cards.fair_price).abs().mean()
            assert error < (cards.current_price - cards.current_price.mean()).abs().mean()


@pytest.mark.parametrize("tables", ["odd"])
def test_jobs_keep_their_laws(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    outcomes = forecast_jobs.forecast_outcomes(spark, folder).toPandas()
    report = card_jobs.trade_report_baseline(spark, folder)
    assert len(outcomes) == report.count() == outcomes[["dataset", "player_id"]].drop_duplicates().shape[0]
    came = outcomes.next_price.notna()
    assert came.any() and (outcomes.actual_change[came] != 0).all() and outcomes.error[~came].isna().all()

    across = forecast_jobs.cross_dataset_forecasts(spark, folder).toPandas()
    training = {r.dataset: r["count"] for r in card_jobs.training_rows(spark, folder).groupBy("dataset").count().collect()}
    assert (across.rows == across.test_dataset.map(training)).all() and (across.model_dataset != across.test_dataset).all()
    assert (across.unknown_rows <= across.rows).all() and (across.mae <= across.rmse * (1 + 1e-9)).all()

    consoles = forecast_jobs.console_trade_report(spark, folder).drop("tree_prediction", "second_prediction", "action", "rank")
    plain = card_jobs.trade_report_all_platforms(spark, folder).where("platform != 'pc'").select(*consoles.columns)
    assert consoles.count() == plain.count() and consoles.exceptAll(plain).count() == 0
