"""Which attributes make a card expensive. The small card tables are made up for the test."""

import pytest
from pyspark.sql import functions as F

from pricetide.ml import fair
from pricetide.plans import forecast_jobs
from pricetide.schemas import MODEL_FEATURES


@pytest.fixture(scope="module")
def cards(spark):
    """Prices follow the rating; goals vary without effect; all else is constant. One dataset has a single card."""
    rows = spark.range(400).select(
        F.when(F.col("id") < 399, "many").otherwise("single").alias("dataset"), F.col("id").alias("player_id"),
        (F.col("id") * 7 % 50).cast("double").alias("rating"), (F.col("id") * 11 % 13).cast("double").alias("goals"),
    )
    rest = {c: F.lit(1.0) for c in MODEL_FEATURES if c not in ("rating", "goals")}
    return rows.withColumns(rest).withColumn("current_price", 200 + 100 * F.col("rating"))


def test_donors_rearrange_the_values(cards):
    rows = fair.with_donors(cards).where("dataset = 'many'").toPandas()
    assert len(rows) == 399 and sorted(rows.rating) == sorted(rows.other_rating)
    assert (rows.rating != rows.other_rating).mean() > 0.9


def test_the_attribute_behind_the_price_ranks_first(cards):
    rows = fair.price_drivers(cards).toPandas().sort_values("rank")
    assert set(rows.dataset) == {"many"} and list(rows["rank"]) == list(range(1, len(MODEL_FEATURES) + 1))
    first = rows.iloc[0]
    assert first.feature == "rating" and first.importance > 500
    assert (rows[~rows.feature.isin(["rating", "goals"])].importance == 0).all()
    priced = fair.fair_prices(cards.where("dataset = 'many'")).toPandas()
    assert rows.base_error.nunique() == 1
    assert first.base_error == pytest.approx((priced.current_price - priced.fair_price).abs().mean())


def test_given_cards_have_drivers(spark, sf001):
    rows = forecast_jobs.price_drivers(spark, sf001).toPandas()
    sizes = forecast_jobs.fair_prices(spark, sf001).groupBy("dataset").count().toPandas().set_index("dataset")["count"]
    assert len(rows) == len(MODEL_FEATURES) * (sizes > 1).sum()
    best = rows[rows["rank"] == 1].set_index("dataset").importance
    assert all(best[d] > 0 for d in sizes.index if sizes[d] >= 100)
