"""Laws of the fitted models on the smallest tables, with a small search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetide.ml import trees
from pricetide.ml.boosting import Boosting, boost, forecast
from pricetide.operators.metrics import regression_metrics
from pricetide.plans.model_jobs import ModelRun, model_roundtrip, model_trade_report
from pricetide.schemas import LABEL
from tests.helpers import card_rows, pack

SMALL = trees.TreeConfig(learning_rates=[0.1, 0.02], max_depths=[3], folds=2, trees=3, min_rows_per_leaf=5)


@pytest.fixture(scope="module")
def run(spark, sf0001):
    r = ModelRun(spark, sf0001, SMALL)
    r.ensure_trees()
    return r


def test_one_candidate_chosen_per_dataset(run):
    for meta in run.ensure_trees().values():
        assert len(meta["grid"]) == 2
        assert sum(1 for s in meta["grid"] if s.get("chosen")) == 1
        assert all(s["mean_r2"] is None or s["mean_r2"] <= 1 for s in meta["grid"])


def test_metrics_laws(run):
    scored = run.tree_scored(lambda d: run.rows(d, "test"))
    for r in regression_metrics(scored, ["dataset"], "prediction", LABEL).collect():
        assert r.rmse ** 2 == pytest.approx(r.mse)
        assert r.mae <= r.rmse + 1e-9
        assert all(math.isfinite(v) for v in (r.rmse, r.mse, r.mae))


def test_reloaded_model_predicts_the_same(run, tmp_path):
    from pyspark.ml import PipelineModel

    d = run.datasets[0]
    model = trees.load_model(run.tree_path(d))
    model.write().overwrite().save(str(tmp_path / "copy"))
    again = PipelineModel.load(str(tmp_path / "copy"))
    rows = run.rows(d).drop("h", "role")
    a = trees.predict(model, rows, "a").select("player_id", "pos", "a")
    b = trees.predict(again, rows, "b").select("player_id", "pos", "b")
    assert a.join(b, ["player_id", "pos"]).agg(F.max(F.abs(F.col("a") - F.col("b")))).first()[0] == 0.0


def test_roundtrip_fits_each_model_once(spark, tmp_path, monkeypatch):
    card_rows(spark, [
        {"dataset": "a", "player_id": k, "scrape_date": "2021-10-31",
         "pc_prices": pack([(f"Oct {day}, 2021", 1000 + 100 * k + day * day) for day in range(1, 9)])}
        for k in range(8)
    ]).write.parquet(f"{tmp_path}/cards.parquet")
    fitted, fit = [], trees.fit_candidate
    monkeypatch.setattr(trees, "fit_candidate", lambda *given: fitted.append(given) or fit(*given))
    (row,) = model_roundtrip(spark, str(tmp_path)).collect()
    assert len(fitted) == 1
    assert row.rows == 8 * 7 and row.max_abs_diff == 0 and row.codes_equal


def test_report_actions_follow_tree_forecast(run):
    from pricetide.functions.decisions import min_change, sale_tax, trade_action

    report = model_trade_report(run)
    expected = trade_action(F.col("tree_prediction"), sale_tax(F.col("current_price")), min_change(F.col("current_price")))
    assert report.where(expected != F.col("action")).count() == 0
    modelled = report.where(F.col("dataset").isin(run.datasets))
    assert modelled.where(F.col("second_prediction").isNotNull() & F.col("tree_prediction").isNotNull()).count() \
        == modelled.count()
    # Datasets without training rows have no model and no forecast.
    assert report.where(~F.col("dataset").isin(run.datasets) & F.col("tree_prediction").isNotNull()).count() == 0
    ranks = report.groupBy("dataset").agg(F.min("rank").alias("lo"), F.max("rank").alias("hi"), F.count("*").alias("n"))
    assert all(r.lo == 1 and r.hi == r.n for r in ranks.collect())


def test_small_gains_add_up_over_many_trees(spark):
    # Made-up rows: each tree lowers the error by little, all of them together by much.
    cfg = trees.TreeConfig(folds=2, trees=30, min_rows_per_leaf=5)
    noise = F.pmod(F.xxhash64("id"), F.lit(1000)) / 100
    columns = [(F.col("id") % (7 + k)).cast("double").alias(c) for k, c in enumerate(trees.MODEL_FEATURES)]
    rows = spark.range(400).select(
        F.col("id").alias("player_id"), F.lit(0).alias("pos"), *columns, (F.col("id") % 7 + noise).alias(LABEL)
    )
    cfg.learning_rates, cfg.max_depths = [0.01], [2]
    [found] = trees.tune(rows.withColumn("dataset", F.lit("d")), cfg)["d"]
    assert found["trees"] > 20
    assert trees.fit_candidate(rows, cfg, 0.01, 2, found["trees"]).stages[-1].getNumTrees > 20


def test_rows_with_equal_features_weigh_as_much_as_single_rows():
    # Made-up numbers: the target jumps where the first feature passes 4.
    r = np.random.default_rng(1)
    x = r.integers(0, 9, (300, 3)).astype(float)
    y = np.where(x[:, 0] > 4, 10.0, 2.0) + r.normal(0, 0.1, 300)
    how = Boosting(0.1, 3, 20, feature_share=1.0)
    single = [forecast for _, (_, forecast) in zip(range(5), boost(x, np.ones(300), y, how))][-1]
    same, place, n = np.unique(x, axis=0, return_inverse=True, return_counts=True)
    means = np.bincount(place, y) / n
    trees_, joined = zip(*[pair for _, pair in zip(range(5), boost(same, n.astype(float), means, how))])
    assert np.allclose(joined[-1][place], single)
    assert np.allclose(forecast(list(trees_), 0.1, x), single)
    assert np.abs(single - y).max() < 1


def test_sums_left_over_for_a_larger_node_split_it_as_its_rows_do():
    # Made-up numbers. Every leaf holds the mean of its rows, and its parent's split has the greatest gain.
    r = np.random.default_rng(2)
    x, weight = r.integers(0, 30, (2000, 4)).astype(float), r.integers(0, 4, 2000).astype(float)
    y = x[:, 0] * x[:, 1] + r.normal(0, 1, 2000)
    how = Boosting(0.1, 12, 25, feature_share=1.0)
    tree, values = next(boost(x, weight, y, how))
    assert np.allclose(tree.predict(x), values)

    def check(node, rows, depth):
        def gain(left):
            sides = [weight[left].sum(), weight[rows & ~left].sum()]
            return sum((weight[s] @ y[s]) ** 2 / w for s, w in zip((left, rows & ~left), sides)) if min(sides) >= 25 else -np.inf

        gains = [gain(rows & (x[:, f] <= t)) for f in range(4) for t in range(29)]
        if tree.left[node] == node:
            assert tree.value[node] == pytest.approx(weight[rows] @ y[rows] / weight[rows].sum())
            assert depth == 12 or max(gains) <= (weight[rows] @ y[rows]) ** 2 / weight[rows].sum() * (1 + 1e-6)
            return 1
        left = rows & (x[:, tree.feature[node]] <= tree.threshold[node])
        assert gain(left) == pytest.approx(max(gains))
        return check(tree.left[node], left, depth + 1) + check(tree.right[node], rows & ~left, depth + 1)

    assert check(0, np.ones(2000, bool), 0) > 40


def test_large_datasets_are_tuned_on_a_sample(spark):
    columns = [F.col("id").cast("double").alias(c) for c in trees.MODEL_FEATURES]
    rows = spark.range(2000).select(
        F.lit("d").alias("dataset"), F.col("id").alias("player_id"), F.lit(0).alias("pos"), *columns, F.lit(1.0).alias(LABEL)
    )
    assert trees.tuning_sample(rows, trees.TreeConfig()).count() == 2000
    assert 400 < trees.tuning_sample(rows, trees.TreeConfig(tuning_rows=500)).count() < 600


def test_every_fold_and_learning_rate_is_searched_in_a_partition_of_its_own(spark):
    rows = spark.range(60).select(
        F.concat(F.lit("d"), F.floor(F.sqrt("id")).cast("string")).alias("dataset"), F.col("id").alias("player_id")
    )
    tasks = trees.tuning_tasks(rows, trees.TreeConfig()).withColumn("partition", F.spark_partition_id())
    cells = tasks.select("partition", "dataset", "held_out", "learning_rate").distinct().collect()
    assert len(cells) == len({c.partition for c in cells}) == 8 * 5 * 3
    # The largest dataset is first.
    assert {c.dataset for c in cells if c.partition < 15} == {"d6"}
    assert tasks.count() == 60 * 5 * 3
