"""Jobs that put the forecasting models to further use and to the test.

They forecast console prices, compare forecasts with what happened, apply models to other datasets
and estimate what a card should cost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.history import parse_history
from pricetide.ml import trees
from pricetide.ml.fair import fair_prices as estimate_fair_prices
from pricetide.ml.fair import price_drivers as rank_price_drivers
from pricetide.operators.backtest import daily_actions, trades
from pricetide.operators.cards import price_points
from pricetide.operators.encoding import codes_for_others
from pricetide.operators.metrics import regression_metrics
from pricetide.operators.outcomes import next_new_prices
from pricetide.operators.outlook import outlook
from pricetide.operators.report import with_current_price
from pricetide.operators.updates import merge_latest
from pricetide.plans.card_jobs import feature_card_rows, reduced_cards
from pricetide.plans.model_jobs import TRADE_REPORT_COLUMNS, ModelRun, _each_dataset, held_out_metrics, model_trade_report
from pricetide.schemas import CARD_KEY, CATEGORY_COLUMNS, LABEL, MODEL_FEATURES
from pricetide.session import broadcast_if_small, checkpointed, rewrite_table, work_root
from pricetide.sources.tables import read_cards, read_price_updates

CONSOLES = ["xbox", "ps"]


def console_trade_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked trade reports for Xbox and PlayStation by models trained on each platform's own prices.

    Both models of every dataset and platform are saved and measured on held-out rows; reports and
    figures are written per dataset and platform.
    """
    runs = {p: ModelRun(spark, tables_dir, platform=p) for p in CONSOLES}
    root = runs[CONSOLES[0]].root
    _each_dataset(runs.values(), ModelRun.ensure_trees)

    def together(part) -> DataFrame:
        return reduce(DataFrame.unionByName, [part(run).withColumn("platform", F.lit(p)) for p, run in runs.items()])

    keys = ("dataset", "platform")
    rewrite_table(together(held_out_metrics), f"{root}/reports/console_metrics", keys)
    report = rewrite_table(together(model_trade_report), f"{root}/reports/console_trade_report", keys)
    return report.select(*keys, *TRADE_REPORT_COLUMNS[1:])


def forecast_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each forecast of the trade report beside the price that came next, by the later price updates.

    ``actual_change`` is the price the forecast started from minus the next new one, so positive means that it
    fell, and ``error`` the forecast minus that. Both are null until a new price has come.
    """
    run = ModelRun(spark, tables_dir)
    report = model_trade_report(run).select(*CARD_KEY, "action", "tree_prediction")
    starts = report.join(run.scoring_rows.select(*CARD_KEY, "price"), CARD_KEY)
    # Which row of a card is kept takes these two columns only, as far as its history goes.
    histories = read_cards(spark, tables_dir).select(*CARD_KEY, "scrape_date", "pc_prices")
    outcomes = next_new_prices(starts, merge_latest(histories, read_price_updates(spark, tables_dir)))
    change = F.col("price") - F.col("next_price")
    return outcomes.select(
        *CARD_KEY, "action", "tree_prediction", "price", "next_price", change.alias("actual_change"),
        (F.col("tree_prediction") - change).alias("error"),
    )


def price_outlook(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Each card's PC price on every one of the coming ``days`` days: a forecast, and the range from low to
    high that should hold the price nine times in ten.

    All is learned from the card table. Later price updates only tell the actual price, null until it is known.
    """
    histories = read_cards(spark, tables_dir).select(*CARD_KEY, "scrape_date", "pc_prices")
    merged = merge_latest(histories, read_price_updates(spark, tables_dir)).where("__known")
    later = merged.select(*CARD_KEY, parse_history(F.col("pc_prices"))["entries"].alias("later"))
    forecasts = outlook(reduced_cards(spark, tables_dir, ["pc_prices"]), days)
    price = F.get("later", F.col("length") + F.col("days_ahead") - 1)["price"]
    columns = ["days_ahead", "last_price", "forecast", "low", "high"]
    return forecasts.join(later, CARD_KEY, "left").select(*CARD_KEY, *columns, F.when(price > 0, price).alias("actual"))


def cross_dataset_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each dataset's saved tree model forecasts the training rows of every other dataset.

    Categories are matched by their text; ``unknown_rows`` counts rows with one that the model's dataset never had.
    """
    run = ModelRun(spark, tables_dir)
    run.ensure_trees()
    codes = checkpointed(codes_for_others(run.codes))
    # All prices of a card share its features, so each card is forecast once and its labels are unpacked afterwards.
    labels = F.filter(F.transform("kept", lambda e: e[LABEL]), lambda c: c.isNotNull())
    texts = {c: F.col(f"{c}_text") for c in CATEGORY_COLUMNS}
    numbers = [c for c in MODEL_FEATURES if c not in CATEGORY_COLUMNS]
    cards = run.card_rows.select("dataset", *numbers, *[t.alias(c) for c, t in texts.items()], labels.alias("labels"))
    cards = checkpointed(cards.where(F.size("labels") > 0))

    def forecasts(model: str) -> DataFrame:
        rows = cards.where(F.col("dataset") != model).withColumn("unknown", F.lit(False))
        for c in CATEGORY_COLUMNS:
            own = codes.where((F.col("model_dataset") == model) & (F.col("column_name") == c))
            own = own.select(F.col("category").alias(c), F.col("code").alias("__code"), "known")
            rows = rows.join(broadcast_if_small(own), c).withColumn("unknown", F.col("unknown") | ~F.col("known"))
            rows = rows.drop(c, "known").withColumnRenamed("__code", c)
        scored = trees.predict(trees.load_model(run.tree_path(model)), rows)
        return scored.select(
            F.lit(model).alias("model_dataset"), F.col("dataset").alias("test_dataset"), "unknown", "prediction",
            F.explode("labels").alias(LABEL),
        )

    schema = f"model_dataset string, test_dataset string, unknown boolean, prediction double, {LABEL} double"
    scored = reduce(DataFrame.unionByName, _each_dataset(run.datasets, forecasts), spark.createDataFrame([], schema))
    metrics = regression_metrics(
        scored, ["model_dataset", "test_dataset"], "prediction", LABEL, F.count_if("unknown").alias("unknown_rows")
    )
    return metrics.select("model_dataset", "test_dataset", "rows", "unknown_rows", "rmse", "mse", "mae", "mape", "mape_actual")


def fair_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each card should cost by its attributes, and how far its current price lies above that.

    Each card is estimated by a model that was fitted on other cards of its dataset only.
    """
    rows = feature_card_rows(reduced_cards(spark, tables_dir))
    return estimate_fair_prices(checkpointed(with_current_price(rows)))


def price_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which attributes the fair price of a dataset's cards depends on most."""
    rows = feature_card_rows(reduced_cards(spark, tables_dir))
    return rank_price_drivers(checkpointed(with_current_price(rows)))


def backtest_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What following the baseline trade report day by day would have earned after tax.

    One row per purchase. Purchases, sales and total profit of each dataset are written beside them.
    """
    points = price_points(reduced_cards(spark, tables_dir, ["pc_prices"]), ["pc"]).where(F.col("price") > 0)
    out = f"{work_root(spark, tables_dir)}/reports"
    made = rewrite_table(trades(daily_actions(points.select(*CARD_KEY, "pos", "price"))), f"{out}/backtest_trades")
    made.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("purchases"), F.count_if("sold").alias("sales"), F.sum("profit").alias("profit")
    ).coalesce(1).write.mode("overwrite").parquet(f"{out}/backtest_totals")
    return made
