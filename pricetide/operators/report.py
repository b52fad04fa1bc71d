"""The ranked trade report.

Per card: the current price (mean of its kept prices), the mean price change,
a forecast of the next move, the sale tax, the minimum worthwhile move and the
resulting action. Rows are ranked within each dataset by mean change, then
forecast, then current price (each descending, nulls last), then player_id.

Note the sign convention inherited from the labels: ``price_change`` is the
current minus the next price, so a positive forecast means a falling price,
and by default it triggers Buy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.decisions import min_change, sale_tax, trade_action
from pricetide.operators.ranking import row_number_within
from pricetide.session import checkpointed

REPORT_COLUMNS = [
    "dataset", "player_id", "name", "data_version", "rating", "position", "current_price",
    "avg_price_change", "prediction", "tax", "min_change", "action", "rank",
]


def with_current_price(card_rows: DataFrame) -> DataFrame:
    """Cards with kept points and ``current_price``, the mean of their prices."""
    total = F.aggregate("kept", F.lit(0.0), lambda acc, e: acc + e["price"])
    return card_rows.where(F.size("kept") > 0).withColumn("current_price", total / F.size("kept"))


def card_summaries(card_rows: DataFrame, extra=()) -> DataFrame:
    """Per card with kept points: mean price, mean non-null change and the
    scoring row (the last kept point, which has no label)."""
    changes = F.filter("kept", lambda e: e["price_change"].isNotNull())
    change_sum = F.aggregate(changes, F.lit(0.0), lambda acc, e: acc + e["price_change"])
    return with_current_price(card_rows).select(
        *extra,
        "dataset",
        "player_id",
        "name",
        F.col("data_version_text").alias("data_version"),
        F.col("rating").alias("rating"),
        F.col("position_text").alias("position"),
        "current_price",
        F.when(F.size(changes) > 0, change_sum / F.size(changes)).alias("avg_price_change"),
    )


def decide(summary: DataFrame, prediction: str, buy_on: str = "fall") -> DataFrame:
    """Add tax, min_change and action from the forecast column ``prediction``."""
    return (
        summary.withColumn("tax", sale_tax(F.col("current_price")))
        .withColumn("min_change", min_change(F.col("current_price")))
        .withColumn("action", trade_action(F.col(prediction), F.col("tax"), F.col("min_change"), buy_on))
    )


def rank_report(report: DataFrame, prediction: str, group_cols=("dataset",)) -> DataFrame:
    order = [
        F.col("avg_price_change").desc_nulls_last(),
        F.col(prediction).desc_nulls_last(),
        F.col("current_price").desc_nulls_last(),
        F.col("player_id").asc(),
    ]
    return row_number_within(report, list(group_cols), order, "rank")


def baseline_report(card_rows: DataFrame, group_cols=("dataset",), buy_on: str = "fall") -> DataFrame:
    """Report with each card's mean price change standing in for a forecast."""
    extra = [c for c in group_cols if c != "dataset"]
    # Ranking reads its input several times, so the histories are summed up before it, once.
    summary = checkpointed(card_summaries(card_rows, extra)).withColumn("prediction", F.col("avg_price_change"))
    report = rank_report(decide(summary, "prediction", buy_on), "prediction", group_cols)
    return report.select(*extra, *REPORT_COLUMNS)


def first_per_action(report: DataFrame, k: int = 2, group_cols=("dataset",)) -> DataFrame:
    """The ``k`` best-ranked rows of each action in each group.

    ``row_number() <= k`` lets Spark keep only k rows per group and partition
    before the shuffle, so a large action costs k rows per task.
    """
    w = Window.partitionBy(*group_cols, "action").orderBy("rank")
    return report.withColumn("__n", F.row_number().over(w)).where(F.col("__n") <= k).drop("__n")


def action_summary(report: DataFrame, prediction: str = "prediction") -> DataFrame:
    return report.groupBy("dataset", "action").agg(
        F.count(F.lit(1)).alias("cards"),
        F.avg("current_price").alias("mean_current_price"),
        F.avg(prediction).alias("mean_prediction"),
    )
