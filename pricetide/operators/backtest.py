"""Replaying the trade report's rule on past prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.decisions import TAX_RATE
from pricetide.operators.report import decide
from pricetide.schemas import CARD_KEY


def daily_actions(days: DataFrame) -> DataFrame:
    """Each day's action, had the card's history ended on that day.

    ``days`` has the card key, pos and price above 0. As in the report, a price counts on the day it
    first appears: the current price is the mean of the prices seen so far, the forecast their mean change.
    Also adds ``last``, the card's last day.
    """
    card = Window.partitionBy(*CARD_KEY)
    so_far = card.orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = card.orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    # Rows dealt out by card serve all windows here, so this one comes first and is the only shuffle.
    days = days.withColumn("last", F.max(F.struct("pos", "price")).over(card))
    days = days.withColumn("__new", F.row_number().over(Window.partitionBy(*CARD_KEY, "price").orderBy("pos")) == 1)
    price = F.when(F.col("__new"), F.col("price"))
    days = days.withColumn("__price", price).withColumn(
        "__change", F.when(F.col("__new"), F.last("__price", ignorenulls=True).over(earlier) - F.col("price"))
    )
    known = days.withColumn("current_price", F.avg("__price").over(so_far)).withColumn(
        "prediction", F.avg("__change").over(so_far)
    )
    return decide(known, "prediction").select(*CARD_KEY, "pos", "price", "last", "action")


def trades(actions: DataFrame) -> DataFrame:
    """One row per purchase, with its sale or, for a card still held, its value on the last day.

    Only days that turn from selling to buying or back change what is held, so the sale of a
    purchase is simply the next such day.
    """
    order = Window.partitionBy(*CARD_KEY).orderBy("pos")
    signals = actions.where(F.col("action") != "Nothing").withColumn("__before", F.lag("action").over(order))
    turns = signals.where(~F.col("action").eqNullSafe(F.col("__before")))
    sale = F.lead(F.struct("pos", "price")).over(order)
    bought = turns.withColumn("sale", sale).where(F.col("action") == "Buy")
    end = F.coalesce("sale", "last")
    return bought.select(
        *CARD_KEY,
        F.col("pos").alias("buy_pos"),
        F.col("price").alias("buy_price"),
        end["pos"].alias("sell_pos"),
        end["price"].alias("sell_price"),
        F.col("sale").isNotNull().alias("sold"),
        (end["price"] * (1 - TAX_RATE) - F.col("price")).alias("profit"),
    )
