"""Price forecasts for the coming days, with the range that nine prices in ten should fall in.

Past prices show how far a price moves within one to ``days`` days. Each history is cut into windows of
``days`` days, counted back from its last price, and every price is compared with the one its window starts
from. Moves are measured in units of the card's own usual daily move, so quiet and lively cards can be
learned from together, and apart for starts above, near and below the card's recent level, as
peaks and dips tend to pass. The quantiles of these moves, scaled back, give forecast and range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.exprs import let, shifted_pairs
from pricetide.functions.history import with_history
from pricetide.schemas import CARD_KEY

QUANTILES = (0.05, 0.5, 0.95)
NORMAL_REACH = 1.645  # standard deviations on either side that hold 90 % of a normal distribution
LEVEL_EDGES = (-2.0, -0.5, 0.5, 2.0)  # of a start's distance from the recent level, in usual daily moves
USUAL_MOVE = 0.05  # where no card has ever moved
TRUSTED_MOVES = 5  # a card's own usual move counts as much as everyone's once it has moved so often


def _level(prices: Column, at: Column, days: int) -> Column:
    """Mean of the prices above zero in the ``days`` days before place ``at``; null without any."""
    before = F.slice(prices, F.greatest(at - days, F.lit(0)) + 1, F.least(at, F.lit(days)))
    return let(
        F.filter(before, lambda x: x > 0),
        lambda found: F.when(F.size(found) > 0, F.aggregate(found, F.lit(0.0), lambda total, x: total + x) / F.size(found)),
    )


def _start(prices: Column, at: Column, days: int) -> Column:
    """What is known at place ``at``, and the ``days`` prices after it."""
    return F.struct(
        F.get(prices, at).alias("start"), _level(prices, at, days).alias("level"), F.slice(prices, at + 2, days).alias("later")
    )


def _card_facts(entries: Column, days: int) -> Column:
    """Length of a history, its last price, all window starts before it and the sum and number of its moves."""

    def of_prices(prices: Column) -> Column:
        priced = F.filter(F.transform(prices, lambda x, i: F.struct(i.alias("pos"), x.alias("price"))), lambda e: e["price"] > 0)
        return let(priced, lambda found: of_priced(prices, found))

    def of_priced(prices: Column, priced: Column) -> Column:
        last = F.get(priced, F.size(priced) - 1)["pos"]
        steps = F.filter(shifted_pairs(priced, lambda a, b: F.abs(F.ln(b["price"] / a["price"]))), lambda x: x.isNotNull())
        starts = F.when(last >= days, F.sequence(last - days, F.lit(0), F.lit(-days)))
        return F.struct(
            F.size(prices).alias("length"),
            F.when(last.isNotNull(), _start(prices, last, days)).alias("last"),
            F.filter(F.transform(starts, lambda at: _start(prices, at, days)), lambda w: w["start"] > 0).alias("windows"),
            F.aggregate(steps, F.lit(0.0), lambda total, x: total + x).alias("moved"),
            F.size(steps).alias("moves"),
        )

    return let(F.transform(entries, lambda e: e["price"]), of_prices)


def _facts(histories: DataFrame, days: int) -> DataFrame:
    """Facts of every card with a price: the columns of ``histories`` and a struct ``card``."""
    parsed = with_history(histories, "pc_prices", "h")
    return parsed.withColumn("card", _card_facts(F.col("h.entries"), days)).drop("h").where("card.last is not null")


def _scale(usual: float) -> Column:
    """A card's usual daily move, drawn towards everyone's while it has moved little."""
    return (F.col("card.moved") + usual * TRUSTED_MOVES) / (F.col("card.moves") + TRUSTED_MOVES)


def _standing(start: Column, level: Column) -> Column:
    """Number of the band that a start's distance from the recent level lies in; the middle one without a level."""
    distance = F.coalesce(F.ln(start / level) / F.col("scale"), F.lit(0.0))
    return sum((distance > edge).cast("int") for edge in LEVEL_EDGES)


def usual_moves(histories: DataFrame, days: int, usual: float) -> DataFrame:
    """Quantiles of past moves: standing, days_ahead, reach (an array), at most five rows a day."""
    windows = _facts(histories, days).select(_scale(usual).alias("scale"), F.inline("card.windows"))
    moves = windows.select("start", "scale", _standing(F.col("start"), F.col("level")).alias("standing"), F.posexplode("later").alias("day", "price"))
    moves = moves.where("price > 0").withColumn("move", F.ln(F.col("price") / F.col("start")) / F.col("scale"))
    reach = F.percentile_approx("move", list(QUANTILES), 10_000).alias("reach")
    return moves.groupBy("standing", (F.col("day") + 1).alias("days_ahead")).agg(reach)


def outlook(histories: DataFrame, days: int = 7) -> DataFrame:
    """Forecasts for the ``days`` days after each card's history, one row per card and day.

    ``histories`` has dataset, player_id and pc_prices, one row per card; further columns stay. Adds length (entries of
    the history), days_ahead, last_price, forecast, low and high. Cards that never had a price have no
    rows. Where the histories are too short to learn from, prices are taken to wander evenly up and down.
    """
    totals = _facts(histories, days).agg(F.sum("card.moved"), F.sum("card.moves")).first()
    usual = totals[0] / totals[1] if totals[0] else USUAL_MOVE
    others = [c for c in histories.columns if c != "pc_prices"]
    cards = _facts(histories, days).select(*others, "card.length", F.col("card.last.start").alias("last_price"), "card.last.level", _scale(usual).alias("scale"))
    ahead = cards.withColumn("standing", _standing(F.col("last_price"), F.col("level"))).withColumn(
        "days_ahead", F.explode(F.sequence(F.lit(1), F.lit(days)))
    )
    # At most days x (edges + 1) rows, whatever the input.
    known = ahead.join(F.broadcast(usual_moves(histories, days, usual)), ["standing", "days_ahead"], "left")
    spread = F.sqrt("days_ahead") * NORMAL_REACH
    reach = F.coalesce("reach", F.array(-spread, F.lit(0.0), spread))
    ends = [(F.col("last_price") * F.exp(F.get(reach, k) * F.col("scale"))).alias(n) for k, n in enumerate(("low", "forecast", "high"))]
    return known.select(*others, "length", "days_ahead", "last_price", *ends)
