"""What became of a card's price after a forecast was made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.history import is_well_formed, with_history
from pricetide.operators.features import labelled_points
from pricetide.schemas import CARD_KEY


def next_new_prices(starts: DataFrame, cards: DataFrame) -> DataFrame:
    """``starts`` with ``next_price``, the price that followed each start in the card's later history.

    ``starts`` has dataset, player_id and price; ``cards`` has the card's PC history as it is now, one row per
    card. The match is by price, not by day: a feature table keeps each price of a card once, where it
    first appears, and so does the later history. The next price is then the next one that was new to the card. It is null
    where the history has no such start (it was rewritten), nothing new has come yet, or the cell is malformed.
    """
    later = with_history(cards.select(*CARD_KEY, "pc_prices"), "pc_prices", "h").where(is_well_formed("h"))
    later = later.select(*CARD_KEY, labelled_points(F.col("h.entries")).alias("__kept"))
    start = F.get(F.filter("__kept", lambda e: e["price"] == F.col("price")), F.lit(0))
    return starts.join(later, CARD_KEY, "left").withColumn("next_price", start["future_price"]).drop("__kept")
