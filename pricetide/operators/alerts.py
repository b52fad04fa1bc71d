"""Price moves that are big enough to trade on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.decisions import TAX_RATE, min_change
from pricetide.functions.exprs import let, shifted_pairs
from pricetide.functions.history import with_history
from pricetide.schemas import CARD_KEY

ALERT_COLUMNS = [*CARD_KEY, "date", "price_before", "price_after"]


def worth_trading(before: Column, after: Column) -> Column:
    """Whether a move exceeds the sale tax and reaches the minimum of its price band; false outside all bands."""
    size = F.abs(after - before)
    # Multiplied rather than divided, so that a move of exactly the tax on a whole price stays out.
    return F.coalesce((size * F.lit(round(1 / TAX_RATE)) > before) & (size >= min_change(before)), F.lit(False))


def price_alerts(histories: DataFrame, cell: str) -> DataFrame:
    """The distinct moves worth trading between successive prices above zero in the packed column ``cell``.

    A move has the date of its later price. Rows without a player_id and malformed histories have none.
    """
    parsed = with_history(histories.where(F.col("player_id").isNotNull()).select(*CARD_KEY, cell), cell, "h")
    moves = let(
        F.filter("h.entries", lambda e: e["price"] > 0),
        lambda priced: shifted_pairs(
            priced,
            lambda now, later: F.struct(
                later["date"].alias("date"), now["price"].alias("price_before"), later["price"].alias("price_after")
            ),
        ),
    )
    big = F.filter(moves, lambda m: worth_trading(m["price_before"], m["price_after"]))
    return parsed.select(*CARD_KEY, F.inline(big)).select(*ALERT_COLUMNS).distinct()
