"""Trading rules of the report: sale tax, minimum worthwhile move and action.

The market takes a 5% tax on every sale, and a move is only worth trading when
it clears both the tax and a minimum that depends on the price band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sale tax as a fraction of the current price.
TAX_RATE = 0.05

# Minimum price move per band of current price: (lower bound inclusive,
# upper bound exclusive, minimum move). Outside these bands no move is enough.
MIN_CHANGE_BANDS = [(150, 1000, 50), (1000, 10000, 100), (10000, 50000, 250)]


def sale_tax(current_price: Column, rate: float = TAX_RATE) -> Column:
    return current_price * F.lit(rate)


def min_change(current_price: Column, bands=MIN_CHANGE_BANDS) -> Column:
    """Minimum move for the band of ``current_price``; null outside every band."""
    expr = None
    for low, high, value in bands:
        cond = (current_price >= low) & (current_price < high)
        expr = F.when(cond, F.lit(float(value))) if expr is None else expr.when(cond, F.lit(float(value)))
    return expr


def trade_action(prediction: Column, tax: Column, minimum: Column, buy_on: str = "fall") -> Column:
    """``Buy``, ``Sell`` or ``Nothing`` for a forecast ``price - next price``.

    A forecast clears the bar when its size exceeds the tax and reaches the
    minimum move. The label is the current minus the next price, so a positive
    forecast means a falling price; with ``buy_on='fall'`` a positive forecast
    gives Buy, the established trading rule. ``buy_on='rise'`` swaps the two.
    """
    clears = (F.abs(prediction) > tax) & (F.abs(prediction) >= minimum)
    up, down = ("Buy", "Sell") if buy_on == "fall" else ("Sell", "Buy")
    return (
        F.when(clears & (prediction > 0), up)
        .when(clears & (prediction < 0), down)
        .otherwise("Nothing")
    )
