"""Parsing of packed per-platform statistics.

A triple cell such as ``['1,234', '567', '89']`` holds the PS, Xbox and PC
values of one statistic. Formats seen in scrapes include no spaces after the
separating commas, an unquoted last value and dashes for unknown values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetide.functions.exprs import stripped
from pricetide.functions.history import is_finite_decimal

# Splits at commas that are followed by an even number of single quotes, that
# is, commas outside quoted elements.
_OUTSIDE_QUOTES = r",(?=(?:[^']*'[^']*')*[^']*$)"


def triple_elements(cell: Column) -> Column:
    """The elements of a triple cell as an array of strings, null when unbracketed."""
    t = stripped(cell)
    inner = t.substr(F.lit(2), F.length(t) - 2)
    return F.when(
        t.startswith("[") & t.endswith("]") & (F.length(t) >= 2),
        F.split(inner, _OUTSIDE_QUOTES, -1),
    )


def triple_value(elements: Column, place: int) -> Column:
    """The number at ``place`` (0 PS, 1 Xbox, 2 PC); 0.0 when absent or not a number.

    Quotes and thousands separators are removed before reading the number. A
    cell that does not hold exactly three elements gives 0.0 everywhere.
    """
    text = stripped(F.regexp_replace(F.get(elements, place), "[',]", ""))
    return F.when(
        (F.size(elements) == 3) & is_finite_decimal(text), text.try_cast("double")
    ).otherwise(F.lit(0.0))
