"""Parsing of packed daily price histories.

A history cell looks like ``['Oct 1, 2021', 1000, 'Oct 2, 2021', 1100]``:
square brackets around a flat list of quoted date, price, quoted date, price.
Because each date holds one comma, the inner text splits into three pieces per
entry. Parsing is one built-in array expression per cell, evaluated in the JVM,
so no Python worker is involved and whole histories are processed.

``parse_history`` returns a struct with

* ``status``: ``ok``, ``empty`` or the first failing check of a malformed cell:
  ``null`` (no cell), ``brackets`` (no leading ``[`` or no trailing ``]`` after
  trimming), ``arity`` (two or more pieces, count not a multiple of three),
  ``date`` (a date part not wrapped in single quotes) or ``price`` (a price that
  is not a finite decimal number);
* ``entries``: ``array<struct<pos int, date string, price double>>`` in history
  order, empty for an empty history and null for a malformed one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.exprs import let, stripped, with_computed

# A plain or exponent-form decimal number; special values such as NaN,
# Infinity or hexadecimal floats are not accepted.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

ENTRY_TYPE = "array<struct<pos:int,date:string,price:double>>"
PARSED_TYPE = f"struct<status:string,entries:{ENTRY_TYPE}>"

MALFORMED = ["null", "brackets", "arity", "date", "price"]


def is_finite_decimal(text: Column) -> Column:
    """True when ``text`` is a decimal number whose value is finite."""
    value = text.try_cast("double")
    return text.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf")))


def _every_third(r: int):
    return lambda x, i: i % 3 == r


def _quoted(d: Column) -> Column:
    return d.startswith("'") & d.endswith("'") & (F.length(d) >= 2)


def _entries(pieces: Column) -> Column:
    """Group the pieces in threes: (date part 1, date part 2, price)."""
    return F.transform(
        F.arrays_zip(*[F.filter(pieces, _every_third(r)).alias(f"c{r}") for r in range(3)]),
        lambda e: F.struct(
            stripped(F.concat(e["c0"], F.lit(","), e["c1"])).alias("d"),
            stripped(e["c2"]).alias("p"),
        ),
    )


def parse_history(cell: Column) -> Column:
    """Parse one packed history cell (see the module notes)."""

    def with_pieces(t: Column) -> Column:
        pieces = F.when(
            t.startswith("[") & t.endswith("]") & (F.length(t) >= 2),
            F.split(t.substr(F.lit(2), F.length(t) - 2), ",", -1),
        )
        return let(pieces, with_raw)

    def with_raw(pieces: Column) -> Column:
        n = F.size(pieces)
        shape = (
            F.when(cell.isNull(), "null")
            .when(pieces.isNull(), "brackets")
            .when(n < 2, "empty")
            .when(n % 3 != 0, "arity")
        )
        raw = F.when(shape.isNull(), _entries(pieces))
        return let(F.struct(shape.alias("shape"), raw.alias("raw")), checked)

    def checked(s: Column) -> Column:
        raw = s["raw"]
        status = F.coalesce(
            s["shape"],
            F.when(F.exists(raw, lambda e: ~_quoted(e["d"])), "date")
            .when(F.exists(raw, lambda e: ~is_finite_decimal(e["p"])), "price")
            .otherwise("ok"),
        )
        entries = (
            F.when(
                status == "ok",
                F.transform(
                    raw,
                    lambda e, k: F.struct(
                        k.cast("int").alias("pos"),
                        e["d"].substr(F.lit(2), F.length(e["d"]) - 2).alias("date"),
                        e["p"].try_cast("double").alias("price"),
                    ),
                ),
            )
            .when(status == "empty", F.array().cast(ENTRY_TYPE))
            .cast(ENTRY_TYPE)
        )
        return F.struct(status.alias("status"), entries.alias("entries"))

    return let(stripped(cell), with_pieces).cast(PARSED_TYPE)


def with_history(df: DataFrame, cell: str, out: str) -> DataFrame:
    """Add the parsed history of column ``cell`` as struct column ``out``."""
    return with_computed(df, out, parse_history(F.col(cell)))


def is_well_formed(parsed: str) -> Column:
    return F.col(f"{parsed}.status").isin("ok", "empty")
