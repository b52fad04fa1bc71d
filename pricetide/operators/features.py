"""The labelled feature table.

One row per card and kept positive price, labelled with the move to the card's
next kept price (``price_change = price - future_price``, so a positive label
means the price fell). By default a price that repeats an earlier one of the
same card is dropped, so the label is the move to the next *unseen* price;
``dedup=False`` keeps every positive price and gives day-to-day labels.

Everything after the card reduction is computed per card row on the parsed
history array: filtering, de-duplication, ordering and the look-ahead to the
next price. The only shuffle is the reduction itself; the points are exploded
at the end and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.exprs import let, shifted_pairs, with_computed
from pricetide.functions.history import with_history
from pricetide.functions.triples import triple_elements, triple_value
from pricetide.operators.encoding import category_value, encode_categories
from pricetide.schemas import (
    ATTRIBUTE_COLUMNS,
    CARD_KEY,
    CATEGORY_COLUMNS,
    FEATURE_TABLE_COLUMNS,
    HISTORY_COLUMN,
    STAT_COLUMNS,
    TRIPLE_PLACE,
)

KEPT_TYPE = "array<struct<pos:int,price:double,future_price:double,price_change:double>>"


def labelled_points(entries: Column, dedup: bool = True) -> Column:
    """The kept positive prices of a parsed history, in history order, labelled.

    Each element is ``struct(pos, price, future_price, price_change)``; the
    last has null ``future_price`` and ``price_change``. With ``dedup`` a price
    equal to an earlier kept one is dropped: after sorting by (price, pos), the
    first of each run of equal prices is its earliest occurrence. Every step is
    linear in the history length apart from the sorts.
    """
    pts = F.filter(entries, lambda e: e["price"] > 0)
    if dedup:
        by_price = F.array_sort(F.transform(pts, lambda e: F.struct(e["price"].alias("price"), e["pos"].alias("pos"))))
        ordered = let(
            by_price,
            lambda s: F.array_sort(
                F.transform(
                    F.filter(
                        F.transform(s, lambda e, i: F.struct(
                            e["pos"].alias("pos"), e["price"].alias("price"),
                            ((i == 0) | (F.get(s, i - 1)["price"] != e["price"])).alias("first"),
                        )),
                        lambda e: e["first"],
                    ),
                    lambda e: F.struct(e["pos"].alias("pos"), e["price"].alias("price")),
                )
            ),
        )
    else:
        ordered = F.transform(pts, lambda e: F.struct(e["pos"].alias("pos"), e["price"].alias("price")))
    return let(
        ordered,
        lambda o: shifted_pairs(
            o,
            lambda e, nxt: F.struct(
                e["pos"].alias("pos"),
                e["price"].alias("price"),
                nxt["price"].alias("future_price"),
                (e["price"] - nxt["price"]).alias("price_change"),
            ),
        ),
    ).cast(KEPT_TYPE)


def card_feature_rows(reduced: DataFrame, codes: DataFrame | None, platform: str = "pc", dedup: bool = True) -> DataFrame:
    """One row per well-formed card of ``platform`` with its attributes and kept points.

    Columns: dataset, player_id, name, data_version, position (codes as double),
    the attribute and statistic columns as double, ``data_version_text`` and
    ``position_text`` (the category strings), and ``kept`` (see
    ``with_labelled_points``). Cards with a malformed history are left out;
    cards without a positive price keep an empty ``kept``. Jobs that need no codes
    pass None for ``codes``; the two code columns are then null.
    """
    cell = HISTORY_COLUMN[platform]
    place = TRIPLE_PLACE[platform]
    base = reduced.select(
        *CARD_KEY,
        F.coalesce(F.col("name"), F.lit("0")).alias("name"),
        *CATEGORY_COLUMNS,
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ATTRIBUTE_COLUMNS],
        *[triple_value(triple_elements(F.col(s)), place).alias(s) for s in STAT_COLUMNS],
        cell,
    )
    base = with_history(base, cell, "h").where(F.col("h.status").isin("ok", "empty"))
    base = with_computed(base, "kept", labelled_points(F.col("h.entries"), dedup)).drop("h", cell)
    if codes is None:
        texts = {f"{c}_text": category_value(c) for c in CATEGORY_COLUMNS}
        return base.withColumns(texts).withColumns({c: F.lit(None).cast("double") for c in CATEGORY_COLUMNS})
    return encode_categories(base, codes, keep_text=True)


def explode_features(card_rows: DataFrame, extra=()) -> DataFrame:
    """The feature table: one row per kept point of each card row."""
    cols = [c for c in FEATURE_TABLE_COLUMNS if c not in ("pos", "price", "future_price", "price_change")]
    exploded = card_rows.select(*extra, *cols, F.explode("kept").alias("k"))
    return exploded.select(
        *extra,
        "dataset",
        "player_id",
        F.col("k.pos").alias("pos"),
        *[c for c in cols if c not in CARD_KEY],
        F.col("k.price").alias("price"),
        F.col("k.future_price").alias("future_price"),
        F.col("k.price_change").alias("price_change"),
    )


def build_features(reduced: DataFrame, codes: DataFrame, platform: str = "pc", dedup: bool = True) -> DataFrame:
    return explode_features(card_feature_rows(reduced, codes, platform, dedup))
