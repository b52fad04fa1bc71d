"""Card-level operators: reduction to one row per card, history unpacking,
statistics parsing and quarantine of unparsable cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.exprs import shifted_pairs
from pricetide.functions.history import parse_history, with_history
from pricetide.functions.triples import triple_elements, triple_value
from pricetide.schemas import CARD_KEY, HISTORY_COLUMN, PLATFORMS, TRIPLE_PLACE


def reduce_cards(cards: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (dataset, player_id).

    Exact repeats count once. Where a card still has several rows, the row
    with the greatest scrape_date wins, then the greatest pc_prices text by
    code point (null lowest); the remaining columns, in table order, break any
    further tie, so every job keeps the same row whatever the row order.

    ``columns`` names the columns returned (all by default). The whole row
    takes part in the choice, so the scan reads every column.

    This is one aggregation shuffled on the card key; the maximum is computed
    partially on the map side, so a card repeated many times costs one row per
    map task in the shuffle.
    """
    rest = [c for c in cards.columns if c not in CARD_KEY + ["scrape_date", "pc_prices"]]
    ordered = ["scrape_date", "pc_prices"] + rest
    kept = cards.groupBy(*CARD_KEY).agg(F.max(F.struct(*ordered)).alias("__row"))
    wanted = set(columns or cards.columns)
    out = [c for c in cards.columns if c in CARD_KEY or c in wanted]
    return kept.select(*[F.col(c) if c in CARD_KEY else F.col(f"__row.{c}").alias(c) for c in out])


def with_histories(cards: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """Add parsed history columns ``h_<platform>`` (see ``functions.history``)."""
    for p in platforms:
        cards = with_history(cards, HISTORY_COLUMN[p], f"h_{p}")
    return cards


def price_points(reduced: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """One row per entry of every well-formed history of the reduced cards."""
    parsed = with_histories(reduced.select(*CARD_KEY, *[HISTORY_COLUMN[p] for p in platforms]), platforms)
    per_platform = F.array(
        *[F.struct(F.lit(p).alias("platform"), F.col(f"h_{p}.entries").alias("entries")) for p in platforms]
    )
    return (
        parsed.select(*CARD_KEY, F.explode(per_platform).alias("h"))
        .select(*CARD_KEY, "h.platform", F.explode("h.entries").alias("e"))
        .select(*CARD_KEY, "platform", "e.pos", "e.date", "e.price")
    )


def price_moves(reduced: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """Differences between successive positive prices of each card, per platform.

    Every card and platform ends with one null ``move``, so those without moves stay.
    """
    parsed = with_histories(reduced.select(*CARD_KEY, *[HISTORY_COLUMN[p] for p in platforms]), platforms)

    def moves(p: str):
        priced = F.filter(F.col(f"h_{p}.entries"), lambda e: e["price"] > 0)
        return shifted_pairs(priced, lambda now, later: later["price"] - now["price"])

    per_platform = F.array(*[F.struct(F.lit(p).alias("platform"), moves(p).alias("moves")) for p in platforms])
    return parsed.select(*CARD_KEY, F.inline(per_platform)).select(*CARD_KEY, "platform", F.explode_outer("moves").alias("move"))


def history_lengths(reduced: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """Entries per card and platform: 0 when empty, null when malformed."""
    parsed = with_histories(reduced.select(*CARD_KEY, *[HISTORY_COLUMN[p] for p in platforms]), platforms)
    per_platform = F.array(
        *[F.struct(F.lit(p).alias("platform"), F.size(f"h_{p}.entries").alias("n"),
                   F.col(f"h_{p}.entries").isNull().alias("bad")) for p in platforms]
    )
    return parsed.select(*CARD_KEY, F.inline(per_platform)).select(
        *CARD_KEY, "platform", F.when(~F.col("bad"), F.col("n")).cast("int").alias("entries")
    )


def platform_stats(reduced: DataFrame) -> DataFrame:
    """Games, goals and assists of each card as numbers for all three platforms."""
    cols = []
    for stat in ["games", "goals", "assists"]:
        elements = triple_elements(F.col(stat))
        for p in ["ps", "xbox", "pc"]:
            cols.append(triple_value(elements, TRIPLE_PLACE[p]).alias(f"{stat}_{p}"))
    return reduced.select(*CARD_KEY, *cols)


def quarantine_cells(cards: DataFrame, platforms=PLATFORMS) -> DataFrame:
    """Every raw card row and platform whose history cell is malformed, with the reason.

    Repeated rows are kept, so the count of quarantined cells matches the rows
    a loader would have rejected.
    """
    parsed = with_histories(cards.select(*CARD_KEY, *[HISTORY_COLUMN[p] for p in platforms]), platforms)
    per_platform = F.array(
        *[F.struct(F.lit(p).alias("platform"), F.col(f"h_{p}.status").alias("reason"),
                   F.col(HISTORY_COLUMN[p]).alias("cell")) for p in platforms]
    )
    return (
        parsed.select(*CARD_KEY, F.inline(per_platform))
        .where(~F.col("reason").isin("ok", "empty"))
        .select("dataset", "player_id", "platform", "reason", "cell")
    )
