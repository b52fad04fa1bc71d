"""Merging later price scrapes into the card table.

Two merges are offered:

* ``refresh_prices`` is the plain inner join of cards and update rows on the
  card key: every matching pair gives a row whose three histories are the
  update's (a missing replacement overwrites too).
* ``merge_latest`` keeps, per card and platform, the replacement history of the
  newest scrape: latest by scraped_at, then loaded_at, then batch_file, then
  the cell text. The merge is a maximum per card, so it is commutative,
  associative and idempotent: the order in which rows or files arrive, late
  rows and files delivered twice do not change the result.

``merge_latest`` runs as a single aggregation over the union of cards and
updates, shuffled once on the card key; maxima are combined on the map side,
so a card scraped thousands of times costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.operators.joins import split_join
from pricetide.schemas import CARD_KEY, HISTORY_COLUMN, PLATFORMS, UPDATE_COLUMN

ORDER_FIELDS = ["scraped_at", "loaded_at", "batch_file"]


def refresh_prices(cards: DataFrame, updates: DataFrame) -> DataFrame:
    """Card rows joined with every matching update row, histories replaced."""
    upd = updates.select(
        *CARD_KEY, *[F.col(UPDATE_COLUMN[p]).alias(f"__new_{p}") for p in PLATFORMS]
    )
    joined = split_join(cards, upd, CARD_KEY)
    return joined.select(
        *[F.col(f"__new_{p}").alias(c) if (p := _platform_of(c)) else F.col(c) for c in cards.columns]
    )


def _platform_of(column: str):
    for p, c in HISTORY_COLUMN.items():
        if c == column:
            return p
    return None


def latest_update_parts(updates: DataFrame) -> DataFrame:
    """Per update row with a card id: the candidate winners it offers per platform."""
    cands = {
        p: F.when(
            F.col(UPDATE_COLUMN[p]).isNotNull(),
            F.struct(*[F.col(c) for c in ORDER_FIELDS], F.col(UPDATE_COLUMN[p]).alias("cell")),
        )
        for p in PLATFORMS
    }
    return updates.where(F.col("player_id").isNotNull()).select(
        *CARD_KEY,
        *[cands[p].alias(f"__u_{p}") for p in PLATFORMS],
        F.struct(*[F.col(c) for c in ORDER_FIELDS], F.col("name").alias("cell")).alias("__u_name"),
        F.col("scraped_at").alias("__last"),
    )


def update_part_types(updates: DataFrame) -> dict:
    parts = latest_update_parts(updates)
    return {f.name: f.dataType for f in parts.schema.fields}


def card_maxima(parts: DataFrame) -> DataFrame:
    """Per card, the maximum of each candidate column of ``latest_update_parts``.

    Maxima of maxima are maxima, so this also compacts a log of earlier
    per-batch results.
    """
    return parts.groupBy(*CARD_KEY).agg(
        *[F.max(f"__u_{p}").alias(f"__u_{p}") for p in PLATFORMS],
        F.max("__u_name").alias("__u_name"),
        F.max("__last").alias("__last"),
    )


def merge_parts(cards: DataFrame, parts: DataFrame) -> DataFrame:
    """Merge update candidates (raw, per batch or compacted) into the card table."""
    types = {f.name: f.dataType for f in parts.schema.fields}
    rest = [c for c in cards.columns if c not in CARD_KEY + ["scrape_date", "pc_prices"]]
    card_struct = F.struct("scrape_date", "pc_prices", *rest)
    card_side = cards.select(
        *CARD_KEY,
        card_struct.alias("__card"),
        *[F.lit(None).cast(types[n]).alias(n) for n in types if n not in CARD_KEY],
    )
    card_type = card_side.schema["__card"].dataType
    upd_side = parts.select(*CARD_KEY, F.lit(None).cast(card_type).alias("__card"), *[n for n in types if n not in CARD_KEY])
    merged = card_side.unionByName(upd_side).groupBy(*CARD_KEY).agg(
        F.max("__card").alias("__card"),
        *[F.max(f"__u_{p}").alias(f"__u_{p}") for p in PLATFORMS],
        F.max("__u_name").alias("__u_name"),
        F.max("__last").alias("last_scraped_at"),
    )
    return finish_merge(merged, cards.columns)


def merge_latest(cards: DataFrame, updates: DataFrame) -> DataFrame:
    """The card table with each card's newest histories; cards first seen in
    updates are inserted. Adds ``last_scraped_at`` and keeps the old PC cell
    as ``__old_pc`` and whether the card existed as ``__known``."""
    return merge_parts(cards, latest_update_parts(updates))


def finish_merge(merged: DataFrame, card_columns: list[str]) -> DataFrame:
    """Turn per-card maxima (``__card``, ``__u_<platform>``, ``__u_name``,
    ``last_scraped_at``) into card-table rows."""
    known = F.col("__card").isNotNull()
    cols = []
    for c in card_columns:
        if c in CARD_KEY:
            cols.append(F.col(c))
        elif (p := _platform_of(c)) is not None:
            cols.append(F.coalesce(F.col(f"__u_{p}.cell"), F.col(f"__card.{c}")).alias(c))
        elif c == "name":
            cols.append(F.when(known, F.col("__card.name")).otherwise(F.col("__u_name.cell")).alias(c))
        else:
            cols.append(F.col(f"__card.{c}").alias(c))
    return merged.select(
        *cols, "last_scraped_at", F.col("__card.pc_prices").alias("__old_pc"), known.alias("__known")
    )


def late_rows(updates: DataFrame) -> DataFrame:
    """Update rows loaded after a newer scrape of the same card had been loaded.

    The newest scrape loaded before each load time is a running maximum over
    the card's distinct load times (a few per card, one per batch file), so
    even a card present in every file is handled by a small window.
    """
    rows = updates.where(F.col("player_id").isNotNull()).select("batch_file", *CARD_KEY, "scraped_at", "loaded_at").distinct()
    per_load = rows.groupBy(*CARD_KEY, "loaded_at").agg(F.max("scraped_at").alias("__max_scraped"))
    w = Window.partitionBy(*CARD_KEY).orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, -1)
    per_load = per_load.withColumn("newer_scraped_at", F.max("__max_scraped").over(w)).drop("__max_scraped")
    late = rows.join(per_load, CARD_KEY + ["loaded_at"]).where(F.col("newer_scraped_at") > F.col("scraped_at"))
    return late.select("batch_file", "dataset", "player_id", "scraped_at", "loaded_at", "newer_scraped_at")


def coverage(reduced: DataFrame, updates: DataFrame) -> DataFrame:
    """Per dataset: cards, cards with updates, update rows, unmatched and null-id rows."""
    card_keys = reduced.select(*CARD_KEY, F.lit(1).alias("__card"), F.lit(0).alias("__upd"))
    upd_keys = updates.select(*CARD_KEY, F.lit(0).alias("__card"), F.lit(1).alias("__upd"))
    per_key = card_keys.unionByName(upd_keys).groupBy(*CARD_KEY).agg(
        F.max("__card").alias("__card"), F.sum("__upd").alias("__upd")
    )
    out = per_key.groupBy("dataset").agg(
        F.sum("__card").alias("cards"),
        F.count_if((F.col("__card") == 1) & (F.col("__upd") > 0)).alias("updated_cards"),
        F.sum("__upd").alias("update_rows"),
        F.sum(F.when((F.col("__card") == 0) & F.col("player_id").isNotNull(), F.col("__upd")).otherwise(0)).alias("unknown_rows"),
        F.sum(F.when(F.col("player_id").isNull(), F.col("__upd")).otherwise(0)).alias("null_id_rows"),
    )
    return out.select("dataset", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in out.columns[1:]])
