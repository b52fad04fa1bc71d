"""Jobs that merge later price scrapes into the card table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.history import parse_history
from pricetide.operators.cards import price_points
from pricetide.operators.features import card_feature_rows
from pricetide.operators.report import baseline_report
from pricetide.operators import updates as ops
from pricetide.plans.card_jobs import reduced_cards
from pricetide.schemas import CARD_KEY
from pricetide.session import rewrite_table, work_root
from pricetide.sources.tables import read_cards, read_price_updates


def refresh_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards joined with every matching update row, histories overwritten.

    The refreshed table is written, and row counts before and after the join
    are written beside it.
    """
    cards = read_cards(spark, tables_dir)
    updates = read_price_updates(spark, tables_dir)
    out = work_root(spark, tables_dir)
    refreshed = ops.refresh_prices(cards, updates)
    written = rewrite_table(refreshed, f"{out}/refreshed/cards").select(*cards.columns)
    refresh_shape_of(cards, updates).coalesce(1).write.mode("overwrite").parquet(f"{out}/refreshed/shape")
    return written


def refresh_shape_of(cards: DataFrame, updates: DataFrame) -> DataFrame:
    """Row and column counts around the refresh.

    Each card key gives as many refreshed rows as it has cards times updates, so the
    joined rows are counted without being made.
    """
    def per_key(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*CARD_KEY).agg(F.count(F.lit(1)).alias(name))

    def shape(name: str, rows: DataFrame, columns: int) -> DataFrame:
        return rows.select(F.lit(name).alias("table_name"), F.col("rows").cast("bigint"), F.lit(columns).cast("int").alias("columns"))

    matched = per_key(cards, "c").join(per_key(updates, "u"), CARD_KEY)
    refreshed = matched.agg(F.coalesce(F.sum(F.col("c") * F.col("u")), F.lit(0)).alias("rows"))
    count = F.count(F.lit(1)).alias("rows")
    return (
        shape("cards", cards.agg(count), len(cards.columns))
        .unionByName(shape("price_updates", updates.agg(count), len(updates.columns)))
        .unionByName(shape("refreshed", refreshed, len(cards.columns)))
    )


def refresh_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of cards, updates and the refreshed table."""
    return refresh_shape_of(read_cards(spark, tables_dir), read_price_updates(spark, tables_dir))


def merged_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All update batches merged into the reduced card table (not written)."""
    cards = read_cards(spark, tables_dir)
    return ops.merge_latest(cards, read_price_updates(spark, tables_dir))


def upsert_latest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every update batch into the card table, newest scrape winning per
    card and platform, and write the merged table with the applied batch files.

    The merge is idempotent, so rerunning after a stop, or with a file
    delivered twice, writes the same table.
    """
    cards = read_cards(spark, tables_dir)
    updates = read_price_updates(spark, tables_dir)
    out = work_root(spark, tables_dir)
    merged = ops.merge_latest(cards, updates).drop("__old_pc", "__known")
    written = rewrite_table(merged, f"{out}/merged/cards")
    updates.groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("player_id").isNull()).alias("null_id_rows"),
        F.min("loaded_at").alias("loaded_at"),
    ).coalesce(1).write.mode("overwrite").parquet(f"{out}/merged/applied_batches")
    return written.select(*cards.columns, "last_scraped_at")


def report_after(cards: DataFrame, updates: DataFrame) -> DataFrame:
    """Baseline trade report on the cards after merging ``updates``."""
    merged = ops.merge_latest(cards, updates).drop("last_scraped_at", "__old_pc", "__known")
    return baseline_report(card_feature_rows(merged, None, "pc"))


def refreshed_trade_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline trade report on the card table after merging all updates."""
    return report_after(read_cards(spark, tables_dir), read_price_updates(spark, tables_dir))


def report_drift(
    spark: SparkSession, tables_dir: str, before: datetime | None = None, after: datetime | None = None
) -> DataFrame:
    """Per dataset, how many cards change their action between two runs of the trade report.

    A run uses the updates loaded at or before its time. By default the first run uses
    none and the second all. A card in only one report does not count as changed.
    """
    cards, updates = read_cards(spark, tables_dir), read_price_updates(spark, tables_dir)
    first = updates.where(F.lit(False) if before is None else F.col("loaded_at") <= F.lit(before))
    second = updates if after is None else updates.where(F.col("loaded_at") <= F.lit(after))
    old = report_after(cards, first).select(*CARD_KEY, F.col("action").alias("old"))
    new = report_after(cards, second).select(*CARD_KEY, F.col("action").alias("new"))
    return old.join(new, CARD_KEY, "full").groupBy("dataset").agg(
        F.count("old").alias("cards_before"),
        F.count("new").alias("cards_after"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull()).alias("cards_both"),
        F.count_if(F.col("old") != F.col("new")).alias("changed"),
    )


def late_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update rows that arrived after a newer scrape of the same card."""
    return ops.late_rows(read_price_updates(spark, tables_dir))


def update_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well updates cover each dataset's cards and how many rows are unmatched."""
    return ops.coverage(reduced_cards(spark, tables_dir, None), read_price_updates(spark, tables_dir))


def update_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each card's merged PC history extends its old one or rewrites past days."""
    merged = merged_cards(spark, tables_dir).where(F.col("__known"))
    old = parse_history(F.col("__old_pc"))
    new = parse_history(F.col("pc_prices"))
    both = merged.select(*CARD_KEY, old.alias("o"), new.alias("n")).where(
        F.col("o.status").isin("ok", "empty") & F.col("n.status").isin("ok", "empty")
    )
    diff = F.zip_with(
        "o.entries", "n.entries",
        lambda a, b: a.isNotNull() & b.isNotNull() & ((a["date"] != b["date"]) | (a["price"] != b["price"])),
    )
    out = both.select(
        *CARD_KEY,
        F.size("o.entries").alias("old_entries"),
        F.size("n.entries").alias("new_entries"),
        F.size(F.filter(diff, lambda x: x)).alias("changed"),
    )
    return out.select(
        *CARD_KEY, "old_entries", "new_entries",
        F.greatest(F.col("new_entries") - F.col("old_entries"), F.lit(0)).alias("appended"),
        "changed",
        ((F.col("changed") == 0) & (F.col("new_entries") >= F.col("old_entries"))).alias("extends"),
    )


def approx_distinct_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and approximate distinct cards (HyperLogLog, 1% deviation) per update file."""
    updates = read_price_updates(spark, tables_dir)
    key = F.when(F.col("player_id").isNotNull(), F.concat_ws("|", "dataset", F.col("player_id").cast("string")))
    return updates.groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(key, 0.01).cast("bigint").alias("approx_cards"),
    )


def merged_price_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price points of the merged card table."""
    merged = merged_cards(spark, tables_dir).drop("last_scraped_at", "__old_pc", "__known")
    return price_points(merged)
