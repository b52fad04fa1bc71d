"""Streaming jobs: update files applied to the card table as they arrive.

Each job reads the update files of the input folder as a stream, processes
every file available, stops, and returns its table as it stands afterwards.
Run again when new files have landed, it continues from its checkpoint. What is
derived from the card table belongs to one version of it: a changed card table
starts anew and takes all update files again, so they must stay in the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators.alerts import ALERT_COLUMNS, price_alerts
from pricetide.operators.cards import price_points
from pricetide.operators.features import card_feature_rows
from pricetide.operators.report import REPORT_COLUMNS, baseline_report
from pricetide.operators.updates import merge_parts
from pricetide.plans.card_jobs import reduced_cards
from pricetide.schemas import CARD_KEY, HISTORY_COLUMN, PRICE_UPDATES_SCHEMA, UPDATE_COLUMN
from pricetide.session import rewrite_table, work_root, written_once
from pricetide.sources.tables import files_version, read_cards
from pricetide.streaming.updates import (
    UPDATE_FILE_PATTERN,
    BatchLog,
    CardLog,
    changed_keys,
    read_or_none,
    run_until_caught_up,
    update_source,
)


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return update_source(spark, f"{tables_dir.rstrip('/')}/{UPDATE_FILE_PATTERN}")


def _state_folder(spark: SparkSession, tables_dir: str, job: str, cards: DataFrame) -> str:
    return f"{work_root(spark, tables_dir)}/streams/{job}/{files_version(cards)}"


def _merged(cards: DataFrame, state: DataFrame) -> DataFrame:
    return merge_parts(cards, state)


def stream_upsert_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the card table current as update files stream in.

    After every micro-batch the current card table is rewritten, and the batch
    files it applied are recorded.
    """
    cards = read_cards(spark, tables_dir)
    root = _state_folder(spark, tables_dir, "upsert", cards)
    empty = spark.createDataFrame([], PRICE_UPDATES_SCHEMA)
    log = CardLog(spark, f"{root}/card_log")
    applied = BatchLog(spark, f"{root}/applied_files")

    def current() -> DataFrame:
        return _merged(cards, log.state(empty)).select(*cards.columns, "last_scraped_at")

    def publish() -> None:
        rewrite_table(current(), f"{root}/current")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        log.add(batch, batch_id)
        applied.write(
            batch.groupBy("batch_file").agg(
                F.count(F.lit(1)).alias("rows"), F.count_if(F.col("player_id").isNull()).alias("null_id_rows")
            ),
            batch_id,
        )
        publish()
        batch.unpersist()

    run_until_caught_up(_source(spark, tables_dir), f"{root}/checkpoint", on_batch)
    if read_or_none(spark, f"{root}/current") is None:
        publish()
    schema = current().schema
    return spark.read.schema(schema).parquet(f"{root}/current").select(*schema.names)


def stream_update_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per update file: rows, repeats, cards, missing values and late rows, counted
    as files stream in (a file delivered twice counts with all its rows)."""
    root = f"{work_root(spark, tables_dir)}/streams/update_batches"
    log = BatchLog(spark, f"{root}/row_counts")
    cols = [f.name for f in PRICE_UPDATES_SCHEMA.fields]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")), batch_id)

    run_until_caught_up(_source(spark, tables_dir), f"{root}/checkpoint", on_batch)
    counts = log.read()
    if counts is None:
        return spark.createDataFrame(
            [], "batch_file string, rows bigint, repeated_rows bigint, cards bigint, null_ids bigint, "
            "null_cells bigint, late_rows bigint, first_loaded_at timestamp"
        )
    rows = counts.groupBy(*cols).agg(F.sum("copies").alias("copies"))
    copies = F.col("copies")
    nulls = sum(F.col(UPDATE_COLUMN[p]).isNull().cast("long") for p in UPDATE_COLUMN)
    late = F.col("scraped_at") < F.col("loaded_at") - F.expr("INTERVAL 7 DAYS")
    card = F.when(F.col("player_id").isNotNull(), F.struct(*CARD_KEY))
    return rows.groupBy("batch_file").agg(
        F.sum(copies).cast("bigint").alias("rows"),
        (F.sum(copies) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.count_distinct(card).cast("bigint").alias("cards"),
        F.sum(F.when(F.col("player_id").isNull(), copies).otherwise(0)).cast("bigint").alias("null_ids"),
        F.sum(nulls * copies).cast("bigint").alias("null_cells"),
        F.sum(F.when(late, copies).otherwise(0)).cast("bigint").alias("late_rows"),
        F.min("loaded_at").alias("first_loaded_at"),
    )


def stream_price_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep every card's unpacked price points current as update files stream in.

    A micro-batch re-unpacks only the cards it touched, from their merged
    histories over all batches so far; a card's points are those of the last
    batch that touched it, or of the card table when none did.
    """
    cards = read_cards(spark, tables_dir)
    root = _state_folder(spark, tables_dir, "points", cards)
    empty = spark.createDataFrame([], PRICE_UPDATES_SCHEMA)
    log = CardLog(spark, f"{root}/card_log")
    points_log = BatchLog(spark, f"{root}/point_changes")
    keys_log = BatchLog(spark, f"{root}/changed_cards")
    reduced = reduced_cards(spark, tables_dir, ["scrape_date", *HISTORY_COLUMN.values()])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        keys = keys_log.write(changed_keys(log.add(batch, batch_id)), batch_id)
        touched = _merged(
            reduced.join(keys, CARD_KEY, "left_semi"), log.state(empty).join(keys, CARD_KEY, "left_semi")
        ).drop("last_scraped_at", "__old_pc", "__known")
        points_log.write(price_points(touched), batch_id)

    run_until_caught_up(_source(spark, tables_dir), f"{root}/checkpoint", on_batch)
    changed = keys_log.read()
    if changed is None:
        return price_points(reduced)
    latest = changed.groupBy(*CARD_KEY).agg(F.max("batch_id").alias("batch_id"))
    fresh = points_log.read().join(latest, CARD_KEY + ["batch_id"], "left_semi").drop("batch_id")
    return price_points(reduced.join(latest, CARD_KEY, "left_anti")).unionByName(fresh).select(
        "dataset", "player_id", "platform", "pos", "date", "price"
    )


def stream_price_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raise an alert, once, for each new PC price move worth trading, as update files stream in.

    Moves on dates that the card table already knows are old. A micro-batch adds the alerts that no earlier one
    raised; none is ever taken back, and neither the order of files nor a second delivery changes them.
    """
    cards = read_cards(spark, tables_dir)
    root = _state_folder(spark, tables_dir, "alerts", cards)
    alerts = BatchLog(spark, f"{root}/alerts")
    known = price_points(reduced_cards(spark, tables_dir, [HISTORY_COLUMN["pc"]]), ["pc"]).select(*CARD_KEY, "date")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        found = price_alerts(batch, UPDATE_COLUMN["pc"]).join(known, [*CARD_KEY, "date"], "left_anti").select(*ALERT_COLUMNS)
        raised = alerts.read()
        if raised is not None:
            # A batch that is run again after a failure must not take its own alerts for earlier ones.
            found = found.subtract(raised.where(F.col("batch_id") < batch_id).select(*ALERT_COLUMNS))
        alerts.write(found, batch_id)

    run_until_caught_up(_source(spark, tables_dir), f"{root}/checkpoint", on_batch)
    raised = alerts.read()
    if raised is None:
        return price_alerts(spark.createDataFrame([], PRICE_UPDATES_SCHEMA), UPDATE_COLUMN["pc"])
    return raised.select(*ALERT_COLUMNS)


def stream_trade_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the ranked trade report current as update files stream in.

    A micro-batch writes new reports of the datasets whose cards changed, and a dataset's report
    is that of the last batch that changed it. One that a batch leaves without rows so has none.
    Datasets that no batch has changed are reported from the card table alone.
    Reports are only added, so a result stays readable while later updates arrive.
    """
    cards = read_cards(spark, tables_dir)
    root = _state_folder(spark, tables_dir, "report", cards)
    empty = spark.createDataFrame([], PRICE_UPDATES_SCHEMA)
    log = CardLog(spark, f"{root}/card_log")
    reports_log = BatchLog(spark, f"{root}/reports")
    datasets_log = BatchLog(spark, f"{root}/changed_datasets")

    def report_of(base: DataFrame, state: DataFrame) -> DataFrame:
        merged = _merged(base, state).drop("last_scraped_at", "__old_pc", "__known")
        return baseline_report(card_feature_rows(merged, None, "pc"))

    def first_report(base: DataFrame) -> DataFrame:
        return written_once(report_of(base, log.state(empty).limit(0)), f"{root}/first_report")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        datasets = datasets_log.write(log.add(batch, batch_id).select("dataset").distinct(), batch_id)
        base, state = [df.join(datasets, "dataset", "left_semi") for df in (cards, log.state(empty))]
        reports_log.write(report_of(base, state), batch_id)

    run_until_caught_up(_source(spark, tables_dir), f"{root}/checkpoint", on_batch)
    changed = datasets_log.read()
    if changed is None:
        return first_report(cards).select(*REPORT_COLUMNS)
    latest = changed.groupBy("dataset").agg(F.max("batch_id").alias("batch_id"))
    fresh = reports_log.read().join(latest, ["dataset", "batch_id"], "left_semi")
    # A dataset stays changed, so a first report written now has all datasets that later runs take from it.
    first = first_report(cards.join(latest, "dataset", "left_anti")).join(latest, "dataset", "left_anti")
    return first.select(*REPORT_COLUMNS).unionByName(fresh.select(*REPORT_COLUMNS))
