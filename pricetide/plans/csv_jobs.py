"""Jobs from raw CSV files to CSV files: reports on card databases and refreshed databases."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from pricetide.operators.updates import refresh_prices
from pricetide.plans.card_jobs import build_features
from pricetide.plans.model_jobs import trade_report, write_report_csv
from pricetide.plans.update_jobs import refresh_shape_of
from pricetide.schemas import CARDS_SCHEMA
from pricetide.session import work_root
from pricetide.sources.files import CARD_HEADERS, card_files, has_card_ids, read_card_csv, read_update_csv, write_csv


def run_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Features, models and ranked trade reports of a folder of card CSVs.

    The cards are read once into a card table that the other jobs work on. Feature tables
    and reports are also written as headed CSV per dataset. A file that cannot be read or has no
    card ids is listed in ``skipped_files`` with the reason, and left out.
    """
    out = f"{work_root(spark, folder)}/csv_folder"
    tables = f"{out}/tables/cards.parquet"
    read_card_csv(spark, []).write.mode("overwrite").parquet(tables)
    skipped = []
    for file in card_files(spark, folder):
        try:
            if has_card_ids(spark, file):
                read_card_csv(spark, [file]).select(*CARDS_SCHEMA.names).write.mode("append").parquet(tables)
            else:
                skipped.append((file, "no Player ID header"))
        except (PySparkException, Py4JJavaError) as error:
            skipped.append((file, f"cannot be read: {str(error).splitlines()[0]}"))
    spark.createDataFrame(skipped, "file string, reason string").coalesce(1).write.mode("overwrite").parquet(
        f"{out}/skipped_files"
    )
    write_csv(build_features(spark, f"{out}/tables"), f"{out}/features_csv", {})
    report = trade_report(spark, f"{out}/tables")
    write_report_csv(report, f"{out}/reports_csv")
    return report


def refresh_csv_files(spark: SparkSession, cards_folder: str, updates_folder: str) -> DataFrame:
    """Card CSVs with the histories of newer price CSVs, written as card CSVs again.

    Returns the rows read back from the new files, one for each pair of a card row and
    an update row. Row counts before and after are written beside the files.
    """
    out = f"{work_root(spark, cards_folder)}/refreshed_csv"
    cards = read_card_csv(spark, cards_folder).select(*CARDS_SCHEMA.names)
    updates = read_update_csv(spark, updates_folder)
    write_csv(refresh_prices(cards, updates), f"{out}/cards", CARD_HEADERS)
    refresh_shape_of(cards, updates).coalesce(1).write.mode("overwrite").parquet(f"{out}/shape")
    return read_card_csv(spark, f"{out}/cards").select(*CARDS_SCHEMA.names)
