"""Typed readers of the input tables.

Every reader applies an explicit schema, so a file with a drifting or
inferred type fails loudly instead of changing the meaning of a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.schemas import CARDS_SCHEMA, PRICE_UPDATES_SCHEMA, SERIES_LINES_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scraped card databases: one wide row per card and database file."""
    return spark.read.schema(CARDS_SCHEMA).parquet(table_path(tables_dir, "cards"))


def read_price_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Later price scrapes, one row per card page scraped, delivered in batch files."""
    return spark.read.schema(PRICE_UPDATES_SCHEMA).parquet(table_path(tables_dir, "price_updates"))


def read_series_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tab-separated labelled series, one text line per row."""
    return spark.read.schema(SERIES_LINES_SCHEMA).parquet(table_path(tables_dir, "series_lines"))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Any other table of the folder, with the schema stored in its files."""
    return spark.read.parquet(table_path(tables_dir, name))


def files_version(table: DataFrame) -> str:
    """A digest of the names, sizes and times of the files behind ``table``; it reads no column."""
    files = table.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    digest = files.agg(F.bit_xor(F.xxhash64(*files.columns)).alias("d")).select(F.hex("d")).first()[0]
    return digest or "empty"
