"""Readers of the raw scrape files: card CSVs, price-update CSVs and labelled
series TSVs.

Card databases arrive as one CSV per database, with human-readable headers;
the file stem names the dataset. A folder of part files stands for a file too,
named ``<dataset>.csv`` or, as Spark writes it, ``dataset=<dataset>``. The readers
map the headers to the column names used throughout the library, cast each column
to its type and drop a header line repeated as data. Empty cells are null; other
text is kept as written, outer blanks and line breaks included. Columns not listed
pass through under a snake_case name.
"""

from __future__ import annotations

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.schemas import CARDS_SCHEMA, PRICE_UPDATES_SCHEMA, SERIES_LINES_SCHEMA

# Headers of the scraped card files, in file order, and the column each becomes.
CARD_HEADERS = {
    "Player ID": "player_id",
    "Name": "name",
    "Data-version": "data_version",
    "Position": "position",
    "Rating": "rating",
    "PC dialy prices": "pc_prices",
    "Xbox dialy prices": "xbox_prices",
    "PS dialy prices": "ps_prices",
    "GAMES(PS,Xbox,PC)": "games",
    "GOALS(PS,Xbox,PC)": "goals",
    "ASSISTS(PS,Xbox,PC)": "assists",
    "YELLOW(PS,Xbox,PC)": "yellow",
    "RED(PS,Xbox,PC)": "red",
    "TOP 3 CHEM(PS,Xbox,PC)": "top_chem",
    "Club ID": "club_id",
    "League ID": "league_id",
    "Nation ID (nationality)": "nation_id",
    "All versions resource ID": "resource_ids",
    "Added on": "added_on",
    "Scrape Date": "scrape_date",
    "Scraped Url": "scraped_url",
}

# Headers of the price-update files and the column each becomes.
UPDATE_HEADERS = {
    "Player ID": "player_id",
    "Name": "name",
    "New PC dialy prices": "new_pc_prices",
    "New Xbox dialy prices": "new_xbox_prices",
    "New PS dialy prices": "new_ps_prices",
}


def snake_case(header: str) -> str:
    return re.sub(r"[^0-9a-z]+", "_", header.strip().lower()).strip("_")


# Text is quoted with doubled quotes, so it may hold any character; outer blanks belong to it.
CSV_TEXT = {
    "header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}

# Text with line breaks can't be read in pieces, so one task reads a whole file. Written files stay small for that.
ROWS_PER_FILE = 10_000


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(**CSV_TEXT).csv(path)


def _typed(df: DataFrame, mapping: dict, schema, *extra) -> DataFrame:
    """Rename and cast the file's columns; ``extra`` columns are added alongside."""
    types = {f.name: f.dataType for f in schema.fields}
    cols = []
    for c in df.columns:
        name = mapping.get(c, snake_case(c))
        col = F.nullif(F.col(f"`{c}`").cast("string"), F.lit(""))
        if name in types and types[name].typeName() != "string":
            col = F.trim(col).try_cast(types[name])
        cols.append(col.alias(name))
    return df.select(*cols, *extra)


def card_files(spark: SparkSession, path: str) -> list[str]:
    """Every card CSV of a file, folder or glob; a folder of part files counts as one."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path")
    folder = F.regexp_extract("path", r"^(.*/(?:dataset=[^/]*|[^/]*\.csv))/[^/]+$", 1)
    return sorted(r[0] for r in found.select(F.coalesce(F.nullif(folder, F.lit("")), "path")).distinct().collect())


def dataset_of(file: str) -> str | None:
    name = file.rstrip("/").rsplit("/", 1)[-1]
    if name.startswith("dataset="):
        name = unquote(name.removeprefix("dataset="))
        return None if name == "__HIVE_DEFAULT_PARTITION__" else name
    return re.sub(r"\.[^.]*$", "", name)


def has_card_ids(spark: SparkSession, file: str) -> bool:
    """Whether the file's header names the card id, without which it holds no cards."""
    return "Player ID" in _read_text(spark, file).columns


def read_card_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Card CSVs of a file, folder or glob, or a list from ``card_files``.

    Each file is one database, named by its stem, and is read by its own header, so
    columns may come in any order. No files give an empty table.
    """
    files = card_files(spark, path) if isinstance(path, str) else path
    parts = [_read_card_file(spark, f) for f in files] or [spark.createDataFrame([], CARDS_SCHEMA)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _read_card_file(spark: SparkSession, path: str) -> DataFrame:
    raw = _read_text(spark, path)
    raw = raw.where(~F.col("`Player ID`").eqNullSafe(F.lit("Player ID")))
    typed = _typed(raw, CARD_HEADERS, CARDS_SCHEMA, F.lit(dataset_of(path)).cast("string").alias("dataset"))
    known = [f.name for f in CARDS_SCHEMA.fields]
    for name in known:
        if name not in typed.columns:
            typed = typed.withColumn(name, F.lit(None).cast(CARDS_SCHEMA[name].dataType))
    return typed.select(*known, *[c for c in typed.columns if c not in known])


def write_csv(df: DataFrame, path: str, headers: dict[str, str], by: str = "dataset", keep_others: bool = False) -> None:
    """Write ``df`` as headed CSV, one folder of files for each value of ``by``.

    ``headers`` maps file headers to columns; other columns keep their names. Everything
    at ``path`` is replaced; with ``keep_others``, only the files of values that ``df`` has.
    A file has at most ``ROWS_PER_FILE`` rows.
    """
    header_of = {column: header for header, column in headers.items()}
    named = df.select(*[F.col(c).alias(header_of.get(c, c)) for c in df.columns])
    replaced = "dynamic" if keep_others else "static"
    named.write.mode("overwrite").option("partitionOverwriteMode", replaced).partitionBy(by).options(
        quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE, **CSV_TEXT
    ).csv(path)


def read_update_csv(spark: SparkSession, path: str, dataset: str | None = None) -> DataFrame:
    """Price-update CSVs, of ``dataset`` unless they have a column of that name.

    What a file does not carry is taken from the file itself: ``batch_file`` is its
    name and ``loaded_at`` its modification time, also taken as the scrape time.
    """
    raw = _read_text(spark, path)
    raw = raw.where(~F.col("`Player ID`").eqNullSafe(F.lit("Player ID")))
    of_file = {
        "batch_file": F.col("_metadata.file_name"),
        "loaded_at": F.col("_metadata.file_modification_time"),
        "dataset": F.lit(dataset),
    }
    typed = _typed(
        raw, UPDATE_HEADERS, PRICE_UPDATES_SCHEMA, *[v.alias(k) for k, v in of_file.items() if k not in raw.columns]
    )
    if "scraped_at" not in typed.columns:
        typed = typed.withColumn("scraped_at", F.col("loaded_at"))
    for f in PRICE_UPDATES_SCHEMA.fields:
        if f.name not in typed.columns:
            typed = typed.withColumn(f.name, F.lit(None).cast(f.dataType))
    return typed.select(*[F.col(f.name).cast(f.dataType) for f in PRICE_UPDATES_SCHEMA.fields])


def read_series_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Labelled series TSV files as raw lines. ``split`` is ``test`` for files
    whose name contains TEST, else ``train``; ``series_id`` is a hash of the
    file name, the line and its count so far in the file, so equal lines are separate series
    and a rerun gives the same ids."""
    lines = spark.read.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("__f"))
    lines = lines.where(F.length(F.trim("line")) > 0)
    lines = lines.groupBy("__f", "line").agg(F.count(F.lit(1)).alias("__n")).select(
        "__f", "line", F.explode(F.sequence(F.lit(1).cast("long"), "__n")).alias("__copy")
    )
    split = F.when(F.upper("__f").contains("TEST"), "test").otherwise("train")
    return lines.select(
        F.xxhash64("__f", "line", "__copy").alias("series_id"), split.alias("split"), "line"
    ).select(*[F.col(f.name).cast(f.dataType) for f in SERIES_LINES_SCHEMA.fields])
