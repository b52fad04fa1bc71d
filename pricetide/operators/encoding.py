"""Ordinal codes of card version and position, fitted per dataset.

Each distinct exact string (case and trailing spaces matter) of a dataset gets
its zero-based place in code-point order; a missing value is read as ``'0'``.
The codes are a small dimension table ``(dataset, column_name, category,
code)``, saved per dataset so later jobs and reports can decode them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.schemas import CATEGORY_COLUMNS
from pricetide.session import broadcast_if_small, checkpointed, rewrite_table

CODES_SCHEMA = "dataset string, column_name string, category string, code int"


def category_value(column: str):
    return F.coalesce(F.col(column), F.lit("0"))


def fit_category_codes(reduced: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Fit the codes over all reduced card rows, malformed and unpriced ones included."""
    values = reduced.select(
        "dataset",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), category_value(c).alias("category"))
                            for c in columns])).alias("v"),
    ).select("dataset", "v.column_name", "v.category").distinct()
    # The window runs over the distinct categories only, a few per dataset.
    w = Window.partitionBy("dataset", "column_name").orderBy("category")
    return values.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def encode_categories(df: DataFrame, codes: DataFrame, columns=CATEGORY_COLUMNS, keep_text: bool = False) -> DataFrame:
    """Replace each category column by its code as a double.

    With ``keep_text`` the category text read for encoding is kept as
    ``<column>_text`` so reports need no decoding join. The codes are
    materialised once first: they are a small table, and a fixed copy keeps
    every row of one run encoded by the same codes.
    """
    side = broadcast_if_small(checkpointed(codes))
    for c in columns:
        lookup = side.where(F.col("column_name") == c).select(
            F.col("dataset").alias("__cd"), F.col("category").alias("__cat"), F.col("code").alias("__code")
        )
        df = df.withColumn("__text", category_value(c))
        df = df.join(lookup, (F.col("dataset") == F.col("__cd")) & (F.col("__text") == F.col("__cat")), "left")
        if keep_text:
            df = df.withColumn(f"{c}_text", F.col("__text"))
        df = df.withColumn(c, F.col("__code").cast("double")).drop("__cd", "__cat", "__code", "__text")
    return df


def decode_categories(df: DataFrame, codes: DataFrame, columns=CATEGORY_COLUMNS) -> DataFrame:
    """Replace each coded column by its category text."""
    side = broadcast_if_small(checkpointed(codes))
    for c in columns:
        lookup = side.where(F.col("column_name") == c).select(
            F.col("dataset").alias("__cd"), F.col("category").alias("__cat"), F.col("code").alias("__code")
        )
        df = df.join(
            lookup, (F.col("dataset") == F.col("__cd")) & (F.col(c).cast("int") == F.col("__code")), "left"
        ).withColumn(c, F.col("__cat")).drop("__cd", "__cat", "__code")
    return df


def codes_for_others(codes: DataFrame) -> DataFrame:
    """Codes by which a dataset's model reads the categories of every dataset.

    Returns model_dataset, column_name, category, code (double) and known. A category that the dataset has keeps its
    code. Any other gets a place halfway between the codes of its neighbours in code-point order, so trees
    treat it like the categories next to it.
    """
    columns = codes.groupBy("column_name").agg(F.collect_set("category").alias("__all"))
    models = codes.select(F.col("dataset").alias("model_dataset"), "column_name").distinct()
    every = models.join(columns, "column_name").select("model_dataset", "column_name", F.explode("__all").alias("category"))
    own = codes.select(F.col("dataset").alias("model_dataset"), "column_name", "category", "code")
    both = every.join(own, ["model_dataset", "column_name", "category"], "left")
    # The window runs over distinct categories only.
    before = F.count("code").over(Window.partitionBy("model_dataset", "column_name").orderBy("category"))
    return both.select(
        "model_dataset", "column_name", "category", F.coalesce(F.col("code").cast("double"), before - 0.5).alias("code"),
        F.col("code").isNotNull().alias("known"),
    )


def save_category_codes(codes: DataFrame, path: str) -> None:
    """Replace the written codes, partitioned by dataset."""
    rewrite_table(codes, path)


def load_category_codes(spark: SparkSession, path: str, datasets=None) -> DataFrame:
    codes = spark.read.schema("column_name string, category string, code int, dataset string").parquet(path)
    codes = codes.select("dataset", "column_name", "category", "code")
    if datasets is not None:
        codes = codes.where(F.col("dataset").isin(list(datasets)))
    return codes
