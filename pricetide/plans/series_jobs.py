"""Jobs over the labelled series lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.ml.series import SeriesConfig, classify_series
from pricetide.operators import series as ops
from pricetide.session import work_root
from pricetide.sources.tables import read_series_lines


def _parsed(spark: SparkSession, tables_dir: str, quarantine: bool = True) -> DataFrame:
    parsed = ops.parse_lines(read_series_lines(spark, tables_dir))
    if quarantine:
        path = f"{work_root(spark, tables_dir)}/quarantine/series_lines"
        parsed.where(F.col("reason").isNotNull()).select("series_id", "split", "reason", "line").write.mode(
            "overwrite"
        ).parquet(path)
    return ops.valid_series(parsed)


def parse_series_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid series as (series_id, split, label, readings); invalid lines are quarantined."""
    return _parsed(spark, tables_dir)


def series_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series per split and label, and the number of classes of each split."""
    counts = _parsed(spark, tables_dir, quarantine=False).groupBy("split", "label").agg(
        F.count(F.lit(1)).alias("series")
    )
    w = Window.partitionBy("split")
    return counts.withColumn("classes", F.count(F.lit(1)).over(w).cast("int"))


def _train_series(spark, tables_dir):
    return _parsed(spark, tables_dir, quarantine=False).where(F.col("split") == "train")


def shuffled_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training series in a repeatable pseudo-random order."""
    return ops.shuffled(_train_series(spark, tables_dir)).select("series_id", "label", "h", "rank")


def validation_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last fifth of the shuffled training series held out for validation."""
    ranked = ops.shuffled(_train_series(spark, tables_dir))
    return ops.validation_roles(ranked).select("series_id", "rank", "role")


def series_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a series classifier on the train lines and test it on the test lines."""
    valid = _parsed(spark, tables_dir).withColumn(
        "label", F.when(F.col("label") == -1, 0).otherwise(F.col("label"))
    )
    path = f"{work_root(spark, tables_dir)}/models/series_classifier"
    return classify_series(
        valid.where(F.col("split") == "train").select("series_id", "label", "readings"),
        valid.where(F.col("split") == "test").select("series_id", "label", "readings"),
        SeriesConfig(),
        save_path=path,
    )
