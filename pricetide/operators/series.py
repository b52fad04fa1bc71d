"""Labelled fixed-length series read from raw tab-separated text lines.

A line holds the class label, then the readings, separated by tabs. A line is
valid when, with empty fields at its end ignored, it has exactly
``1 + length`` fields, every field is a finite decimal number (plain or with
an exponent, such as ``1.0000000e+00``) and the label is -1 or 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.exprs import let
from pricetide.functions.hashing import seeded_hash
from pricetide.functions.history import is_finite_decimal
from pricetide.operators.ranking import row_number_within

SERIES_LENGTH = 128
SHUFFLE_SEED = 7


def parse_lines(lines: DataFrame, length: int = SERIES_LENGTH) -> DataFrame:
    """Add ``reason`` (null when valid), ``label`` and ``readings`` to distinct lines."""

    def check(fields):
        reason = (
            F.when(F.size(fields) != length + 1, "field_count")
            .when(~F.forall(fields, is_finite_decimal), "not_a_number")
            .when(~fields[0].try_cast("double").isin(-1.0, 1.0), "label")
        )
        return F.struct(
            reason.alias("reason"),
            F.when(reason.isNull(), fields[0].try_cast("double").cast("int")).alias("label"),
            F.when(
                reason.isNull(),
                F.transform(F.slice(fields, 2, length), lambda x: x.try_cast("double")),
            ).alias("readings"),
        )

    fields = F.split(F.regexp_replace(F.col("line"), "\t+$", ""), "\t", -1)
    parsed = lines.distinct().withColumn("__p", let(fields, check))
    return parsed.select("series_id", "split", "line", "__p.reason", "__p.label", "__p.readings")


def valid_series(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("series_id", "split", "label", "readings")


def shuffled(series: DataFrame, seed: int = SHUFFLE_SEED) -> DataFrame:
    """Add ``h`` and ``rank``: a repeatable pseudo-random order by (h, series_id)."""
    hashed = series.withColumn("h", seeded_hash(seed, F.col("series_id")))
    return row_number_within(hashed, [], [F.col("h").asc(), F.col("series_id").asc()], "rank")


def validation_roles(ranked: DataFrame, fraction: float = 0.2) -> DataFrame:
    """``validation`` for the last ``fraction`` of ranks, else ``fit``."""
    n = ranked.groupBy().agg(F.count(F.lit(1)).alias("__n"))
    cut = F.floor(F.col("__n") * (1 - fraction))
    return ranked.crossJoin(F.broadcast(n)).withColumn(
        "role", F.when(F.col("rank") - 1 >= cut, "validation").otherwise("fit")
    ).drop("__n")
