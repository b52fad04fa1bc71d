"""A join that stays spread out when one key has very many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.session import broadcast_if_small, checkpointed

ROWS_PER_PART = 100_000


def split_join(few: DataFrame, many: DataFrame, keys: list[str], rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Inner join on ``keys`` in which a key's rows of ``many`` meet in several tasks.

    A key with more than ``rows_per_part`` rows in ``many`` has them dealt out to parts, and its
    rows of ``few`` are repeated once for each part. Every pair of rows still comes out once.
    ``many`` must give its rows in the same order when a task is repeated, as file scans do.
    """
    counts = many.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / rows_per_part).cast("long").alias("__parts"))
    hot = checkpointed(counts.where(F.col("__parts") > 1))
    if hot.isEmpty():
        return few.join(many, keys)
    hot = broadcast_if_small(hot)
    parts = F.coalesce("__parts", F.lit(1).cast("long"))
    dealt = many.withColumn("__row", F.monotonically_increasing_id()).join(hot, keys, "left")
    dealt = dealt.withColumn("__part", F.col("__row") % parts).drop("__row", "__parts")
    repeated = few.join(hot, keys, "left").withColumn("__part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return repeated.drop("__parts").join(dealt, [*keys, "__part"]).drop("__part")
