"""Repeatable train/test splits and expanding time-series folds.

Membership never depends on partitioning: the holdout takes the rows with the lowest
seeded MD5 numbers of their keys, and the places of folds are exact row numbers computed
with ``ranking.row_number_within``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.hashing import seeded_hash
from pricetide.operators.ranking import row_number_within
from pricetide.session import broadcast_if_small, checkpointed

HOLDOUT_SEED = 42


def _with_group_size(df: DataFrame, group_cols: list[str], out: str = "__n") -> DataFrame:
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(out))
    if not group_cols:
        return df.crossJoin(F.broadcast(sizes))  # a single row
    return df.join(broadcast_if_small(sizes), group_cols)


def _last_held_out(hashed: DataFrame, group_cols: list[str], order: list[str], fraction: float) -> DataFrame:
    """Per group, ``last``: the row at place ``ceil(n * fraction)`` in ``order``, whose first column ``h`` has 32 bits.

    Counting rows per range of ``h`` tells which range holds that place; only its rows are then put in order.
    The result, one row per group, is materialised, so that readers of the split don't search for it again.
    """
    span = F.shiftright("h", 16)
    whole = Window.partitionBy(*group_cols)
    ranges = hashed.groupBy(*group_cols, span.alias("__range")).agg(F.count(F.lit(1)).alias("__n"))
    before = F.sum("__n").over(whole.orderBy("__range")) - F.col("__n")
    wanted = F.ceil(F.sum("__n").over(whole) * fraction)
    ranges = ranges.withColumn("__place", wanted - before).where((F.col("__place") > 0) & (F.col("__place") <= F.col("__n")))
    inside = hashed.select(*group_cols, *order, span.alias("__range")).join(
        broadcast_if_small(ranges.drop("__n")), [*group_cols, "__range"]
    )
    place = F.row_number().over(whole.orderBy(*order))
    found = inside.withColumn("__found", place).where(F.col("__found") == F.col("__place"))
    return checkpointed(found.select(*group_cols, F.struct(*order).alias("last")))


def holdout_roles(rows: DataFrame, group_cols=("dataset",), key=("player_id", "pos"),
                  seed: int = HOLDOUT_SEED, test_fraction: float = 0.25) -> DataFrame:
    """Add ``h`` and ``role``: the first ``ceil(n * test_fraction)`` rows of each
    group by (h, key) are ``test``, the rest ``train``. ``rows`` are read three times but never sorted."""
    hashed = rows.withColumn("h", seeded_hash(seed, *[F.col(k) for k in key]))
    last = _last_held_out(hashed, list(group_cols), ["h", *key], test_fraction)
    role = F.when(F.struct("h", *key) <= F.col("last"), "test").otherwise("train")
    both = hashed.join(broadcast_if_small(last), list(group_cols)) if group_cols else hashed.crossJoin(F.broadcast(last))  # one row
    return both.select(*hashed.columns, role.alias("role"))


def expanding_folds(rows: DataFrame, folds: int = 2, group_cols=("dataset",), order=("player_id", "pos")) -> DataFrame:
    """One row per fold and row with a role in it.

    With ``n`` rows in order and ``t = n // (folds + 1)``, fold ``f`` tests the
    places ``n - (folds - f) * t <= i < n - (folds - f - 1) * t`` and trains on
    every earlier place.
    """
    group_cols = list(group_cols)
    ranked = row_number_within(rows, group_cols, [F.col(c).asc() for c in order], "__place")
    ranked = _with_group_size(ranked, group_cols)
    i = F.col("__place") - 1
    t = F.floor(F.col("__n") / (folds + 1))
    roles = []
    for f in range(folds):
        start = F.col("__n") - (folds - f) * t
        end = F.col("__n") - (folds - f - 1) * t
        role = F.when((i >= start) & (i < end), "test").when(i < start, "train")
        roles.append(F.struct(F.lit(f).alias("fold"), role.alias("role")))
    return (
        ranked.select("*", F.inline(F.array(*roles)))
        .where(F.col("role").isNotNull())
        .drop("__place", "__n")
    )
