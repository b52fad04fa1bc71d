"""Exact row numbers and places within groups, found without funnelling a group into one task.

A window partitioned by a group sends the whole group to a single task. Here
the rows are range-partitioned on (group, order), sorted within partitions and
numbered locally; the count of each group's rows in earlier partitions, taken
from a table with at most one row per partition and group, is then added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.session import broadcast_if_small, checkpointed

RANGES = 100  # ranges that the values of a group are split into when looking for places
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def row_number_within(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    out: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the 1-based place of each row within its group in ``order``.

    ``order`` should be a total order within each group (end it with the key)
    so that the numbering is repeatable.
    """
    sort_keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    ordered = df.repartitionByRange(_partitions(df, partitions), *sort_keys).sortWithinPartitions(*sort_keys)
    # Materialise once so that the ids used by the counts and by the rows agree,
    # even when a task is re-run after an executor loss.
    tagged = checkpointed(ordered.withColumn("__rid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("__pid", F.shiftright("__rid", _LOCAL_BITS)).withColumn(
        "__idx", F.col("__rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    stats = tagged.groupBy("__pid", *group_cols).agg(
        F.count(F.lit(1)).alias("__cnt"), F.min("__idx").alias("__first")
    )
    w = Window.partitionBy(*group_cols).orderBy("__pid") if group_cols else Window.orderBy("__pid")
    stats = stats.withColumn("__before", F.sum("__cnt").over(w) - F.col("__cnt"))
    stats = stats.select(
        F.col("__pid").alias("__spid"), *[F.col(c).alias(f"__s_{c}") for c in group_cols], "__first", "__before"
    )
    cond = F.col("__pid") == F.col("__spid")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"__s_{c}"))
    joined = tagged.join(broadcast_if_small(stats), cond, "inner")
    return joined.withColumn(out, (F.col("__before") + F.col("__idx") - F.col("__first") + 1).cast("int")).drop(
        "__rid", "__pid", "__idx", "__spid", "__first", "__before", *[f"__s_{c}" for c in group_cols]
    )


def values_at_places(counted: DataFrame, group: str, value: str, spans: DataFrame) -> DataFrame:
    """The values that cover wanted places of their group's ascending list, found without sorting the group.

    ``counted`` has one row per group and number ``value``, with ``rows``, how often it occurs. It is
    read several times, so materialise it. ``spans`` has a row per group with ``spans``, an array of
    structs with the ``first`` and ``last`` wanted place, counted from 0. The result adds ``before``,
    how many rows of the group come before the value.

    Cut points deal the values of a group out to ranges. The rows of each range tell which ranges hold
    a wanted place; only the values of those are put in order, each range by itself.
    """
    cuts = counted.groupBy(group).agg(
        F.percentile_approx(value, [i / RANGES for i in range(1, RANGES)], 10 * RANGES).alias("__cuts")
    )
    dealt = counted.join(broadcast_if_small(cuts), group).withColumn(
        "__range", F.size(F.filter("__cuts", lambda c: c < F.col(value)))
    ).drop("__cuts")

    def wanted(before: str, rows: str) -> Column:
        return F.exists("spans", lambda s: (s["first"] < F.col(before) + F.col(rows)) & (s["last"] >= F.col(before)))

    ranges = dealt.groupBy(group, "__range").agg(F.sum("rows").alias("__rows"))
    earlier = F.sum("__rows").over(Window.partitionBy(group).orderBy("__range")) - F.col("__rows")
    ranges = ranges.withColumn("__start", earlier).join(broadcast_if_small(spans.select(group, "spans")), group)
    inside = dealt.join(broadcast_if_small(ranges.where(wanted("__start", "__rows")).drop("__rows")), [group, "__range"])
    within = F.sum("rows").over(Window.partitionBy(group, "__range").orderBy(value)) - F.col("rows")
    found = inside.withColumn("before", F.col("__start") + within).where(wanted("before", "rows"))
    return found.select(*counted.columns, "before")
