"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the budget in proportion to its weight, but never
more than ``max_epochs`` times its own size. Sources above that cap are clamped
to it and their excess goes to the others by weight, until none is above. Each
document then enters the mix as often as its source's epochs say: the whole
epochs for all documents, the remaining fraction for a seeded sample of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.exprs import let
from pricetide.session import broadcast_if_small, checkpointed

# Places along a source's seeded order at which its sample can end.
FEW_SOURCES = 1000  # up to so many, what is known of each source goes to all tasks, so that no large source meets in one
ORDER_BINS = 4096


def ranked_weights(sizes: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Weights dealt to the sources in code point order (null last), repeating ``cycle``.

    ``sizes`` has a column ``source``; returns one row (source, weight) each.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sizes.select("source").distinct().select("source", F.get(weights, place % len(cycle)).alias("weight"))


def water_fill(sources: DataFrame, budget: float | None = None, max_epochs: float = 3.0) -> DataFrame:
    """Target of every source, given rows (source, source_size, weight > 0).

    ``budget`` defaults to the sum of all sizes. A source is clamped when its
    share at the current level (budget per unit of weight) reaches its cap; the
    level then rises by what the clamped sources leave over. Only the level and
    a few sums reach the driver. If even the caps hold less than the budget,
    every source gets its cap.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    if budget is None:
        budget = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        clamped = cap <= F.col("weight") * F.lit(level)
        held, free = sources.agg(
            F.sum(F.when(clamped, cap)).alias("held"), F.sum(F.when(~clamped, F.col("weight"))).alias("free")
        ).first()
        if not free:
            break
        higher = (budget - float(held or 0)) / float(free)
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def filled(bins: Column, room: Column, reserved: Column) -> Column:
    """Bins taken in their order, each if it fits what is left of ``room``; ``reserved`` is passed over.

    Returns cut (the last bin before the first that does not fit), missed (that first one),
    later (the bins taken after it), start_gap and gap (what the bins up to the cut and all
    taken ones leave).
    """
    none = F.lit(None).cast("struct<bin:int,bin_size:bigint>")

    def state(cut, missed, later, start_gap, gap) -> Column:
        return F.struct(
            cut.alias("cut"), missed.alias("missed"), later.alias("later"), start_gap.alias("start_gap"), gap.alias("gap")
        )

    def take(held: Column, b: Column) -> Column:
        cut, missed, later, start_gap, gap = (held[k] for k in ("cut", "missed", "later", "start_gap", "gap"))
        left = gap - b["bin_size"]
        return (
            F.when(b["bin"].eqNullSafe(reserved), held)
            .when((left >= 0) & missed.isNull(), state(b["bin"], missed, later, left, left))
            .when(left >= 0, state(cut, missed, F.array_append(later, b["bin"]), start_gap, left))
            .when(missed.isNull(), state(cut, b, later, start_gap, gap))
            .otherwise(held)
        )

    return F.aggregate(bins, state(F.lit(-1), none, F.array().cast("array<int>"), room, room), take)


def picks(bins: Column, wanted: Column) -> Column:
    """Samples of a source to choose from, as an array of (cut, later, gap).

    The start of the order; the start and later bins that still fit; and the same with
    the bin that ended the start taken first.
    """
    def pick(cut: Column, later: Column, gap: Column) -> Column:
        return F.struct(cut.alias("cut"), later.alias("later"), gap.alias("gap"))

    def of_first(first: Column) -> Column:
        missed = first["missed"]
        plain = F.array(
            pick(first["cut"], F.array().cast("array<int>"), first["start_gap"]), pick(first["cut"], first["later"], first["gap"])
        )
        other = let(
            filled(bins, wanted - missed["bin_size"], missed["bin"]),
            lambda f: F.array(pick(f["cut"], F.array_append(f["later"], missed["bin"]), f["gap"])),
        )
        return F.when(missed["bin_size"] <= wanted, F.concat(plain, other)).otherwise(plain)

    return let(filled(bins, wanted, F.lit(None).cast("int")), of_first)


def mix(
    documents: DataFrame,
    weights: DataFrame | tuple[float, ...],
    budget: float | None = None,
    max_epochs: float = 3.0,
    seed: int = 17,
) -> DataFrame:
    """How often each document enters a mix of its sources.

    ``documents`` has columns doc_id, source and size (long, not null); other
    columns are ignored. ``weights`` is a table (source, weight) naming every
    source, or a cycle of weights dealt by ``ranked_weights``. Returns doc_id,
    source, size, source_size, target and ``repeats``.

    Documents of a source are ordered by a seeded hash of their id. The sample
    for the fractional epoch is the start of that order, cut where its size
    would pass the fraction, plus the one later document that best fills the
    gap, if it brings the source nearer to its target. Where a long document
    ends the start early, later ones that still fit are taken before the gap is
    closed, or the long one is taken first, if that brings the source nearer. The order is summed per
    bin of the hash, so a source of any size never meets in one task. Null is a
    source of its own. Rows repeating a doc_id are taken or left together.
    Empty documents change no total. Reruns give the same mix.
    """
    rows = checkpointed(
        documents.select("doc_id", "source", "size").withColumn(
            "bin", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(ORDER_BINS)).cast("int")
        )
    )
    bins = rows.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    sizes = bins.groupBy("source").agg(F.sum("bin_size").alias("source_size"))
    if isinstance(weights, tuple):
        weights = ranked_weights(sizes, weights)
    weighted = sizes.alias("s").join(
        weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source"))
    ).select("s.source", "source_size", "weight")
    targets = water_fill(checkpointed(weighted), budget, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # A target within rounding of a whole number of epochs needs no sample.
    near = F.when(F.abs(epochs - F.round(epochs)) < 1e-9, F.round(epochs)).otherwise(epochs)
    targets = targets.withColumn("whole", F.floor(near)).withColumn("wanted", (near - F.floor(near)) * F.col("source_size"))

    order = F.sort_array(F.collect_list(F.when(F.col("bin_size") > 0, F.struct("bin", "bin_size"))))
    orders = bins.groupBy("source").agg(order.alias("order"))
    cuts = checkpointed(
        targets.alias("t")
        .join(orders.alias("o"), F.col("t.source").eqNullSafe(F.col("o.source")))
        .select("t.source", "source_size", "target", "whole", picks(F.col("order"), F.col("wanted")).alias("picks"))
    )
    placed = (
        rows.alias("r")
        .join(broadcast_if_small(cuts, FEW_SOURCES).alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")))
        .select("doc_id", "r.source", "size", "bin", "picks")
    )

    def taken(pick: Column) -> Column:
        return (F.col("bin") <= pick["cut"]) | F.array_contains(pick["later"], F.col("bin"))

    def closing(k: int) -> Column:
        """The miss of a pick and the document that closes its gap best, if one brings it nearer."""
        pick = F.get("picks", F.lit(k))
        miss = F.abs(F.col("size") - pick["gap"])
        closes = ~taken(pick) & (miss < pick["gap"])
        found = F.struct(
            F.when(closes, miss).otherwise(pick["gap"]).alias("miss"), F.lit(k).alias("k"),
            F.when(closes, F.col("doc_id")).alias("closing_id"),
        )
        return F.min(F.when(pick.isNotNull(), found))

    best = placed.groupBy("source").agg(F.least(*[closing(k) for k in range(3)]).alias("best")).select("source", "best.*")
    chosen = checkpointed(
        cuts.alias("c")
        .join(best.alias("k"), F.col("c.source").eqNullSafe(F.col("k.source")))
        .select("c.source", "source_size", "target", "whole", F.get("picks", "k.k").alias("pick"), "closing_id")
    )
    sampled = taken(F.col("pick")) | F.coalesce(F.col("doc_id") == F.col("closing_id"), F.lit(False))
    return (
        rows.alias("r")
        .join(broadcast_if_small(chosen, FEW_SOURCES).alias("c"), F.col("r.source").eqNullSafe(F.col("c.source")))
        .select(
            "doc_id", "r.source", "size", "source_size", "target",
            (F.col("whole") + sampled.cast("int")).cast("int").alias("repeats"),
        )
    )
