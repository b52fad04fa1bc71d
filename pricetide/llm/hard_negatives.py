"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores are exact integer inner products of quantised vectors, found by the method of the
Four Russians. A candidate is stored as bit planes: plane ``p`` holds bit ``p`` of all its
components, packed eight dimensions to a byte. For every eight dimensions of an anchor a
table holds the sums of all 256 subsets of its components. A candidate's byte then looks up
the sum of those components whose bit is set. Adding the eight-dimension groups and shifting
from plane to plane gives the whole product without a multiplication.

Anchors meet candidates in cells of bounded size: each cell pairs one shard of the
candidates with one block of the anchors, and returns only what can still enter the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.arrays import flat
from pricetide.session import checkpointed

SCALE = 256  # a component x becomes floor(SCALE * x)
LARGEST = 2**26  # quantised components are held within this size, so that products fit 64 bits
CELL_ROWS = 65_536  # most candidates, and most anchors, of a cell
ANCHORS_AT_ONCE = 64  # anchors whose tables are in use together: they fit a core's cache
CANDIDATES_AT_ONCE = 4096


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Planes x rows x groups of eight dimensions, highest (sign) plane first, of two's complement integers."""
    shifts = np.arange(bits - 1, -1, -1)[:, None, None]
    return np.packbits((values[None] >> shifts & 1).astype(np.uint8), axis=2, bitorder="little")


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The integers (rows x dimensions) of ``bit_planes``."""
    weights = 2 ** np.arange(len(planes) - 1, -1, -1, dtype=np.int64)
    weights[0] *= -1
    return np.tensordot(weights, np.unpackbits(planes, axis=2, bitorder="little"), 1)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Groups x 256 x anchors: the sum of each subset of an anchor's components, eight dimensions at a time."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, bit, None]
    return sums


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products, candidates x anchors."""
    total = np.zeros((planes.shape[1], sums.shape[2]), sums.dtype)
    found = np.empty_like(total)
    for place, plane in enumerate(planes):
        total += total
        for group, table in enumerate(sums):
            np.take(table, plane[:, group], axis=0, out=found, mode="clip")
            total += found
        if place == 0:
            np.negative(total, out=total)  # the sign plane weighs minus its power of two
    return total


def first_of_each(groups: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the first ``count`` entries of every group: highest score first, then smallest id."""
    order = np.lexsort((ids, -score, groups))
    sorted_groups = groups[order]
    place = np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups)
    return order[place < count]


class Cell:
    """The candidates of one cell and the scoring of its anchors, some at a time."""

    def __init__(self, candidates: pa.Table, anchors: pa.Table, bits: int):
        self.ids, self.labels, self.planes = self._read(candidates, bits)
        self.anchor_ids, self.anchor_labels, planes = self._read(anchors, bits)
        self.vectors = from_planes(planes)
        small = planes.shape[2] * 8 * 4 ** (bits - 1) < 2**31
        self.kind = np.int32 if small else np.int64

    @staticmethod
    def _read(table: pa.Table, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = np.frombuffer(b"".join(table["planes"].to_pylist()), np.uint8)
        planes = np.ascontiguousarray(rows.reshape(table.num_rows, bits, -1).transpose(1, 0, 2))
        return table["vec_id"].to_numpy(), table["label"].to_numpy(), planes

    def best(self, same_label: bool, chosen, count: int) -> list[np.ndarray]:
        """The first ``count`` candidates of each group: groups, scores and ids.

        Anchors meet the candidates of their own label, or all others. ``chosen(anchors, ids, scores)`` says
        which of them count: arrays of groups, scores and ids. A group belongs to one anchor.
        """
        done = [[np.empty(0, np.int64)] * 3]
        for label in np.unique(self.anchor_labels):
            candidates = np.flatnonzero((self.labels == label) == same_label)
            mine = np.flatnonzero(self.anchor_labels == label)
            for a in range(0, len(mine), ANCHORS_AT_ONCE):
                some = mine[a : a + ANCHORS_AT_ONCE]
                sums = subset_sums(self.vectors[some].astype(self.kind))
                kept = done[:1]
                for c in range(0, len(candidates), CANDIDATES_AT_ONCE):
                    these = candidates[c : c + CANDIDATES_AT_ONCE]
                    found = chosen(some, self.ids[these], scores(self.planes[:, these], sums))
                    groups, score, ids = (np.concatenate(parts) for parts in zip(*kept, found))
                    first = first_of_each(groups, score, ids, count)
                    kept = [[groups[first], score[first], ids[first]]]
                done += kept
        return [np.concatenate(parts) for parts in zip(*done)]


def quantised(embeddings: DataFrame) -> tuple[DataFrame, int]:
    """One row (vec_id, label, planes) for each id with a label and a whole vector, and the number of bit planes.

    Shorter vectors count as filled up with zeros. Of rows that share an id, one stays: that with
    the smallest label and then bit planes.
    """
    vector = F.col("embedding").cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
    rows = embeddings.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & whole).select("vec_id", "label", vector.alias("v"))
    size = F.aggregate("v", F.lit(0.0), lambda most, x: F.greatest(most, F.abs(x)))
    longest, largest = rows.agg(F.max(F.size("v")), F.max(size)).first()
    bits = min(math.ceil(SCALE * (largest or 0.0)), LARGEST).bit_length() + 1
    width = 8 * max(1, math.ceil((longest or 0) / 8))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, lengths = flat(batch.column(2))
            whole_rows = np.zeros((len(lengths), width), np.int64)
            whole_rows[np.arange(width) < lengths[:, None]] = np.clip(np.floor(SCALE * values), -LARGEST, LARGEST)
            planes = [p.tobytes() for p in bit_planes(whole_rows, bits).transpose(1, 0, 2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(planes, pa.binary())], names=["vec_id", "label", "planes"])

    packed_rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "v").mapInArrow(
        packed, "vec_id long, label long, planes binary"
    )
    one = packed_rows.groupBy("vec_id").agg(F.min(F.struct("label", "planes")).alias("row"))
    return one.select("vec_id", "row.*"), bits


def mine(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95
) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``embeddings`` has vec_id, label and embedding; other columns are ignored. ``is_anchor`` is a
    condition on vec_id and label. A score is the integer inner product with the anchor; higher
    scores come first, of equal ones the smaller vec_id. An anchor's positives are its first other rows of the same
    label. Negatives are the first rows of other labels that score from ``lowest`` to ``highest`` percent of the positive.

    Returns anchor_id, positive_id, rank (of the negative, from 1), negative_id, positive_score and
    negative_score. Rows without vec_id or label, or with a null, missing or non-finite component, take no part;
    rows that share an id count once (see ``quantised``). Anchors without a positive, and positives
    without a negative, have no rows; an empty table gives an empty result.
    """
    rows, bits = quantised(embeddings)
    rows = checkpointed(rows)
    anchors = checkpointed(rows.filter(is_anchor))
    shards = max(math.ceil(rows.count() / CELL_ROWS), 2 * rows.sparkSession.sparkContext.defaultParallelism)
    blocks = max(math.ceil(anchors.count() / CELL_ROWS), 1)

    def cells(some_anchors: DataFrame):
        """Every shard of the rows together with every block of the anchors."""
        place = F.xxhash64("vec_id")

        def by_cell(df: DataFrame, shard: Column, block: Column):
            placed = df.withColumn("shard", shard).withColumn("block", block)
            return placed.repartition(2 * shards * blocks, "shard", "block").groupBy("shard", "block")

        def every(n: int) -> Column:
            return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

        left = by_cell(rows, F.pmod(place, F.lit(shards)), every(blocks))
        return left.cogroup(by_cell(some_anchors, every(shards), F.pmod(place, F.lit(blocks))))

    def find_positives(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        cell = Cell(candidates, anchors, bits)

        def others(some, ids, found):
            c, a = np.nonzero(ids[:, None] != cell.anchor_ids[some])
            return cell.anchor_ids[some[a]], found[c, a].astype(np.int64), ids[c]

        return pa.table(dict(zip(("anchor_id", "score", "id"), cell.best(True, others, positives))))

    def find_negatives(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        cell = Cell(candidates, anchors, bits)
        positive_scores, counts = flat(anchors["positive_scores"].combine_chunks())
        positive_ids, _ = flat(anchors["positive_ids"].combine_chunks())
        start = np.cumsum(counts) - counts  # of each anchor's positives
        low, high = -(-lowest * positive_scores // 100), highest * positive_scores // 100

        def hard(some, ids, found):
            parts = []
            for k in range(counts[some].max()):
                having = np.flatnonzero(counts[some] > k)
                pairs = start[some[having]] + k
                c, a = np.nonzero((found[:, having] >= low[pairs]) & (found[:, having] <= high[pairs]))
                parts.append((pairs[a], found[c, having[a]].astype(np.int64), ids[c]))
            return [np.concatenate(columns) for columns in zip(*parts)]

        pairs, score, ids = cell.best(False, hard, negatives)
        anchor_of = np.repeat(cell.anchor_ids, counts)
        return pa.table({
            "anchor_id": anchor_of[pairs], "positive_id": positive_ids[pairs], "positive_score": positive_scores[pairs],
            "score": score, "id": ids,
        })

    def first(found: DataFrame, count: int, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)

    found = cells(anchors).applyInArrow(find_positives, "anchor_id long, score long, id long")
    chosen = first(found, positives, "anchor_id").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("chosen")
    )
    paired = anchors.join(chosen, "vec_id").select(
        "vec_id", "label", "planes", F.col("chosen.id").alias("positive_ids"), F.col("chosen.score").alias("positive_scores")
    )
    hard = cells(checkpointed(paired)).applyInArrow(
        find_negatives, "anchor_id long, positive_id long, positive_score long, score long, id long"
    )
    return first(hard, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
