"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles. Min-max hashing keeps both the
smallest and the largest value of the set under each hash function, so a
signature of 2h values costs h evaluations per shingle; either kind agrees
between two sets with the probability of their Jaccard similarity. Signatures
are cut into bands, documents that share a band are candidates, and every link
is confirmed on the full sets.

Groups of any size are handled without listing their pairs. Documents with equal
sets are one class. Classes of a shared band are first compared with one of them,
the head. That settles every band whose classes then belong to one component.
The others are cut into parts of bounded size, and each two parts meet in a task
that compares what is not connected yet and gives out only the links that connect
it. No link between different texts is lost: a pair is skipped only if its two
documents are connected already.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.exprs import let
from pricetide.llm.arrays import flat
from pricetide.llm.text import ascii_lower, words
from pricetide.session import checkpointed

BANDS, ROWS = 32, 5  # two sets at a similarity of 0.8 share no band with a chance of 3 in a million
PART = 400_000  # shingles in a part of a band, about
_CHUNK = 1 << 18  # shingles hashed at a time, to stay within the processor's cache
_SIGNATURE = "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>"


def shingles(text: Column, size: int) -> Column:
    """Distinct hashes of the runs of ``size`` words, A to Z lower-cased.

    A text of fewer words has one shingle, its whole sequence; one without words
    has none.
    """
    def runs(h: Column) -> Column:
        every = F.transform(F.sequence(F.lit(0), F.size(h) - size), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(size)]))
        return F.when(F.size(h) == 0, h).when(F.size(h) < size, F.array(F.xxhash64(h))).otherwise(F.array_distinct(every))

    return let(F.transform(words(ascii_lower(text)), lambda w: F.xxhash64(w)), runs)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(11)
    values = BANDS * ROWS
    factors = rng.integers(0, 1 << 63, values // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = rng.integers(0, 1 << 63, values // 2, dtype=np.uint64)
    mixers = rng.integers(0, 1 << 63, values, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        hashes, counts = flat(batch.column(1))
        hashes, counts = hashes.view(np.uint64), counts.astype(np.int64)
        full = np.flatnonzero(counts)
        prints = np.zeros((2, len(counts)), np.uint64)
        signature = np.zeros((len(full), values), np.uint64)
        starts, sizes = (np.cumsum(counts) - counts)[full], counts[full]
        done = 0
        while done < len(full):
            upto = max(done + 1, int(np.searchsorted(starts, starts[done] + _CHUNK)))
            part = hashes[starts[done] : starts[upto - 1] + sizes[upto - 1]]
            at = starts[done:upto] - starts[done]
            prints[0, full[done:upto]] = np.bitwise_xor.reduceat(part, at)
            for k in range(values // 2):
                mixed = (part ^ shifts[k]) * factors[k]
                signature[done:upto, 2 * k] = np.minimum.reduceat(mixed, at)
                signature[done:upto, 2 * k + 1] = np.maximum.reduceat(mixed, at)
                if k == 0:
                    prints[1, full[done:upto]] = np.bitwise_xor.reduceat(mixed ^ (mixed >> np.uint64(31)), at)
            done = upto
        # A band is the mixed sum of its values; each place has a factor of its own, so bands never meet by place.
        spread = (signature ^ (signature >> np.uint64(29))) * mixers
        bands = np.add.reduceat(spread ^ (spread >> np.uint64(32)), np.arange(0, values, ROWS), axis=1)
        lengths = np.zeros(len(counts), np.int32)
        lengths[full] = BANDS
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(counts),
                pa.array(prints[0].view(np.int64)),
                pa.array(prints[1].view(np.int64)),
                pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(bands.ravel().view(np.int64))
                ),
            ],
            names=["doc_id", "n_shingles", "print_a", "print_b", "bands"],
        )


def connected(edges: DataFrame) -> DataFrame:
    """Components of a graph: one row (id, label) per node of ``edges`` (a, b).

    The label is the smallest id reachable. Labels travel along edges and then
    jump to the label of their label, so long chains close in few steps.
    """
    both = checkpointed(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("id"), F.least("a", "low").alias("label"))
    while True:
        near = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("label").alias("low"))
        hooked = labels.join(near, F.col("id") == F.col("a")).select("id", F.least("label", "low").alias("next"), "label")
        roots = hooked.select(F.col("id").alias("root"), F.col("next").alias("root_label"))
        jumped = checkpointed(
            hooked.join(roots, F.col("next") == F.col("root")).select("id", F.col("root_label").alias("next"), "label")
        )
        labels = jumped.select("id", F.col("next").alias("label"))
        if jumped.filter(F.col("next") != F.col("label")).isEmpty():
            return labels


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have at least ``percent`` % of their union in common."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    # Sets whose sizes differ too much need no comparison.
    near = F.least(F.size("x"), F.size("y")) * 100 >= F.greatest(F.size("x"), F.size("y")) * percent
    return (
        pairs.join(left, "a").join(right, "b").filter(near)
        .select("a", "b", shared.alias("shared"), (F.size("x") + F.size("y")).alias("total"))
        .filter(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent)
        .select("a", "b")
    )


def _relabel(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` (band, id, label) with the components joined by ``links`` between labels."""
    merged = connected(links).select(F.col("id").alias("label"), F.col("label").alias("merged"))
    return members.join(merged, "label", "left").select("band", "id", F.coalesce("merged", "label").alias("label"))


def _open(members: DataFrame) -> DataFrame:
    """The rows of bands that still hold more than one component."""
    mixed = members.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    return members.join(mixed.filter("low < high").select("band"), "band")


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links between the members of two parts of a band, as far as they connect labels.

    Each row holds both parts; the second is null where a part meets itself.
    """
    for batch in batches:
        found: list[tuple[int, int, int, int]] = []
        for row in range(batch.num_rows):
            parts = [batch.column(c)[row].values for c in (0, 1) if batch.column(c)[row].is_valid]
            members = pa.concat_arrays(parts)
            ids, labels = (members.field(c).to_numpy() for c in (0, 1))
            values, sizes = flat(members.field(2))
            codes = np.unique(values, return_inverse=True)[1]
            ends = np.cumsum(sizes)
            starts, marked = ends - sizes, np.zeros(len(codes) + 1, np.int32)
            names, counts = np.unique(labels, return_counts=True)
            root = dict(zip(names.tolist(), names.tolist()))

            def top(label: int) -> int:
                while root[label] != label:
                    label = root[label]
                return label

            # Every pair with different labels has a member outside the most common one.
            split = len(parts[0])
            for x in np.flatnonzero(labels != names[counts.argmax()]):
                own = codes[starts[x] : ends[x]]
                marked[own] = 1
                # Two parts compare across; members of the same part meet where it is alone.
                low, high = (0, len(ids)) if len(parts) == 1 else (split, len(ids)) if x < split else (0, split)
                shared = np.add.reduceat(marked[codes[starts[low] : ends[high - 1]]], starts[low:high] - starts[low])
                marked[own] = 0
                for y in low + np.flatnonzero(shared * 100 >= (sizes[low:high] + sizes[x] - shared) * percent):
                    a, b = top(int(labels[x])), top(int(labels[y]))
                    if a != b:
                        root[max(a, b)] = min(a, b)
                        found.append((int(ids[x]), int(ids[y]), int(labels[x]), int(labels[y])))
        columns = zip(*found) if found else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["a", "b", "la", "lb"])


def compare_parts(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links (a, b) that connect all similar members (band, id, label) of each band.

    Parts hold 32-bit forms of the shingles; the links found with them are confirmed on the sets.
    """
    short = sets.select("id", F.transform("shingles", lambda s: F.shiftright(s, 32).cast("int")).alias("shingles"))
    held = members.join(short, "id")
    sizes = held.groupBy("band").agg(F.ceil(F.sum(F.size("shingles")) / PART).cast("int").alias("parts"))
    part = F.pmod(F.hash("id"), F.col("parts")).alias("part")
    parts = checkpointed(
        held.join(sizes, "band").groupBy("band", "parts", part)
        .agg(F.collect_list(F.struct("id", "label", "shingles")).alias("members"))
    )
    several = parts.filter("parts > 1")
    left, right = several.alias("l"), several.alias("r")
    across = left.join(right, (F.col("l.band") == F.col("r.band")) & (F.col("l.part") < F.col("r.part")))
    meetings = parts.select("members", F.lit(None).cast(parts.schema["members"].dataType).alias("others")).union(
        across.select("l.members", "r.members")
    )
    links = meetings.mapInArrow(lambda batches: _compare(batches, percent), "a long, b long, la long, lb long")
    return confirmed(links.select("a", "b").distinct(), sets, percent)


def link_classes(members: DataFrame, sets: DataFrame, percent: int) -> list[DataFrame]:
    """Confirmed links that connect all similar classes sharing a band.

    ``members`` has (band, id), ``sets`` (id, shingles). Each class is compared with the one head
    (smallest id of a band) that it meets in most bands, then with the heads of the bands still
    open, and at last with all members of these.
    """
    heads = checkpointed(members.groupBy("band").agg(F.min("id").alias("head")))
    met = members.join(heads, "band").filter("id > head").groupBy("id", "head").count()
    pairs = met.groupBy("id").agg(F.max(F.struct("count", -F.col("head"))).alias("m")).select(
        F.col("id").alias("a"), (-F.col("m.col2")).alias("b")
    )
    links = checkpointed(confirmed(pairs, sets, percent))
    found = [links]
    members = checkpointed(_open(_relabel(members.withColumn("label", F.col("id")), links)))
    others = members.join(heads, "band").select(F.col("id").alias("a"), F.col("head").alias("b"), F.col("label").alias("la"))
    head_labels = members.select(F.col("id").alias("b"), F.col("label").alias("lb")).distinct()
    pairs = others.distinct().join(head_labels, "b").filter("la != lb").select("a", "b", "la", "lb")
    links = checkpointed(confirmed(pairs.select("a", "b"), sets, percent).join(pairs, ["a", "b"]))
    found.append(links.select("a", "b"))
    members = _relabel(members, links.select(F.col("la").alias("a"), F.col("lb").alias("b")))
    # A band of two has been compared in full.
    larger = members.groupBy("band").count().filter("count > 2").select("band")
    members = checkpointed(_open(members.join(larger, "band")))
    found.append(checkpointed(compare_parts(members, sets, percent)))
    return found


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Component of near-duplicates of every document.

    ``documents`` has doc_id (long) and text; other columns are ignored. Returns
    one row per input row: doc_id, n_shingles, component_id (smallest doc_id
    reachable over links, itself included) and kept (doc_id = component_id).
    Documents are linked if their sets have at least ``percent`` % of their union in
    common. A null or blank text has no shingles and is linked with nothing. Rows
    that repeat a doc_id count as versions of one document and share its component. A
    row without a doc_id links nothing and is not kept; its component_id is that of the
    documents with an equal set, or null if there are none.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = checkpointed(
        texts.select("doc_id", shingles(F.col("text"), shingle_words).alias("shingles")).mapInArrow(_signatures, _SIGNATURE)
    )
    prints = ["n_shingles", "print_a", "print_b"]
    classes = rows.filter("n_shingles > 0 and doc_id is not null").groupBy(*prints).agg(F.min(F.struct("doc_id", "bands")).alias("c"))
    members = classes.select(F.explode("c.bands").alias("band"), F.col("c.doc_id").alias("id"))
    shared = members.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    members = checkpointed(members.join(shared.select("band"), "band"))
    ids = members.select(F.col("id").alias("doc_id")).distinct()
    sets = checkpointed(
        texts.join(ids, "doc_id", "left_semi").select(
            F.col("doc_id").alias("id"), shingles(F.col("text"), shingle_words).alias("shingles")
        )
    )
    links = reduce(DataFrame.union, link_classes(members, sets, percent))
    labels = connected(links).select(F.col("id").alias("class_id"), "label")
    ids_of = classes.select(*prints, F.col("c.doc_id").alias("class_id"))
    placed = rows.select("doc_id", *prints).join(ids_of, prints, "left").join(labels, "class_id", "left")
    own = F.coalesce("label", "class_id", "doc_id")
    kept = F.coalesce(F.col("doc_id") == own, F.lit(False))
    return placed.select("doc_id", "n_shingles", own.alias("component_id"), kept.alias("kept"))


def deduplicated(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near-duplicates: of each component the smallest doc_id stays.

    Of rows that repeat this id one stays, whichever; rows without an id go.
    """
    kept = near_duplicates(documents, shingle_words, percent).filter("kept").select("doc_id").distinct()
    return documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
