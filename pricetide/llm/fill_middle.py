"""Fill-in-the-middle form of training texts, and the way back.

A text is cut into prefix, middle and suffix at two line ends and its segments are put
into another order, so that a model learns to write the middle from what surrounds it.

Each text is worked on in one buffer. The three sentinels are inserted before their
segments while these still stand in text order. Then one rotation exchanges two
neighbouring blocks: reversing each block and then both together swaps them in place.
A rotation is undone by rotating by the other block's length, so the text comes back
byte for byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE = 256  # texts whose results wait together: they take as much room again as the texts


@dataclass(frozen=True)
class Settings:
    """Sentinels, the seed of all choices and two rates in percent.

    ``transformed`` is the share of texts that are rearranged at all, ``suffix_first``
    the share of those whose suffix comes first (form ``spm``, else ``psm``).
    """

    prefix: bytes = b"<P>"
    suffix: bytes = b"<S>"
    middle: bytes = b"<M>"
    seed: int = 7
    transformed: int = 100
    suffix_first: int = 50

    def sentinels(self) -> tuple[bytes, bytes, bytes]:
        return self.prefix, self.suffix, self.middle


def rotate(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the blocks ``start:middle`` and ``middle:end`` of ``buffer`` in place."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def line_cuts(text: bytes) -> np.ndarray:
    """The places where a text can be cut: its start and the end of each line."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    last = [] if len(ends) and ends[-1] == len(text) or not text else [len(text)]
    return np.concatenate(([0], ends, last)).astype(np.int64)


def characters(text: bytes) -> int:
    """Code points of UTF-8 text."""
    return len(text) - int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80))


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four pseudo-random 32-bit numbers that depend on the seed and the id only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearrange(text: bytes, doc_id: int | None, settings: Settings) -> tuple[int, str, int | None, int | None, bytes]:
    """Lines, form, characters of prefix and middle, and the new text of one document."""
    cuts = line_cuts(text)
    h = draws(doc_id, settings.seed)
    if not text or any(s in text for s in settings.sentinels()) or h[2] % 100 >= settings.transformed:
        return len(cuts) - 1, "plain", None, None, text
    first, second = sorted(int(cuts[x % len(cuts)]) for x in h[:2])
    buffer = bytearray(text)
    for place, sentinel in ((second, settings.suffix), (first, settings.middle), (0, settings.prefix)):
        buffer[place:place] = sentinel
    middle = len(settings.prefix) + first
    suffix = len(settings.prefix) + len(settings.middle) + second
    form = "spm" if h[3] % 100 < settings.suffix_first else "psm"
    rotate(buffer, 0 if form == "spm" else middle, suffix, len(buffer))
    return len(cuts) - 1, form, characters(text[:first]), characters(text[first:second]), bytes(buffer)


def restore(output: bytes, form: str, settings: Settings) -> bytes:
    """The text that ``rearrange`` was given, from its output and form."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    prefix, suffix, middle = (output.index(s) for s in settings.sentinels())
    if form == "spm":
        rotate(buffer, 0, prefix, len(buffer))
        middle -= prefix
        suffix = len(buffer) - prefix
    else:
        rotate(buffer, suffix, middle, len(buffer))
        middle, suffix = suffix, suffix + len(buffer) - middle
    for place, sentinel in ((suffix, settings.suffix), (middle, settings.middle), (0, settings.prefix)):
        del buffer[place : place + len(sentinel)]
    return bytes(buffer)


def to_fill_middle(documents: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Every text with a middle to fill in.

    ``documents`` has doc_id and text; other columns are ignored. Returns doc_id, n (lines),
    form (``psm``, ``spm`` or ``plain``), prefix_chars and middle_chars (null if plain)
    and output. A null text counts as empty. Empty texts and texts that hold a
    sentinel stay as they are, with the form ``plain``. A text of one line may have empty
    segments. Equal rows, and rows with the same id and text, give equal results; a null id
    has draws of its own.
    """

    def transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                ids, texts = part.column(0), part.column(1).to_pylist()
                made = [rearrange(t, i, settings) for t, i in zip(texts, ids.to_pylist())]
                n, form, prefix, middle, output = zip(*made)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                     pa.array(middle, pa.int64()), pa.array(output, pa.binary())],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output binary"
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(transformed, schema).withColumn("output", F.col("output").cast("string"))


def from_fill_middle(rearranged: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``rearranged``, a result of ``to_fill_middle``, with the column ``restored``: the original text."""

    @F.pandas_udf("binary")
    def restored(output, form):
        return output.combine(form, lambda o, f: restore(o, f, settings))

    return rearranged.withColumn("restored", restored(F.col("output").cast("binary"), "form").cast("string"))
