"""Spans of texts that look like secrets: passwords, access keys and other random strings.

Patterns find assignments of passwords and tokens, access key ids and long hexadecimal
runs. What they miss is found by how badly it compresses: a tokenizer's vocabulary spells
natural text, names and code with several characters per token, but random characters
with hardly more than one. Digests of the usual lengths and identifiers such as UUIDs
and plain numbers are as random, yet no secrets, so the test leaves them out.
"""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Name, pattern, the group whose length counts, and the least length that it must have.
PATTERNS = (
    ("assign", re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
    ), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
KINDS = (*(name for name, *_ in PATTERNS), "random")

DIGEST = re.compile(r"[0-9a-f]+|[0-9A-F]+")
DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)  # hexadecimal MD5, SHA-1 and the SHA-2 family
IDENTIFIER = re.compile(
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"  # UUID
    r"|[0-9+/_=-]+"  # numbers, dates and rules made of dashes
)
# How rank files of byte-level vocabularies split a text before they merge its bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPANS = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))
STRETCH = 400  # characters encoded at once, so that time grows in proportion to a run's length


@dataclass(frozen=True)
class Efficiency:
    """Runs of at least ``shortest`` characters are random below ``ratio`` characters per token."""

    shortest: int = 20
    ratio: float = 1.8


def load_encoding(path: str | None = None):
    """The tokenizer of a rank file; by default byte_bpe_50k.tiktoken in the folder named by TOKENIZER_DIR."""
    from tiktoken import Encoding

    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class Scanner:
    """Finds the secrets of one text after another."""

    def __init__(self, encoding, efficiency: Efficiency = Efficiency()):
        self.encoding, self.efficiency = encoding, efficiency
        self.runs = re.compile(rf"[A-Za-z0-9+/_=-]{{{efficiency.shortest},}}")

    def listed(self, text: str) -> list[tuple[int, int, int]]:
        """(start, place in KINDS, end) of what the patterns match, in that order."""
        return sorted(
            (m.start(), kind, m.end())
            for kind, (_, pattern, group, least) in enumerate(PATTERNS)
            for m in pattern.finditer(text)
            if m.end(group) - m.start(group) >= least
        )

    def characters_per_token(self, run: str) -> float:
        stretches = [run[i : i + STRETCH] for i in range(0, len(run), STRETCH)]
        return len(run) / sum(map(len, self.encoding.encode_ordinary_batch(stretches, num_threads=1)))

    def is_random(self, run: str) -> bool:
        if IDENTIFIER.fullmatch(run) or len(run) in DIGEST_LENGTHS and DIGEST.fullmatch(run):
            return False
        return self.characters_per_token(run) < self.efficiency.ratio

    def scan(self, text: str) -> list[tuple[int, int, int]]:
        """``listed`` with the random runs that touch none of its spans."""
        found = self.listed(text)
        starts, ends = [], []  # of the stretches that the spans cover together
        for start, _, end in found:
            if ends and start < ends[-1]:
                ends[-1] = max(end, ends[-1])
            else:
                starts.append(start)
                ends.append(end)
        added = []
        for run in self.runs.finditer(text):
            after = bisect_right(ends, run.start())
            if (after == len(ends) or starts[after] >= run.end()) and self.is_random(run.group()):
                added.append((run.start(), KINDS.index("random"), run.end()))
        return sorted(found + added)


def find_secrets(documents: DataFrame, ranks: str | None = None, efficiency: Efficiency = Efficiency()) -> DataFrame:
    """The secrets of every whole text.

    ``documents`` has doc_id and text; other columns are ignored. ``ranks`` is the path of a tiktoken rank file.
    Returns doc_id and ``spans``, an array of struct(kind, start, end) by start and then kind (in the order of
    ``KINDS``), in code points, ``end`` exclusive. Spans of the three patterns may overlap each other; one of kind
    ``random`` overlaps none. A null or empty text has no spans, and equal rows give equal results.
    """
    encoding = documents.sparkSession.sparkContext.broadcast(load_encoding(ranks))  # one vocabulary, some megabytes

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(encoding.value, efficiency)
        for batch in batches:
            spans = [
                [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in scanner.scan(text or "")]
                for text in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, SPANS)], names=["doc_id", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        scanned, f"doc_id {kind}, spans array<struct<kind:string,start:long,end:long>>"
    )
