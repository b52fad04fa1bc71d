"""SentencePiece encoding and decoding of texts of any length.

The encoder finds the segmentation into vocabulary pieces with the highest sum
of log-probabilities (Viterbi). It reads the text as a stream and keeps only the
scores and back pointers of the last few places, as many as the longest piece
has characters. As soon as all surviving paths pass through one boundary, the
ids before it are final and leave the window.

Pieces never continue over the start of a word, so every path meets there. A
word's ids therefore do not depend on its surroundings, and workers remember
the ids of the words that they have met.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"  # stands for a blank inside pieces
UNKNOWN_PENALTY = 10.0  # how far an unknown character scores below the worst piece
RUNS = re.compile(r" +[^ ]*")
REMEMBERED = 500_000  # words whose ids a worker keeps


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their ids and log-probabilities, and the ids of the 256 bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: tuple[int, ...]

    @staticmethod
    def load(path: str | None = None) -> Vocabulary:
        """Read a SentencePiece model with byte pieces.

        ``path`` defaults to piece_bpe_32k.model in the folder named by TOKENIZER_DIR.
        Scores of a unigram model are used as they are. The scores of a BPE model
        are negated merge ranks; by Zipf's law a piece's probability falls with its
        rank, so the logarithm of the rank takes their place.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        every = range(model.get_piece_size())
        byte_ids = tuple(i for i in every if model.is_byte(i))
        if len(byte_ids) != 256:
            raise ValueError("the model has no byte pieces, so not every text could be restored")
        normal = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        ids = {model.id_to_piece(i): i for i in normal}
        scores = {piece: model.get_score(i) for piece, i in ids.items()}
        if all(s <= 0 and s == int(s) for s in scores.values()):
            scores = {piece: -math.log(2.0 - s) for piece, s in scores.items()}
        return Vocabulary(ids, scores, byte_ids)

    def texts(self) -> list[bytes]:
        """The bytes that each id stands for."""
        table = [b""] * (max(*self.ids.values(), *self.byte_ids) + 1)
        for piece, i in self.ids.items():
            table[i] = piece.replace(SPACE, " ").encode()
        for value, i in enumerate(self.byte_ids):
            table[i] = bytes([value])
        return table


class StreamingViterbi:
    """Encodes a text front to back, holding only the scores and back pointers of a short window."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.longest = max(map(len, vocabulary.ids))
        self.unknown = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        # The score of each piece, and -inf for an opening of a longer piece that is none itself.
        self.table = {piece[:k]: -math.inf for piece in vocabulary.ids for k in range(1, len(piece))} | vocabulary.scores

    def encode(self, text: str) -> list[int]:
        """Ids of the segmentation with the best score; of equal ones, that with the longest last pieces."""
        get, unknown, longest, size = self.table.get, self.unknown, self.longest, len(text)
        ids: list[int] = []
        first, room = 0, 3 * longest  # where the window starts, and how many places may wait in it
        best = [0.0] + [-math.inf] * min(size, room + longest)
        back = [0] * len(best)
        for start in range(size):
            here = start - first
            if here >= room:
                agreed = self._agreed(best, back, here)
                if agreed:
                    self._commit(text[first : first + agreed], back, ids)
                    first, here = first + agreed, here - agreed
                    best, back = best[agreed:], [max(0, b - agreed) for b in back[agreed:]]
                else:
                    room *= 2
                missing = min(size - first, room + longest) + 1 - len(best)
                best += [-math.inf] * missing
                back += [0] * missing
            score, end = best[here], here + 1
            if score + unknown > best[end] and get(text[start], -math.inf) == -math.inf:
                best[end], back[end] = score + unknown, here
            for stop in range(start + 1, min(start + longest, size) + 1):
                found = get(text[start:stop])
                if found is None:
                    break
                if score + found > best[end]:
                    best[end], back[end] = score + found, here
                end += 1
        self._commit(text[first:], back, ids)
        return ids

    @staticmethod
    def _agreed(best: list[float], back: list[int], here: int) -> int:
        """The last boundary on all paths to the places reached from here on."""
        alive = {e for e in range(here, len(best)) if best[e] > -math.inf}
        while len(alive) > 1:
            last = max(alive)
            alive.remove(last)
            alive.add(back[last])
        return alive.pop()

    def _commit(self, window: str, back: list[int], ids: list[int]) -> None:
        """Append the ids of the best path through the window."""
        found: list[int] = []
        stop = len(window)
        while stop:
            piece = window[back[stop] : stop]
            known = self.vocabulary.ids.get(piece)
            found.extend([known] if known is not None else [self.vocabulary.byte_ids[b] for b in reversed(piece.encode())])
            stop = back[stop]
        ids.extend(reversed(found))


class Encoder:
    """Encodes whole texts, word by word, remembering the words it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.viterbi = StreamingViterbi(vocabulary)
        self.known: dict[str, bytes] = {}
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in vocabulary.ids)
        self.mark = [vocabulary.byte_ids[b] for b in SPACE.encode()]

    def packed(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers. A blank is put before the text, as the decoder expects."""
        if not text:
            return b""
        if not self.by_word:
            return self._pack(text)
        # Further blanks before a word stay with it, since pieces may hold several.
        words = [w[1:] for w in RUNS.findall(f" {text}")] if "  " in text or text[0] == " " else text.split(" ")
        get = self.known.get
        return b"".join([get(w) or self._learn(w) for w in words])

    def _learn(self, word: str) -> bytes:
        ids = self._pack(word)
        if len(self.known) < REMEMBERED and len(word) < 40:
            self.known[word] = ids
        return ids

    def _pack(self, text: str) -> bytes:
        # The character that stands for a blank is spelled in bytes where it occurs in a text itself.
        first, *others = f" {text}".split(SPACE)
        ids = self.viterbi.encode(first.replace(" ", SPACE))
        for other in others:
            ids += self.mark + self.viterbi.encode(other.replace(" ", SPACE))
        return array("i", ids).tobytes()


def decode(ids: Iterable[int], texts: list[bytes]) -> str:
    """The text of a list of ids; ``texts`` comes from ``Vocabulary.texts``."""
    return b"".join(map(texts.__getitem__, ids))[1:].decode(errors="replace")


def encode_texts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Ids of every text, with a check that they decode to it again.

    ``documents`` has doc_id and text; other columns are ignored. Returns doc_id, ids
    (array of int), n_ids and restored (the decoded ids equal the text). An empty
    text has no ids; a null text has null ids and counts as restored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)  # tens of thousands of pieces at most

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, texts = Encoder(shared.value), shared.value.texts()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):  # the ids take more room than the texts
                part = batch.slice(start, 256)
                rows = part.column(1).to_pylist()
                packed = [b"" if t is None else encoder.packed(t) for t in rows]
                ends = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
                values = np.frombuffer(b"".join(packed), np.int32)
                every = values.tolist()
                restored = [t is None or decode(every[a:b], texts) == t for t, a, b in zip(rows, ends, ends[1:])]
                missing = pa.array([t is None for t in rows])
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(values), mask=missing)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), ids, pa.array(np.diff(ends)), pa.array(restored)], names=["doc_id", "ids", "n_ids", "restored"]
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, ids array<int>, n_ids int, restored boolean")


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Texts of encoded documents: doc_id and text, from doc_id and ids. Null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = shared.value.texts()
        for batch in batches:
            rows = [None if ids is None else decode(ids, texts) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.string())], names=["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decoded, f"doc_id {kind}, text string")
