"""Encode and decode text with the vocabulary of a SentencePiece model.

Encoding is a streaming Viterbi search for the piece sequence with the highest
total score. Only a window as long as the longest piece is kept. As soon as
the best paths to every position in the window run through one common
boundary, nothing that follows can change what lies before it, and the ids up
to there are committed. Memory stays bounded for a text of any length.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.common import corpus_table

SPACE = "▁"  # how model files write a space
MODEL_FILE = "piece_bpe_32k.model"
# Segments of up to MAX_SEGMENT characters are searched together, so many at a
# time, and remembered for the length of a task, so many at most.
MAX_SEGMENT = 48
TOGETHER = 10_000
MAX_REMEMBERED = 100_000


@dataclass
class Vocabulary:
    """Pieces, with plain spaces, by id and score, and the ids of the 256 byte pieces."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    longest: int = field(init=False)
    digest: str = field(init=False)

    def __post_init__(self):
        self.longest = max(map(len, self.ids), default=1)
        self.digest = hashlib.sha256(repr((self.ids, self.scores, self.byte_ids)).encode("utf-8", "replace")).hexdigest()
        self.bytes_of = {i: piece.encode() for piece, i in self.ids.items()}
        self.bytes_of |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        # A character without a piece is written as bytes, at a cost below any piece.
        self.byte_score = min(self.scores.values(), default=0.0) - 10.0


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model that has byte pieces; its size is fixed.

    Pieces made of several spaces are left out: the models give them a score
    that keeps them from ever being chosen.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids, scores, byte_ids = {}, {}, [0] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) and SPACE not in piece[1:]:
            piece = piece.replace(SPACE, " ")
            ids[piece], scores[piece] = i, model.get_score(i)
    return Vocabulary(ids, scores, byte_ids)


class PieceTable:
    """Hash table of all pieces and their beginnings, for lookups of many strings at once."""

    BITS = 20
    STEP = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, vocabulary: Vocabulary):
        beginnings = {piece[:n] for piece in vocabulary.ids for n in range(1, len(piece) + 1)}
        self.keys = np.zeros((1 << self.BITS) + 64, np.uint64)
        self.ids = np.full(len(self.keys), -1, np.int32)
        self.scores = np.full(len(self.keys), -np.inf)
        for beginning in sorted(beginnings):
            key = np.zeros(1, np.uint64)
            for code in map(ord, beginning):
                key = self.extended(key, np.uint64(code))
            slot = int(key[0] >> np.uint64(64 - self.BITS))
            while self.keys[slot]:
                slot += 1
            self.keys[slot] = key[0]
            if beginning in vocabulary.ids:
                self.ids[slot], self.scores[slot] = vocabulary.ids[beginning], vocabulary.scores[beginning]

    def extended(self, keys: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Keys of strings that are one character longer."""
        return (keys ^ (codes + np.uint64(1))) * self.STEP

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, or -1."""
        slots = (keys >> np.uint64(64 - self.BITS)).astype(np.int64)
        open_at = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != 0))
        while len(open_at):
            slots[open_at] += 1
            there = self.keys[slots[open_at]]
            open_at = open_at[(there != keys[open_at]) & (there != 0)]
        return np.where(self.keys[slots] == keys, slots, -1)


class StreamingEncoder:
    """Encoder that remembers the ids of short segments."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.table = PieceTable(vocabulary)
        self.remembered: dict[str, bytes] = {}

    def encode(self, text: str | None) -> np.ndarray:
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of some texts. As the models do, a space is put before the first word.

        No piece continues across a space, so a space is always a boundary that
        all paths share: each segment from one space to the next is searched on
        its own, and a segment seen before is not searched again.
        """
        known = self.remembered
        if len(known) > MAX_REMEMBERED:
            known.clear()
        split = [text.split(" ") if text else [] for text in texts]
        new = {segment for segments in split for segment in segments if segment not in known}
        long = {s: self._searched(s) for s in new if len(s) > MAX_SEGMENT}
        short = [s for s in new if len(s) <= MAX_SEGMENT]
        for start in range(0, len(short), TOGETHER):
            part = short[start : start + TOGETHER]
            known.update(zip(part, self._search_together(part)))
        find = {**known, **long}.__getitem__ if long else known.__getitem__
        return [np.frombuffer(b"".join(map(find, segments)), np.int32) for segments in split]

    def _searched(self, segment: str) -> bytes:
        return np.array([i for run in self.search(" " + segment) for i in run], np.int32).tobytes()

    def _search_together(self, segments: list[str]) -> list[bytes]:
        """:meth:`search` for many short segments at once, one character further in all of them at each step."""
        segments = [" " + s for s in segments]
        size = np.array([len(s) for s in segments])
        order = np.argsort(-size, kind="stable")
        size = size[order]
        codes = np.frombuffer("".join(segments[i] for i in order).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = codes.astype(np.uint64)
        start = np.cumsum(size) - size
        left = np.repeat(start + size, size) - np.arange(len(codes))
        longest = min(self.vocabulary.longest, int(size[0]))
        # slot[n - 1, i]: where the table has the n characters from position i on.
        slot = np.full((longest, len(codes)), -1, np.int32)
        alive, keys = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        for n in range(1, longest + 1):
            inside = left[alive] >= n
            alive, keys = alive[inside], keys[inside]
            keys = self.table.extended(keys, codes[alive + n - 1])
            found = self.table.find(keys)
            alive, keys, found = alive[found >= 0], keys[found >= 0], found[found >= 0]
            slot[n - 1, alive] = found
        score = np.where(slot >= 0, self.table.scores[slot], -np.inf)
        best = np.zeros((int(size[0]) + 1, len(size)))
        back = np.ones((int(size[0]) + 1, len(size)), np.int64)
        for end in range(1, int(size[0]) + 1):
            active = int(np.searchsorted(-size, -end, side="right"))
            top = best[end - 1, :active] + self.vocabulary.byte_score
            for n in range(min(end, longest), 0, -1):
                reached = best[end - n, :active] + score[n - 1, start[:active] + end - n]
                better = reached > top
                top = np.where(better, reached, top)
                back[end, :active][better] = n
            best[end, :active] = top
        ids = np.full((len(size), int(size[0])), -2, np.int32)
        rows, at = np.arange(len(size)), size.copy()
        while len(rows):
            n = back[at, rows]
            at = at - n
            ids[rows, at] = self.table.ids[slot[n - 1, start[rows] + at]]  # slot -1 has id -1
            rows, at = rows[at > 0], at[at > 0]
        by_bytes = (ids == -1).any(axis=1)
        flat = ids[ids != -2].tobytes()
        ends = np.cumsum((ids != -2).sum(axis=1)) * 4
        found_ids: list[bytes] = [b""] * len(segments)
        before = 0
        for i, end, slow in zip(order.tolist(), ends.tolist(), by_bytes.tolist()):
            # Characters without a piece are rare; their segments are searched singly.
            found_ids[i] = self._searched(segments[i][1:]) if slow else flat[before:end]
            before = end
        return found_ids

    def search(self, text: str) -> Iterator[list[int]]:
        """Committed runs of ids of the best segmentation, in order.

        Of equally good paths the one with the longer last piece wins.
        """
        scores, longest = self.vocabulary.scores, self.vocabulary.longest
        # best[i] and back[i] belong to position done + i; older positions are committed.
        done, best, back = 0, [0.0], [0]
        for end in range(1, len(text) + 1):
            top, origin = best[end - 1 - done] + self.vocabulary.byte_score, end - 1
            for start in range(max(done, end - longest), end):
                score = scores.get(text[start:end])
                if score is not None and best[start - done] + score > top:
                    top, origin = best[start - done] + score, start
            best.append(top)
            back.append(origin)
            if end - done >= 4 * longest:
                boundary = self._common_boundary(done, back, end)
                if boundary > done:
                    yield self._ids(text, done, boundary, back)
                    cut = boundary - done
                    done, best, back = boundary, best[cut:], back[cut:]
        if done < len(text):
            yield self._ids(text, done, len(text), back)

    def _common_boundary(self, done: int, back: list[int], end: int) -> int:
        """The last boundary shared by the best paths to every position that a piece can still start at."""
        alive = set(range(end - self.vocabulary.longest + 1, end + 1))
        while len(alive) > 1:
            last = max(alive)
            alive.remove(last)
            alive.add(max(back[last - done], done))
        return alive.pop()

    def _ids(self, text: str, start: int, end: int, back: list[int]) -> list[int]:
        ids: list[int] = []
        at = end
        while at > start:
            before = back[at - start]
            piece = self.vocabulary.ids.get(text[before:at])
            if piece is None:
                raw = text[before:at].encode("utf-8", "surrogatepass")
                ids += [self.vocabulary.byte_ids[b] for b in reversed(raw)]
            else:
                ids.append(piece)
            at = before
        return ids[::-1]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; exactly the encoded one."""
        return b"".join(map(self.vocabulary.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")[1:]


def encode(documents: DataFrame, vocabulary: Vocabulary, *keep: str) -> DataFrame:
    """The columns ``keep`` with ``ids``, ``n_ids`` and whether decoding gave the text back.

    A null text has null ids; an empty one has none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    rows = documents.select(*keep, F.col("text").alias("_text"))
    names = list(keep)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = StreamingEncoder(shared.value)
        for batch in batches:
            # A few texts at a time, so that the ids of a large batch are never held together.
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = part.column(len(names)).to_pylist()
                ids = encoder.encode_all(texts)
                exact = [text is None or encoder.decode(own) == text for text, own in zip(texts, ids)]
                ends = np.cumsum([0, *map(len, ids)]).tolist()
                offsets = [None if text is None else end for text, end in zip(texts, ends)]
                lists = pa.ListArray.from_arrays(pa.array([*offsets, ends[-1]], pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(names))]
                    + [lists, lists.value_lengths().cast(pa.int64()), pa.array(exact, pa.bool_())],
                    [*names, "ids", "n_ids", "exact"],
                )

    added = [
        T.StructField("ids", T.ArrayType(T.IntegerType())),
        T.StructField("n_ids", T.LongType()),
        T.StructField("exact", T.BooleanType()),
    ]
    schema = T.StructType([*rows.schema.fields[:-1], *added])
    return rows.mapInArrow(encoded, schema)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, decoded again as a check.

    The model file is looked for in the folder that TOKENIZER_DIR names.
    """
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return encode(corpus_table(spark, tables_dir, "documents", "doc_id", "text"), vocabulary, "doc_id")
