"""Encoding and decoding with the pieces of a SentencePiece BPE model.

Distinct words are encoded, not documents.  Every substring of a word up to the
longest piece is joined with the piece table; the matches are the edges of the
word's lattice.  Folding them in order of merge rank gives the segmentation: an
edge replaces the two segments that it spans exactly.  The documents then look
their words up, chunk by chunk.
"""

from __future__ import annotations

import re
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count
from pathlib import Path
from zlib import compress, crc32, decompress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope.llm import chunks

SPACE = "▁"

# The fold keeps a word's boundaries as the bits of one long; longer words are
# merged where they are looked up.
LONGEST = 62

# Stands between packed words; a word that holds it is merged like a long one.
END = "\0"

# Marks the length of a word that pieces do not cover.
UNCOVERED = 128

# A word has many edges.  So many ranges of words keep those of one task small
# enough to be sorted and folded in memory.
RANGES_PER_CHUNK = 4

NORMAL, UNKNOWN, BYTE = 1, 2, 6  # kinds of pieces in a model file


def _fields(data: bytes) -> Iterator[tuple[int, object]]:
    """Field numbers and values of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            yield tag >> 3, data[at : at + size]
            at += size


@dataclass
class PieceModel:
    """``pieces`` maps text to (id, score); ``texts`` has every id's bytes."""

    pieces: dict[str, tuple[int, float]]
    texts: list[bytes]
    bytes_at: list[int]
    cut: re.Pattern

    def words(self, text: str) -> list[str]:
        """The parts of a text that are encoded on their own."""
        return self.cut.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def merge(self, word: str) -> list[tuple[int, int]]:
        """Segments of a long word: repeatedly join the neighbours that make
        the best piece, within stretches that no piece crosses."""
        parts, score = list(word), lambda a, b: self.pieces.get(a + b, (0, -np.inf))[1]
        scores = np.array([score(a, b) for a, b in zip(parts, parts[1:])] + [-np.inf])
        after = np.arange(1, len(parts) + 1)
        before = np.arange(-1, len(parts) - 1)
        while len(parts) > 1 and scores[at := int(scores.argmax())] > -np.inf:
            gone = after[at]
            parts[at] += parts[gone]
            scores[gone] = -np.inf
            after[at] = after[gone]
            if after[at] < len(parts):
                before[after[at]] = at
                scores[at] = score(parts[at], parts[after[at]])
            else:
                scores[at] = -np.inf
            if before[at] >= 0:
                scores[before[at]] = score(parts[before[at]], parts[at])
        found, at, begin = [], 0, 0
        while at < len(parts):
            if parts[at] in self.pieces:
                found.append((begin, self.pieces[parts[at]][0]))
            begin += len(parts[at])
            at = after[at]
        return found

    def ids(self, word: str, segments: list[tuple[int, int]]) -> np.ndarray:
        """Ids of a word's segments; characters without a piece become bytes."""
        out, at = [], 0
        for begin, piece in [*segments, (len(word), None)]:
            for byte in word[at:begin].encode():
                out.append(self.bytes_at[byte])
            if piece is not None:
                out.append(piece)
                at = begin + len(self.texts[piece].decode())
        return np.array(out, np.int32)


def read_model(path: str) -> PieceModel:
    """A BPE model with byte fallback and without text normalisation."""
    pieces, texts, bytes_at, rules, training = {}, [], [0] * 256, {}, {}
    for field, value in _fields(Path(path).read_bytes()):
        if field == 1:
            entry = dict(_fields(value))
            text, kind = entry[1].decode(), entry.get(3, NORMAL)
            if kind == NORMAL:
                pieces[text] = (len(texts), struct.unpack("<f", entry[2])[0])
            elif kind == BYTE:
                bytes_at[int(text[3:5], 16)] = len(texts)
            texts.append(text.encode() if kind == NORMAL else bytes([int(text[3:5], 16)]) if kind == BYTE else b"")
        elif field == 2:
            training = dict(_fields(value))
        elif field == 3:
            rules = dict(_fields(value))
    if training.get(3) != 2 or rules.get(2) or rules.get(4, 1) or not rules.get(3, 1) or not any(bytes_at):
        raise ValueError("the model must be BPE with byte fallback, a leading space and no normalisation")
    # Characters that no longer piece holds stand alone.
    inner = {c for p in pieces if len(p) > 1 for c in p}
    alone = "".join(c for c in "\n\r\t" if c not in inner)
    return PieceModel(pieces, texts, bytes_at, re.compile(f"[{alone}]|{SPACE}+[^{SPACE}{alone}]*|[^{SPACE}{alone}]+" if alone else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+"))


def lattice(words: DataFrame, model: PieceModel) -> DataFrame:
    """One row per edge: a row of ``words`` with the ``begin`` and ``end`` of a
    piece in its ``word``, and the ``rank`` in which that piece is merged."""
    longest = max(map(len, model.pieces))
    _, rank = np.unique([-score for _, score in model.pieces.values()], return_inverse=True)
    table = words.sparkSession.createDataFrame(pa.table({"piece": list(model.pieces), "rank": pa.array(rank, pa.int32())}))
    begins = words.select("*", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("begin"))
    ends = F.sequence(F.col("begin") + 1, F.least(F.col("begin") + longest, F.length("word")))
    spans = begins.select("*", F.explode(ends).alias("end"))
    edges = spans.withColumn("piece", F.substring(F.col("word"), F.col("begin") + 1, F.col("end") - F.col("begin"))).join(F.broadcast(table), "piece")
    return edges.select(*words.columns, F.col("begin").cast("byte").alias("begin"), F.col("end").cast("byte").alias("end"), "rank")


def fold(edges: pa.Table) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Segment the words of whole lattices: the words, the number of segments of
    each, none if pieces do not cover it, and the lengths of all segments."""
    coded = chunks.column(edges, "word").dictionary_encode()
    number = lambda values: values.to_numpy(zero_copy_only=False).astype(np.int64)
    begin, end, rank = (number(chunks.column(edges, name)) for name in ("begin", "end", "rank"))
    # Edges by word, then by rank, the leftmost first.
    key = np.sort(number(coded.indices) << 36 | rank << 12 | begin << 6 | end)
    word, begin, end = key >> 36, key >> 6 & 63, key & 63
    bit = lambda n: np.left_shift(np.int64(1), n)
    ends, inner = bit(begin) | bit(end), bit(end) - bit(begin + 1)
    size = number(pc.utf8_length(coded.dictionary))
    cuts = bit(size) | bit(size) - 1
    n = np.bincount(word, minlength=len(size))
    first, most = np.cumsum(n) - n, np.argsort(-n)
    for step in range(n.max(initial=0)):
        # The next edge of every word that has one.
        most = most[: np.searchsorted(-n[most], -step)]
        at, now = first[most] + step, cuts[most]
        gone = now & inner[at]
        joins = (now & ends[at] == ends[at]) & (gone != 0) & (gone & gone - 1 == 0)
        cuts[most] = np.where(joins, now & ~inner[at], now)
    now = cuts[word]
    # Every boundary but the last begins a segment if no character lacks a piece.
    key = np.sort((word << 12 | begin << 6 | end)[(now & ends == ends) & (now & inner == 0)])
    found = np.bincount(key >> 12, minlength=len(size))
    whole = found == np.bitwise_count(cuts) - 1
    return coded.dictionary.to_pylist(), np.where(whole, found, 0), ((key & 63) - (key >> 6 & 63))[whole[key >> 12]].astype(np.uint8)


@dataclass
class _Known:
    """Values of numbered words, end to end."""

    sizes: np.ndarray
    values: np.ndarray

    def __post_init__(self) -> None:
        self.begin = np.cumsum(self.sizes) - self.sizes

    def of(self, words: np.ndarray) -> np.ndarray:
        size = self.sizes[words]
        ends = np.cumsum(size)
        return self.values[np.repeat(self.begin[words] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


def encode(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """One row per input row: ``doc`` (the row itself) and ``ids``, those of the
    model for its whole text; none for a null or empty text.

    Each chunk of documents names its distinct words once, packed into one row
    per hash range of words.  A range's words are segmented where they meet, and
    each chunk gets the lengths of its words' pieces back, in the order in which
    it named the words.
    """
    packed = chunks.packed(docs, text)
    ranges = chunks.count_chunks(docs, text) * RANGES_PER_CHUNK

    id_of = {piece: i for piece, (i, _) in model.pieces.items()}

    def by_range(words: Iterable[str]) -> dict[int, list[str]]:
        """Words for the lattice, in the order given."""
        found: dict[int, list[str]] = {}
        for word in words:
            if len(word) <= LONGEST and END not in word:
                found.setdefault(crc32(word.encode()) % ranges, []).append(word)
        return found

    def distinct(packs: pa.Table) -> pa.Table:
        found: dict[str, None] = {}
        for value in chunks.unpack(packs).field(text):
            found.update(dict.fromkeys(model.words(value.as_py() or "")))
        asked = by_range(found)
        return pa.table({
            "_range": pa.array(list(asked), pa.int32()),
            "_chunk": pa.array([packs.column("_chunk")[0].as_py()] * len(asked), pa.int64()),
            "words": pa.array([END.join(words) for words in asked.values()], pa.string()),
        })

    def answer(asked: pa.Table, edges: pa.Table) -> pa.Table:
        words, sizes, lengths = fold(edges)
        place = {word: i for i, word in enumerate(words) if sizes[i]}
        # The last entry stands for all words that pieces do not cover.
        known = _Known(np.append(sizes, 1), np.append(lengths, np.uint8(0)))
        found = []
        for value in asked.column("words"):
            named = value.as_py().split(END)
            found.append(known.of(np.array([place.get(word, len(words)) for word in named])))
            found[-1][found[-1] == 0] = [UNCOVERED | len(word) for word in named if word not in place]
        return pa.table({
            "_chunk": asked.column("_chunk"),
            "_range": asked.column("_range"),
            "lengths": pa.array([compress(x.tobytes(), 1) for x in found], pa.binary()),
        })

    def look_up(packs: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(packs):  # answers to a chunk that was packed anew
            return pa.table({})
        rows = chunks.unpack(packs)
        number: dict[str, int] = defaultdict(count().__next__)
        texts = [np.fromiter(map(number.__getitem__, model.words(value.as_py() or "")), np.int32) for value in rows.field(text)]
        asked = by_range(number)
        named = [word for part in answers.column("_range").to_pylist() for word in asked[part]]
        lengths = np.frombuffer(b"".join(map(decompress, answers.column("lengths").to_pylist())), np.uint8)
        ends = np.cumsum(lengths & UNCOVERED - 1, dtype=np.int64)
        joined, begins = "".join(named), [0, *ends.tolist()]
        ids = np.fromiter((id_of.get(joined[a:b], 0) for a, b in zip(begins, begins[1:])), np.int32, len(ends))
        last = np.searchsorted(ends, np.cumsum(np.fromiter(map(len, named), np.int64, len(named))))
        covered = np.flatnonzero(lengths[last] < UNCOVERED)
        place = np.full(len(number), -1)
        place[np.fromiter(map(number.__getitem__, named), np.int64, len(named))[covered]] = covered
        # Long words, and those with characters that have no piece.
        rest, every = np.flatnonzero(place < 0), list(number)
        place[rest] = len(named) + np.arange(len(rest))
        merged = [model.ids(every[i], model.merge(every[i])) for i in rest]
        known = _Known(np.concatenate([np.diff(last, prepend=-1), np.array([len(x) for x in merged], np.int64)]), np.concatenate([ids, *merged]))
        values = [known.of(place[words]) for words in texts]
        ends = np.cumsum([0, *map(len, values)])
        return pa.table({"doc": rows, "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values)))})

    asked = packed.groupBy("_chunk").applyInArrow(distinct, "_range int, _chunk long, words string").repartition(ranges, "_range")
    words = asked.select(F.col("_range").alias("_part"), "_chunk", F.explode(F.split("words", r"\x00")).alias("word"))
    # As a chunk is asked for beside each word, both sides read the same columns
    # and Spark plans their exchange once.
    words = words.groupBy("_part", "word").agg(F.min("_chunk").alias("_chunk")).where("_chunk IS NOT NULL").drop("_chunk")
    answers = asked.groupBy("_range").cogroup(lattice(words, model).groupBy("_part")).applyInArrow(answer, "_chunk long, _range int, lengths binary")
    return chunks.together(packed, answers, look_up, chunks.rows_with(docs.select(F.struct("*").alias("doc")), "ids array<int>"))


def decode(ids: Column, model: PieceModel) -> Column:
    """The text of an array of ids; empty for no ids, null for null."""
    table = F.split(F.lit(",".join(t.hex() for t in (x.replace(SPACE.encode(), b" ") for x in model.texts))), ",")
    data = F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))
    return F.substring(F.decode(data, "utf-8"), 2, 2**31 - 1)
