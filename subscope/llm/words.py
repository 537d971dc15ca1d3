"""Words of many texts at once, as numpy arrays.

A word is a maximal run of characters other than space and the controls
U+0009 to U+000D.  :func:`words_of` reads the UTF-8 buffer of an Arrow string
column directly, so a batch of documents costs a few passes of vectorised
arithmetic and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Spark SQL pattern of one word.
WORD = r"[^\x20\x09-\x0D]+"

# Texts are handled in pieces of about this many bytes, whatever the size of
# the Arrow batch they arrive in.
SLICE_BYTES = 1 << 20

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over the whole value (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``size`` of each."""
    if len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"][:size], _powers["down"][:size]


@dataclass
class Words:
    """The words of consecutive texts.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and
    ``end`` are byte offsets into ``data``; ``key`` is a 64-bit hash of the
    word's bytes.
    """

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text; a longer text stands alone."""
    offsets = _offsets(column)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end
        row = end


def _offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    raw = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1]
    return raw.astype(np.int64)


def words_of(column: pa.Array, lower: bool = False) -> Words:
    """The words of every text of an Arrow string column; a null text has none.

    ``lower`` turns A-Z into a-z first and leaves all other letters.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), np.zeros(1, np.int64), none, none, none.astype(np.uint64))
    offsets = _offsets(column)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = ~_SEPARATOR[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    start = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = inside[last]
    end = np.flatnonzero(ends) + 1
    up, down = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:-1], out=sums[1:])
    key = mix((sums[end] - sums[start]) * down[start])
    return Words(data, np.searchsorted(start, offsets), start, end, key)


def runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``length`` consecutive words within one text: the index of
    its first word and a 64-bit hash of the sequence."""
    n = len(words.key)
    if n < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(n)
    up, down = _power_table(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.key * up[:-1], out=sums[1:])
    at = np.flatnonzero(left >= length)
    return at, mix((sums[at + length] - sums[at]) * down[at])
