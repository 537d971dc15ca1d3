"""Removal of passages that occur more than once in a corpus.

A window is ``length`` consecutive words of one document.  Every word covered
by a window whose word sequence also starts anywhere else, the same document
included, goes.  Windows are found level by level: sequences of a quarter of
the length are counted first, only repeated ones are extended to twice their
length and counted again, and the last level is the full window.

The first level does not count every position.  In each full window the short
sequence with the smallest hash is its anchor; equal windows have equal
anchors, so a repeated window always has a repeated anchor, and about one
position in fourteen is enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from subscope.llm import chunks
from subscope.llm.words import Words, runs, text_slices, words_of


def _slide(x: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """``pick`` over ``x[i:i + width]`` for every i, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        ahead = np.full(len(x), fill, np.uint64)
        ahead[:-step] = x[step:]
        x = pick(x, ahead)
        done += step
    return x


def _windows(words: Words, length: int) -> np.ndarray:
    """Hash of the sequence of ``length`` words at each word, 0 where the text
    ends sooner."""
    out = np.zeros(len(words.key), np.uint64)
    at, key = runs(words, length)
    out[at] = np.maximum(key, np.uint64(1))
    return out


def _anchors(words: Words, length: int, short: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all windows of ``length``."""
    key = _windows(words, short)
    if len(key) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    span = length - short + 1
    lowest = _slide(key, span, np.minimum, 0)
    inside = np.zeros(len(key), bool)
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(key))
    inside[left >= length] = True
    lowest = np.where(inside, lowest, np.uint64(0))
    best = _slide(lowest[::-1], span, np.maximum, 0)[::-1]
    at = np.flatnonzero((best == key) & (key > 0))
    return at, key[at]


def _spread(size: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in any of the ranges."""
    begin, end = np.clip(begin, 0, size), np.clip(end, 0, size)
    edges = np.bincount(begin, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(edges)[:size] > 0


def _extended(words: Words, length: int, short: int, repeated: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor, or each repeated one: its position and the hashes of the
    sequences of twice its length that begin and that end with it (0: none)."""
    at, key = _anchors(words, length, short)
    if repeated is not None:
        at = at[chunks.among(repeated, key)]
    double = _windows(words, 2 * short)
    text = words.text_of_word()
    before = np.maximum(at - short, 0)
    backward = np.where((at >= short) & (text[before] == text[at]), double[before], 0).astype(np.uint64)
    return at, double[at], backward


def _candidates(words: Words, length: int, short: int, twice: np.ndarray) -> np.ndarray:
    """Hashes of the windows whose anchor is still repeated at twice its length."""
    at, forward, backward = _extended(words, length, short)
    ahead = at[chunks.among(twice, forward)]
    behind = at[chunks.among(twice, backward)]
    # A window that holds the anchor's forward extension begins at most
    # length - 2 * short words before it; otherwise it holds the backward one.
    near = length - 2 * short
    held = _spread(len(words.key), ahead - near, ahead + 1) | _spread(len(words.key), behind - (length - short), behind - near)
    key = _windows(words, length)
    return key[held & (key > 0)]


def _kept_text(words: Words, gone: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The words left of each text, joined by one space, and how many went."""
    texts = len(words.first) - 1
    text = words.text_of_word()
    stay = np.flatnonzero(~gone)
    more = np.r_[text[stay][1:] == text[stay][:-1], False] if len(stay) else np.zeros(0, bool)
    data = words.data.copy()
    data[words.end[stay[more]]] = 0x20
    out = data[_spread(len(data), words.start[stay], words.end[stay] + more)]
    size = np.bincount(text[stay], weights=words.end[stay] - words.start[stay] + more, minlength=texts)
    offsets = np.r_[0, np.cumsum(size)].astype(np.int32)
    kept = pa.StringArray.from_buffers(texts, pa.py_buffer(offsets.tobytes()), pa.py_buffer(out.tobytes()))
    return kept, np.bincount(text[gone], minlength=texts)


def _later(keys: np.ndarray, repeated: np.ndarray, totals: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Positions of the windows whose words an earlier window has.

    The total of a repeated key is negative if no earlier chunk holds it;
    ``seen`` marks those already met in this chunk and is brought up to date.
    """
    at = np.flatnonzero(chunks.among(repeated, keys))
    which = np.searchsorted(repeated, keys[at])
    found, first = np.unique(which, return_index=True)
    new = first[(totals[found] < 0) & ~seen[found]]
    seen[found] = True
    return np.delete(at, new)


def remove_repeats(docs: DataFrame, text: str = "text", length: int = 35, keep_first: bool = False) -> DataFrame:
    """One row per input row: ``doc`` (the row itself), ``kept_text`` (the words
    left, joined by one space), ``n_words`` and ``n_removed``.

    A null text counts as empty; texts shorter than a window stay whole; rows
    that repeat are copies of each other and lose what they share.  ``length``
    is at least 4.

    With ``keep_first`` a window goes only if an earlier one has its words, so one
    of each passage stays; a text that repeats itself without a break shrinks to
    what it repeats.  Earlier is the smaller chunk, then the smaller text: reruns
    agree for one number of chunks, but for which of several equal texts is kept.
    """
    if length < 4:
        raise ValueError("a window has at least 4 words")
    chunked, n = chunks.by_chunk(docs, text)
    short = -(-length // 4)

    def slices(table: pa.Table):
        texts = chunks.field(table, text)
        for a, b in text_slices(texts):
            yield words_of(texts.slice(a, b - a))

    def named(table: pa.Table, keys: list[np.ndarray]) -> pa.Table:
        found, counts = chunks.count_keys(keys)
        return chunks.entries(table.column("_chunk")[0].as_py(), found, counts, n)

    def anchors(table: pa.Table) -> pa.Table:
        return named(table, [_anchors(w, length, short)[1] for w in slices(table)])

    def doubled(table: pa.Table, answers: pa.Table) -> pa.Table:
        repeated, _ = chunks.answered(answers)
        keys = []
        for w in slices(table):
            at, forward, backward = _extended(w, length, short, repeated)
            # Both extensions of neighbouring anchors can be one sequence at
            # one place: count each place once.
            place = np.unique(np.r_[at[forward > 0], at[backward > 0] - short])
            keys.append(_windows(w, 2 * short)[place])
        return named(table, keys)

    def windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        repeated, _ = chunks.answered(answers)
        return named(table, [_candidates(w, length, short, repeated) for w in slices(table)])

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        repeated, totals = chunks.answered(answers)
        kept, removed, total = [], [], []
        if keep_first:
            table = table.take(pc.sort_indices(chunks.field(table, text)))
            seen = np.zeros(len(repeated), bool)
        for w in slices(table):
            keys = _windows(w, length)
            at = _later(keys, repeated, totals, seen) if keep_first else np.flatnonzero(chunks.among(repeated, keys))
            texts, gone = _kept_text(w, _spread(len(w.key), at, at + length))
            kept.append(texts)
            removed.append(gone)
            total.append(np.diff(w.first))
        return pa.table({
            "doc": chunks.column(table, "doc"),
            "kept_text": pa.chunked_array(kept, pa.string()),
            "n_words": np.concatenate(total),
            "n_removed": np.concatenate(removed),
        })

    short_ones = chunks.tally(chunked.groupBy("_chunk").applyInArrow(anchors, chunks.ENTRIES))
    double_ones = chunks.tally(chunks.together(chunked, short_ones, doubled, chunks.ENTRIES))
    full_ones = chunks.tally(chunks.together(chunked, double_ones, windows, chunks.ENTRIES), mark_first=keep_first)
    return chunks.together(chunked, full_ones, remove, chunks.rows_with(chunked, "kept_text string, n_words bigint, n_removed bigint"))
