"""Language-model scores from a probabilistic suffix tree.

The symbols are the bytes of a text's words in lower case, one space between
words and an end symbol after the last, so a text's probability is that of its
word sequence.  A context of up to :data:`DEPTH` symbols is kept if it occurs
often enough to be judged and its next symbols differ from those of the context
one symbol shorter.  The longest kept context at each place gives the next
symbol's probability, smoothed with that of the shorter ones.

What is often enough does not depend on the size of the corpus, so the tree
grows with it.  Contexts of up to :data:`SHORT` symbols go to every task.  All
longer ones stay in a table, dealt by their last symbols, and each chunk of
documents is answered with the probabilities of its own windows.  A window is a
symbol with the :data:`DEPTH` symbols before it, packed into a 64-bit value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope.llm import chunks
from subscope.llm.tables import materialise
from subscope.llm.words import mix, text_slices, words_of

DEPTH = 5
SHORT = 2
END = 0x0A  # never inside a word; also fills the context before a text
_END_KEY = np.uint64(END)
_LEVEL = "_part int, level int, contexts binary, rest binary, windows binary, share binary"


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The windows of all texts in order, and where each text's begin."""
    lead = bytes([END]) * DEPTH
    parts = [lead + b" ".join((t.as_buffer().to_pybytes() if t.is_valid else b"").lower().split()) + bytes([END]) for t in texts]
    symbols, begin = np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])
    packed = np.zeros(max(len(symbols) - DEPTH, 0), np.uint64)
    for i in range(DEPTH + 1):
        packed = packed << np.uint64(8) | symbols[i : i + len(packed)]
    real = np.ones(len(symbols), bool)
    real[(begin[:-1, None] + np.arange(DEPTH)).ravel()] = False
    return packed[real[DEPTH:]], begin - DEPTH * np.arange(len(begin))


def _shortened(windows: np.ndarray, depth: int) -> np.ndarray:
    """The windows with only the last ``depth`` symbols of their contexts."""
    return windows & np.uint64((1 << 8 * (depth + 1)) - 1)


def _dealt(name: str, bins: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row for each bin with its values of every column, in their order."""
    order = np.argsort(bins.astype(np.uint16) if bins.max(initial=0) < 1 << 16 else bins, kind="stable")
    bins = bins[order]
    first = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]][: len(bins)])
    spans = list(zip(first, [*first[1:], len(bins)]))
    packed = {k: pa.array([v[a:b].tobytes() for a, b in spans], pa.binary()) for k, v in ((k, v[order]) for k, v in columns.items())}
    return pa.table({name: pa.array(bins[first], pa.int32()), **packed})


def _ranges(windows: np.ndarray, n: int) -> np.ndarray:
    return (mix(windows) % np.uint64(n)).astype(np.int32)


def _parts(windows: np.ndarray, n: int) -> np.ndarray:
    """Windows whose contexts end in the same ``SHORT + 1`` symbols share a part,
    and with them every longer context that one of them can fall back on."""
    return _ranges(_shortened(windows >> np.uint64(8), SHORT), n)


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_buffer(), kind) for x in column)])


@dataclass
class Level:
    """Kept contexts of one length: ``rest`` is the weight that a context leaves
    to the shorter one, ``share`` what it adds for a symbol seen after it."""

    contexts: np.ndarray
    rest: np.ndarray
    windows: np.ndarray
    share: np.ndarray


@dataclass
class SuffixTree:
    """``short`` has the levels up to :data:`SHORT`; ``table`` has a row for
    each longer level of each of the ``parts``."""

    short: list[Level]
    table: DataFrame
    parts: int


def _chances(levels: list[Level], windows: np.ndarray) -> np.ndarray:
    """Probability of each window's symbol after its context."""
    found = np.full(len(windows), 1 / 256)
    for depth, level in enumerate(levels):
        mine = _shortened(windows, depth)
        rest = chunks.look_up(level.contexts, level.rest, mine >> np.uint64(8))
        found = np.where(rest > 0, chunks.look_up(level.windows, level.share, mine) + rest * found, found)
    return found


def _learn(levels: list[Level], windows: np.ndarray, counts: np.ndarray, depth: int, least: int, gain: float) -> list[Level]:
    """``levels`` and those up to ``depth`` that follow from the counts."""
    levels = list(levels)
    for k in range(len(levels), depth + 1):
        mine, n = chunks.count_keys([_shortened(windows, k)], [counts])
        context = mine >> np.uint64(8)
        contexts, first, kinds = np.unique(context, return_index=True, return_counts=True)
        if len(mine):
            total = np.add.reduceat(n, first)
            saved = np.add.reduceat(n * np.log2(n / np.repeat(total, kinds) / _chances(levels, mine)), first)
            kept = (total >= least) & (saved >= gain) | (k == 0)
            every = np.repeat(kept, kinds)
            share = n / np.repeat(total + kinds, kinds)
            levels.append(Level(contexts[kept], (kinds / (total + kinds))[kept], mine[every], share[every]))
        else:
            levels.append(Level(contexts, np.zeros(0), mine, np.zeros(0)))
    return levels


def fit_tree(docs: DataFrame, text: str = "text", least: int = 2, gain: float = 16.0) -> SuffixTree:
    """Train on all texts of ``docs``; a null text is an empty one.

    A context is kept if it occurs at least ``least`` times and its own
    next-symbol shares save at least ``gain`` bits over those of the shorter
    context.
    """
    n = chunks.by_chunk(docs, text)[1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [], [], 0
        for batch in batches:
            texts = batch.column(0)
            for a, b in text_slices(texts, 4 << 20):
                found, times = chunks.count_keys([_windows(texts.slice(a, b - a))[0]])
                keys.append(found)
                counts.append(times)
                held += len(found)
                if held > 4 << 20:
                    found, times = chunks.count_keys(keys, counts)
                    yield from _dealt("_range", _ranges(found, n), windows=found, counts=times).to_batches()
                    keys, counts, held = [], [], 0
        if keys:
            found, times = chunks.count_keys(keys, counts)
            yield from _dealt("_range", _ranges(found, n), windows=found, counts=times).to_batches()

    def add(table: pa.Table) -> pa.Table:
        found, times = chunks.count_keys([_joined(table.column("windows"), np.uint64)], [_joined(table.column("counts"), np.int64)])
        return _dealt("_part", _parts(found, n), windows=found, counts=times)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, times = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            more = _shortened(_joined(batch.column("windows"), np.uint64), SHORT)
            found, times = chunks.count_keys([found, more], [times, _joined(batch.column("counts"), np.int64)])
        yield pa.record_batch([found.astype(np.int64), times], names=["packed", "n"])

    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    counted = texts.mapInArrow(count, "_range int, windows binary, counts binary")
    counted = materialise(counted.groupBy("_range").applyInArrow(add, "_part int, windows binary, counts binary"), "contexts")
    # At most 256 to the power of SHORT + 1 rows, of any corpus.
    few = counted.select("windows", "counts").mapInArrow(shorten, "packed long, n long").groupBy("packed").agg(F.sum("n").alias("n")).toArrow()
    short = _learn([], few.column("packed").to_numpy().astype(np.uint64), few.column("n").to_numpy(), SHORT, least, gain)
    shared = docs.sparkSession.sparkContext.broadcast(short)

    def learn(table: pa.Table) -> pa.Table:
        found, times = _joined(table.column("windows"), np.uint64), _joined(table.column("counts"), np.int64)
        levels = _learn(shared.value, found, times, DEPTH, least, gain)[SHORT + 1 :]
        part = pa.array([table.column("_part")[0].as_py()] * len(levels), pa.int32())
        fields = ("contexts", "rest", "windows", "share")
        depth = pa.array(range(SHORT + 1, DEPTH + 1), pa.int32())
        return pa.table([part, depth, *(pa.array([getattr(x, f).tobytes() for x in levels], pa.binary()) for f in fields)], names=["_part", "level", *fields])

    return SuffixTree(short, materialise(counted.groupBy("_part").applyInArrow(learn, _LEVEL), "suffix-tree"), n)


def _answers(chunked: DataFrame, ranges: int, tree: SuffixTree, text: str) -> DataFrame:
    """``_chunk``, ``keys`` and ``counts``: the windows of each chunk and the
    log10 of their probabilities.

    A window that many chunks ask for meets the tree once.
    """
    shared, parts = chunked.sparkSession.sparkContext.broadcast(tree.short), tree.parts

    def ask(table: pa.Table) -> pa.Table:
        texts = chunks.field(table, text)
        found = chunks.count_keys([chunks.count_keys([_windows(texts.slice(a, b - a))[0]])[0] for a, b in text_slices(texts, 4 << 20)])[0]
        asked = _dealt("_range", _ranges(found, ranges), windows=found)
        return asked.append_column("_chunk", pa.array([table.column("_chunk")[0].as_py()] * len(asked), pa.int32()))

    def once(table: pa.Table) -> pa.Table:
        found = chunks.count_keys([_joined(table.column("windows"), np.uint64)])[0]
        dealt = _dealt("_part", _parts(found, parts), windows=found)
        return dealt.append_column("_range", pa.array([table.column("_range")[0].as_py()] * len(dealt), pa.int32()))

    def judge(asked: pa.Table, known: pa.Table) -> pa.Table:
        rows = sorted(known.to_pylist(), key=lambda r: r["level"])
        levels = [Level(*(np.frombuffer(r[f], k) for f, k in (("contexts", np.uint64), ("rest", float), ("windows", np.uint64), ("share", float)))) for r in rows]
        found = [np.log10(_chances([*shared.value, *levels], np.frombuffer(x.as_buffer(), np.uint64))).astype(np.float32) for x in asked.column("windows")]
        return pa.table({"_range": asked.column("_range"), "windows": asked.column("windows"), "log10": pa.array([x.tobytes() for x in found], pa.binary())})

    def reply(asked: pa.Table, judged: pa.Table) -> pa.Table:
        keys, log10 = _joined(judged.column("windows"), np.uint64), _joined(judged.column("log10"), np.float32)
        order = np.argsort(keys)
        keys, log10 = keys[order], log10[order]
        found = [chunks.look_up(keys, log10, np.frombuffer(x.as_buffer(), np.uint64)).tobytes() for x in asked.column("windows")]
        return pa.table({"_chunk": asked.column("_chunk"), "keys": asked.column("windows"), "counts": pa.array(found, pa.binary())})

    asked = chunked.groupBy("_chunk").applyInArrow(ask, "_range int, windows binary, _chunk int")
    judged = asked.groupBy("_range").applyInArrow(once, "_part int, windows binary, _range int")
    judged = judged.groupBy("_part").cogroup(tree.table.groupBy("_part")).applyInArrow(judge, "_range int, windows binary, log10 binary")
    return asked.groupBy("_range").cogroup(judged.groupBy("_range")).applyInArrow(reply, chunks.ANSWERS)


def _slots(windows: np.ndarray, bits: int) -> np.ndarray:
    return (windows * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)


def _score(texts: pa.Array, answers: pa.Table) -> np.ndarray:
    """log10 probability of each text."""
    keys, log10 = _joined(answers.column("keys"), np.uint64), _joined(answers.column("counts"), np.float32)
    order = np.argsort(keys)
    keys, log10, scores = keys[order], log10[order], [np.zeros(0)]
    # Most windows are found at their slot; only those whose slot another
    # window took are searched for.
    bits = len(keys).bit_length() + 3
    place = np.zeros(1 << bits, np.int32)
    place[_slots(keys, bits)] = np.arange(len(keys))
    for a, b in text_slices(texts):
        windows, begin = _windows(texts.slice(a, b - a))
        at = place[_slots(windows, bits)]
        missed = np.flatnonzero(keys[at] != windows)
        at[missed] = np.searchsorted(keys, windows[missed])
        total = np.r_[0.0, np.cumsum(log10[at], dtype=np.float64)]
        scores.append(total[begin[1:]] - total[begin[:-1]])
    return np.concatenate(scores)


def score_texts(docs: DataFrame, tree: SuffixTree, text: str = "text") -> DataFrame:
    """One row per input row: ``doc`` (the row itself) and ``score``, the log10
    probability of its text; a null text scores as an empty one."""
    chunked, n = chunks.by_chunk(docs, text)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        return pa.table({"doc": chunks.column(table, "doc"), "score": _score(chunks.field(table, text), answers)})

    return chunks.together(chunked, _answers(chunked, n, tree, text), score, chunks.rows_with(chunked, "score double"))


def unigram_scores(docs: DataFrame, training: Column, text: str = "text", added: float = 0.1, tree: SuffixTree | None = None) -> DataFrame:
    """The baseline without contexts: one row per input row with ``doc``,
    ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    Tokens are the words in lower case and an end; their log10 probabilities
    come from the counts in the rows where ``training`` holds, plus ``added``.
    With a ``tree``, ``score`` is the text's log10 probability under it, from
    the same exchange of the texts.
    """
    chunked, n = chunks.by_chunk(docs.withColumn("_training", F.coalesce(training, F.lit(False))), text)
    scored = tree is not None

    def count(table: pa.Table) -> pa.Table:
        texts, learnt = chunks.field(table, text), chunks.field(table, "_training").to_numpy(zero_copy_only=False).astype(np.int64)
        keys, counts = [np.array([_END_KEY])], [np.array([learnt.sum()])]
        for a, b in text_slices(texts):
            words = words_of(texts.slice(a, b - a), lower=True)
            keys.append(words.key)
            counts.append(learnt[a:b][words.text_of_word()])
        return chunks.entries(table.column("_chunk")[0].as_py(), *chunks.count_keys(keys, counts), n)

    def totals(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("keys")])
        counts = np.concatenate([np.frombuffer(x.as_buffer(), np.int32) for x in table.column("counts")])
        return pa.table({"tokens": [int(counts.sum(dtype=np.int64))], "kinds": [len(np.unique(keys[counts > 0]))]})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        of_tree = answers.column("of_tree")
        known, total = chunks.answered(answers.filter(pc.invert(of_tree)))
        texts = chunks.field(table, text)
        end = chunks.look_up(known, total, np.array([_END_KEY]))[0]
        tokens, seen, sums = [], [], []
        for a, b in text_slices(texts):
            words = words_of(texts.slice(a, b - a), lower=True)
            counts, of = chunks.look_up(known, total, words.key), words.text_of_word()
            tokens.append(np.diff(words.first) + 1)
            seen.append(np.bincount(of, weights=counts > 0, minlength=b - a).astype(np.int64) + int(end > 0))
            sums.append(np.bincount(of, weights=np.log10(counts + added), minlength=b - a) + np.log10(end + added))
        found = {"doc": chunks.column(table, "doc"), "n_tokens": np.concatenate(tokens), "n_known": np.concatenate(seen), "sum": np.concatenate(sums)}
        return pa.table(found | ({"score": _score(texts, answers.filter(of_tree))} if scored else {}))

    counted = chunked.groupBy("_chunk").applyInArrow(count, chunks.ENTRIES)
    answers = chunks.tally(counted, 1).withColumn("of_tree", F.lit(False))
    if scored:
        answers = answers.unionByName(_answers(chunked, n, tree, text).withColumn("of_tree", F.lit(True)))
    found = chunks.together(chunked, answers, score, chunks.rows_with(chunked, "n_tokens bigint, n_known bigint, sum double" + ", score double" * scored))
    corpus = counted.groupBy("_range").applyInArrow(totals, "tokens long, kinds long")
    corpus = corpus.select(F.struct(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"), F.coalesce(F.sum("kinds"), F.lit(0)).alias("kinds"))).scalar()
    found = found.withColumn("corpus", corpus)
    rest = F.log10(F.col("corpus.tokens") + added * (F.col("corpus.kinds") + 1))
    return found.select(
        F.col("doc").dropFields("_training").alias("doc"), "n_tokens", "n_known", F.col("corpus.tokens").alias("train_tokens"),
        (F.col("sum") - F.col("n_tokens") * rest).alias("base_score"), *["score"] * scored)
