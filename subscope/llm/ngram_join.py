"""Exact join of documents by the Jaccard similarity of their word n-grams.

Two sets that share 80 % of their union miss few of each other's n-grams, so
their smallest n-grams in any common order overlap.  Three filters use this,
each exact:

1. every document names its smallest n-grams; one whose share of repeated
   n-grams is too small has no partner;
2. the sets that remain count how many of them hold each n-gram, and put the
   rarest first;
3. sets that share one of their first n-grams are compared.

Sets are compared along a prefix tree: sets that begin with the same n-grams
share a branch, what they have in common with another set is counted once, and a
branch ends when the n-grams left cannot reach the overlap that is needed.

Equal sets are one node of the graph, and sets that are already in one component
are not compared again: that could not change the result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm import chunks
from subscope.llm.components import components
from subscope.llm.tables import materialise
from subscope.llm.words import Words, mix, runs, text_slices, words_of

# Bytes of n-gram hashes that one part of a block holds.
GROUP_BYTES = 8 << 20

# N-grams in one node of the prefix tree.
STRIDE = 32


def _missing(size: int, percent: int) -> int:
    """How many of a set's n-grams a partner can lack."""
    return size - -(-percent * size // 100)


def gram_sets(words: Words, n: int) -> list[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a text with fewer than ``n``
    words is one sequence, and one without words has none."""
    at, key = runs(words, n)
    text = words.text_of_word()
    cuts = np.searchsorted(text[at], np.arange(len(words.first)))
    sets = [np.unique(key[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    count = np.diff(words.first)
    for size in range(1, n):
        short = np.flatnonzero(count == size)
        if len(short):
            at, key = runs(words, size)
            found = key[np.searchsorted(at, words.first[short])]
            for i, value in zip(short, mix(found + np.uint64(size))):
                sets[i] = np.array([value], np.uint64)
    return sets


class PrefixTree:
    """Sets of n-grams as a tree of their sorted sequences.

    A node holds :data:`STRIDE` n-grams and stands for all sets that begin with
    the same ones up to there, so what those sets share with a query is counted
    once.  ``levels`` has, per depth, the nodes' n-grams and parents, the
    largest and smallest set below each, and the sets that end there.
    """

    def __init__(self, sets: list[np.ndarray]) -> None:
        grams, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.sizes = np.array([len(s) for s in sets])
        self.codes = np.split(codes + 1, np.cumsum(self.sizes)[:-1])
        self.marks = np.zeros(len(grams) + 1, np.int32)
        self.levels = []
        inside, node = np.arange(len(sets)), np.zeros(len(sets), np.int64)
        while len(inside):
            begin = len(self.levels) * STRIDE
            names: dict[tuple[int, bytes], int] = {}
            parts, parents = [], []
            for i in inside:
                part = self.codes[i][begin : begin + STRIDE]
                name = names.setdefault((int(node[i]), part.tobytes()), len(names))
                if name == len(parts):
                    parts.append(np.pad(part, (0, STRIDE - len(part))))
                    parents.append(node[i])
                node[i] = name
            most, least = np.zeros(len(parts), np.int64), np.full(len(parts), 2**62)
            np.maximum.at(most, node[inside], self.sizes[inside])
            np.minimum.at(least, node[inside], self.sizes[inside])
            ended = self.sizes[inside] <= begin + STRIDE
            self.levels.append((np.array(parts), np.array(parents), most, least, inside[ended], node[inside[ended]]))
            inside = inside[~ended]

    def similar(self, query: int, percent: int) -> np.ndarray:
        """The sets whose intersection with set ``query`` is at least
        ``percent`` of their union, itself included.  A branch ends where the
        n-grams left below it cannot reach the overlap needed."""
        needed = lambda size: -(-percent * (self.sizes[query] + size) // (100 + percent))
        self.marks[self.codes[query]] = 1
        shared, found = np.zeros(1, np.int64), []
        for depth, (parts, parents, most, least, ended, node) in enumerate(self.levels, 1):
            before = shared[parents]
            live = np.flatnonzero(before >= 0)
            if not len(live):
                break
            shared = np.full(len(parts), -1)
            shared[live] = before[live] + self.marks[parts[live]].sum(axis=1)
            done = shared[node] >= needed(self.sizes[ended])
            found.append(ended[done])
            shared[shared + np.maximum(most - depth * STRIDE, 0) < needed(least)] = -1
        self.marks[self.codes[query]] = 0
        return np.concatenate(found)


def _spanning_links(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets; with two sides, only sets of
    different sides are compared."""
    tree, root, links = PrefixTree(sets), np.arange(len(sets)), []
    for i in range(len(sets)):
        if (root == root[i]).all():
            break
        for j in tree.similar(i, percent):
            if root[j] != root[i] and (side[j] != side[i] or not side.any()):
                root[root == root[j]] = root[i]
                links.append((i, int(j)))
    return links


def _links(firsts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all similar sets; ``firsts`` has the first
    n-grams of each set: ``gram``, ``node``.

    Sets that first n-grams connect form a block.  Small blocks share tasks; a
    large one is cut into parts, and every two parts meet in one task.
    """
    held = firsts.groupBy("gram").agg(F.min("node").alias("lead"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = materialise(firsts.join(held, "gram"), "shared-ngrams")
    blocks = components(shared.select(F.col("lead").alias("a"), F.col("node").alias("b")).distinct())
    rows = materialise(blocks.withColumnRenamed("root", "block").join(sets, "node"), "blocks")
    weight = rows.groupBy("block").agg(F.ceil(F.sum("size") * 8 / GROUP_BYTES).cast("int").alias("parts"))
    tasks = (rows.agg(F.sum("size")).first()[0] or 0) * 8 // GROUP_BYTES + 2 * firsts.sparkSession.sparkContext.defaultParallelism
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    rows = rows.join(weight, "block").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    rows = rows.withColumn("task", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("block"), F.lit(tasks))).otherwise(F.xxhash64("block")))

    def work(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("grams")]
        side = table.column("part").to_numpy() - table.column("low")[0].as_py()
        _, block = np.unique(table.column("block").to_numpy(zero_copy_only=False), return_inverse=True)
        order = np.argsort(block, kind="stable")
        links = []
        for mine in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
            found = _spanning_links([sets[i] for i in mine], side[mine], percent)
            links += [(mine[a], mine[b]) for a, b in found]
        ends = np.array(links, np.int64).reshape(-1, 2)
        nodes = table.column("node")
        return pa.table({"a": nodes.take(pa.array(ends[:, 0])), "b": nodes.take(pa.array(ends[:, 1]))})

    columns = rows.select("task", "parts", "low", "high", "part", "block", "node", "grams")
    return columns.groupBy("task", "parts", "low", "high").applyInArrow(work, "a binary, b binary")


def join_similar(docs: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key``, ``n_shingles`` (size of its set of word
    ``n``-grams) and ``component_id``, the smallest key that links lead to.

    Texts are compared with A-Z in lower case.  Two documents link when their
    intersection is at least ``percent`` of their union.  A text that is null or
    has no word links with nothing; rows that repeat a key are separate
    documents with that key.
    """
    chunked, count = chunks.by_chunk(docs.select(key, text), text)

    def documents(table: pa.Table) -> list[np.ndarray]:
        texts = chunks.field(table, text)
        return [s for a, b in text_slices(texts) for s in gram_sets(words_of(texts.slice(a, b - a), lower=True), n)]

    def name(table: pa.Table) -> pa.Table:
        smallest = [s[: 2 * _missing(len(s), percent) + 1] for s in documents(table)]
        return chunks.entries(table.column("_chunk")[0].as_py(), *chunks.count_keys(smallest), count)

    def sift(table: pa.Table, answers: pa.Table) -> pa.Table:
        repeated, _ = chunks.answered(answers)
        sizes, nodes, grams, seen = [], [], [], set()
        for found in documents(table):
            sizes.append(len(found))
            node = hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None
            nodes.append(node)
            smallest = found[: 2 * _missing(len(found), percent) + 1]
            # The smaller of two partners decides how many both name.
            least = _missing(-(-percent * len(found) // 100), percent) + 1
            candidate = node and node not in seen and chunks.among(repeated, smallest).sum() >= least
            grams.append(found.tobytes() if candidate else None)
            seen.add(node)
        return pa.table({"key": chunks.field(table, key), "size": pa.array(sizes, pa.int64()), "node": pa.array(nodes, pa.binary()), "grams": pa.array(grams, pa.binary())})

    repeated = chunks.tally(chunked.groupBy("_chunk").applyInArrow(name, chunks.ENTRIES))
    kind = docs.schema[key].dataType.simpleString()
    marked = materialise(chunks.together(chunked, repeated, sift, f"key {kind}, size long, node binary, grams binary"), "ngram-sets")

    sets = materialise(marked.where("grams IS NOT NULL").groupBy("node").agg(F.first("size").alias("size"), F.first("grams").alias("grams")), "candidates")
    parts = (sets.agg(F.sum("size")).first()[0] or 0) * 8 // chunks.CHUNK_BYTES + docs.sparkSession.sparkContext.defaultParallelism
    dealt = sets.withColumn("_chunk", F.pmod(F.xxhash64("node"), F.lit(parts)).cast("int"))

    def read(table: pa.Table) -> list[np.ndarray]:
        return [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("grams")]

    def holders(table: pa.Table) -> pa.Table:
        return chunks.entries(table.column("_chunk")[0].as_py(), *chunks.count_keys(read(table)), parts)

    def rarest(table: pa.Table, answers: pa.Table) -> pa.Table:
        known, total = chunks.answered(answers)
        nodes, firsts = [], []
        for node, grams in zip(table.column("node").to_pylist(), read(table)):
            held = chunks.look_up(known, total, grams)
            room = _missing(len(grams), percent) + 1 - int((held < 2).sum())
            if room > 0:
                order = np.lexsort((grams, held))[(held < 2).sum() :][:room]
                firsts.append(grams[order].view(np.int64))
                nodes += [node] * len(order)
        return pa.table({
            "gram": np.concatenate([np.zeros(0, np.int64), *firsts]),
            "node": pa.array(nodes, pa.binary()),
        })

    held = chunks.tally(dealt.groupBy("_chunk").applyInArrow(holders, chunks.ENTRIES))
    firsts = materialise(chunks.together(dealt, held, rarest, "gram long, node binary"), "first-ngrams")
    roots = components(_links(firsts, sets, percent))
    # Smallest key of each set, then of each component.
    keys = marked.where("node IS NOT NULL").groupBy("node").agg(F.min("key").alias("least"))
    keys = keys.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = keys.groupBy("root").agg(F.min("least").alias("component_id"))
    found = keys.join(least, "root").select("node", "component_id")
    return marked.join(found, "node", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))
