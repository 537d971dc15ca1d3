import random
import re

import numpy as np
import pytest

from corpus_rows import documents
from subscope.llm.components import components
from subscope.llm.ngram_join import PrefixTree, join_similar


def plain(rows, n=5):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + n]) for k in range(max(len(w) - n + 1, 1))} if w else set()
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return sorted((i, len(s), top(i)) for i, s in sets.items())


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_those_of_all_pairs(spark, documents, seed):
    rng = random.Random(seed)
    word = lambda: rng.choice("the of A a É é und".split()) + str(rng.randrange(60))
    texts = [None, "", " \n", "two words", "TWO words", "two", "a b c d e", "A b c d e", "a b c d f"]
    for _ in range(12):
        base = [word() for _ in range(rng.randrange(5, 160))]
        for _ in range(rng.randrange(1, 14)):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy[: rng.choice([len(copy), len(copy) * 9 // 10])]))
            if rng.random() < 0.3:
                base = copy  # versions drift apart
    line = " ".join(word() for _ in range(30))
    texts += [f"{line} {' '.join(word() for _ in range(rng.randrange(1, 30)))}" for _ in range(40)]
    got = sorted(tuple(r) for r in join_similar(documents(texts).select("doc_id", "text")).collect())
    assert got == plain(list(enumerate(texts)))


def test_comparison_along_the_tree():
    rng = np.random.default_rng(3)
    query = np.unique(rng.integers(0, 400, 90)).astype(np.uint64)
    others = []
    for _ in range(200):
        kept = query[rng.random(len(query)) > rng.random() * 0.3]
        others.append(np.unique(np.r_[kept, rng.integers(0, 400, rng.integers(0, 20)).astype(np.uint64)]))
    want = [i for i, o in enumerate(others) if 100 * len(np.intersect1d(query, o)) >= 80 * len(np.union1d(query, o))]
    assert sorted(PrefixTree([*others, query]).similar(200, 80)) == [*want, 200]


def test_components_of_a_chain_and_no_links(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (7, 7)], "a long, b long")
    got = {r.node: r.root for r in components(chain).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50}
    assert components(chain.limit(0)).count() == 0


def test_empty_table(spark, documents):
    assert join_similar(documents([])).count() == 0
