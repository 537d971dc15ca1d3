import itertools
import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_rows import documents
from subscope.llm.suffix_tree import DEPTH, SHORT, Level, _chances, fit_tree, score_texts, unigram_scores


def levels_of(tree):
    """All levels of the tree, those of the table put together from its parts."""
    levels, rows = list(tree.short), tree.table.collect()
    for k in range(len(levels), DEPTH + 1):
        found = [[np.concatenate([np.zeros(0, t), *(np.frombuffer(r[f], t) for r in rows if r.level == k)]) for f, t in pair] for pair in (
            (("contexts", np.uint64), ("rest", float)), (("windows", np.uint64), ("share", float)))]
        levels.append(Level(*(x[np.argsort(pair[0])] for pair in found for x in pair)))
    return levels


def test_probabilities_sum_to_one(spark, documents):
    levels = levels_of(fit_tree(documents(["ab ba abba"] * 40 + ["b"]), gain=1.0))
    assert len(levels[SHORT + 1].contexts)
    for level in levels:
        windows = (level.contexts[:, None] << np.uint64(8)) | np.arange(256, dtype=np.uint64)
        assert abs(_chances(levels, windows.ravel()).reshape(-1, 256).sum(axis=1) - 1).max(initial=0) < 1e-9


def expected_scores(training, texts, least, gain):
    """Scores by the definition, context by context."""
    lead = b"\n" * DEPTH
    symbols = lambda t: lead + " ".join(t.split()).encode() + b"\n"
    seen = defaultdict(Counter)
    for t in map(symbols, training):
        for i in range(DEPTH, len(t)):
            for k in range(DEPTH + 1):
                seen[t[i - k : i]][t[i]] += 1

    @cache
    def kept(context):
        n = seen.get(context, {})
        total = sum(n.values())
        return not context or total >= least and sum(m * math.log2(m / total / chance(context[1:], s)) for s, m in n.items()) >= gain

    @cache
    def chance(context, symbol):
        shorter = chance(context[1:], symbol) if context else 1 / 256
        n = seen.get(context, {})
        return (n.get(symbol, 0) + len(n) * shorter) / (sum(n.values()) + len(n)) if n and kept(context) else shorter

    return [sum(math.log10(chance(t[i - DEPTH : i], t[i])) for i in range(DEPTH, len(t))) for t in map(symbols, texts)]


def test_scores_equal_their_definition(spark, documents):
    rng = random.Random(5)
    texts = ["".join(rng.choice("aab ") for _ in range(200)) for _ in range(20)]
    texts += [" ".join(texts), "unseen", "bbbbbbbb abz", ""]
    for least, gain in ((2, 16.0), (5, 1.0)):
        tree = fit_tree(documents(texts[:20]), least=least, gain=gain)
        found = {r.doc_id: r.score for r in score_texts(documents(texts), tree).select("doc.doc_id", "score").collect()}
        assert [found[i] for i in range(len(texts))] == pytest.approx(expected_scores(texts[:20], texts, least, gain), rel=1e-5)


def test_contexts_stay_when_the_corpus_grows(spark, documents):
    rare, common = ["quetzal jumps"] * 8, "ab " * 1_200_000
    score = lambda texts: score_texts(documents(["quetzal jumps"]), fit_tree(documents(texts))).first().score
    # Only the first symbol and those after short contexts become rarer.
    assert score([*rare, common]) > score(rare) - 4


def test_both_scores_from_one_exchange(spark, documents):
    docs = documents(["the cat sat", None, "on the mat"] * 3)
    tree = fit_tree(docs, gain=1.0)
    both = unigram_scores(docs, F.lit(True), tree=tree).select("doc.doc_id", "score").collect()
    alone = {r.doc_id: r.score for r in score_texts(docs, tree).select("doc.doc_id", "score").collect()}
    assert {r.doc_id: r.score for r in both} == pytest.approx(alone)


def test_held_out_text_is_likelier_than_by_word_frequency(spark, documents):
    rng = random.Random(6)
    parts = ["".join(p) for p in itertools.product("bdgk", "aeiou")]
    text = lambda: " ".join("".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(120))
    docs = documents([text() for _ in range(300)])
    training = F.col("doc_id") % 10 != 0
    both = score_texts(unigram_scores(docs, training).select("doc.*", "base_score"), fit_tree(docs.where(training)))
    held = both.where("doc.doc_id % 10 = 0").agg(F.avg("score"), F.avg("doc.base_score")).first()
    assert held[0] > held[1]


def test_baseline_equals_its_definition(spark, documents):
    texts = [None, "", "The the THE cat", "a\tb  É é", "cat sat on the mat", "unseen words here"]
    rows = unigram_scores(documents(texts), F.col("doc_id") != 5).select("doc.doc_id", "n_tokens", "n_known", "train_tokens", "base_score").collect()
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    c = Counter(x for t in tokens[:5] for x in t)
    n, v = sum(c.values()), len(c)
    for r in rows:
        t = tokens[r.doc_id]
        want = sum(math.log10((c[x] + 0.1) / (n + 0.1 * (v + 1))) for x in t)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(c[x] > 0 for x in t), n)
        assert r.base_score == pytest.approx(want)


def test_empty_table(spark, documents):
    tree = fit_tree(documents([]))
    assert score_texts(documents([]), tree).count() == 0
    assert score_texts(documents([None, "a"]), tree).where("score < 0").count() == 2
    assert unigram_scores(documents([]), F.lit(True)).count() == 0
