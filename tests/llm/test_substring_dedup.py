import random
import re
from collections import Counter

import pytest

from corpus_rows import documents
from subscope.llm.substring_dedup import remove_repeats


def plain(texts, length):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - length + 1) if seen[tuple(w[i : i + length])] > 1 for k in range(length)}
        out.append((" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return out


@pytest.mark.parametrize("length", [4, 5, 9, 35])
def test_equals_a_plain_count_of_all_windows(spark, documents, length):
    rng = random.Random(length)
    word = lambda: rng.choice(["a", "b", "é", "Word", "word", "x" * 50, " ", "日本"]) + str(rng.randrange(30))
    passages = [[word() for _ in range(rng.randrange(length - 2, 2 * length + 3))] for _ in range(8)]
    texts = [None, "", " \t\n ", "one", "same words " * 60]
    for _ in range(60):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            parts += [word() for _ in range(rng.randrange(0, 30))] + rng.choice([[], *passages])
        texts.append(rng.choice([" ", "\n", "\t "]).join(parts) + rng.choice(["", " ", "\n"]))
    texts += [texts[7], texts[7]]
    rows = remove_repeats(documents(texts), length=length).select("doc.doc_id", "kept_text", "n_words", "n_removed").collect()
    assert [tuple(r)[1:] for r in sorted(rows)] == plain(texts, length)


def test_empty_table_and_clashing_columns(spark, documents):
    assert remove_repeats(documents([])).count() == 0
    clash = spark.createDataFrame([(None, "a b", 5), (None, "a b", 5)], "doc_id long, text string, _chunk int")
    assert [tuple(r) for r in remove_repeats(clash, length=4).select("doc._chunk", "kept_text").collect()] == [(5, "a b")] * 2


@pytest.mark.parametrize("length", [4, 35])
def test_one_of_each_passage_stays(spark, documents, length):
    rng = random.Random(length)
    new = iter(range(10**6))
    fresh = lambda n: [f"w{next(new)}" for _ in range(n)]
    passages = [fresh(rng.randrange(length, 3 * length)) for _ in range(6)]
    # Fresh words part the passages, so that no window spans two of them.
    texts = [[x for _ in range(rng.randrange(1, 4)) for x in fresh(3) + rng.choice(passages)] + fresh(2) for _ in range(40)]
    texts += [passages[0], passages[0], fresh(2 * length)]
    rows = remove_repeats(documents([" ".join(t) for t in texts] + [None]), length=length, keep_first=True).collect()
    kept = {r.doc.doc_id: r.kept_text.split() for r in rows}
    assert Counter(x for t in kept.values() for x in t) == Counter({x for t in texts for x in t})
    assert sum(" ".join(passages[0]) in " ".join(t) for t in kept.values()) == 1
    assert all(r.n_removed == r.n_words - len(kept[r.doc.doc_id]) for r in rows) and kept[42] == texts[42]


def test_endless_repetition_shrinks_to_its_period(spark, documents):
    rows = remove_repeats(documents(["same words " * 60]), length=35, keep_first=True).collect()
    assert [(r.kept_text, r.n_removed) for r in rows] == [("same words", 118)]
