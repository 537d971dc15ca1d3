import os
import random

import pytest

import corpus_pipeline as stages
from corpus_pipeline import keep_one_of_near_copies
from corpus_rows import documents
from subscope.llm import pieces

# Made-up languages of 400 words each.
WORDS = {name: ["".join(random.Random(f"{name}{i}").choices(letters, k=7)) for i in range(400)] for name, letters in (("ka", "aikmorstu"), ("el", "bdefghlnrw"))}


def sentence(rng, lang, n=80):
    return " ".join(rng.choices(WORDS[lang], k=n))


def test_known_languages_stay_and_take_their_name(spark, documents):
    # One document has a wrong label and two have no letters.
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang), lang, "s") for i, lang in enumerate(["ka", "el"] * 40)]
    rows += [(100, sentence(rng, "ka", 5000), "el", None), (101, "12 34 !", "ka", "s"), (102, None, None, None)]
    docs = documents(rows)
    kept = stages.keep_known_languages(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang, r.text) for r in kept) == [(i, "ka" if i == 100 else lang, text) for i, text, lang, _ in rows[:-2]]
    assert list(kept[0].asDict()) == docs.columns


def test_a_shared_passage_stays_in_one_document(spark, documents):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    shared, clean = words("p", 60), "two  spaces\n" + words("c", 50)
    rows = [(1, f"{words('a', 9)} {shared}", "en", "s"), (2, f"{shared} {words('b', 9)}", "en", "s"), (3, clean, "en", "s"), (4, None, "en", "s")]
    docs = documents(rows)
    kept = {r.doc_id: r for r in stages.drop_repeated_passages(spark, docs, "").collect()}
    assert set(kept) == {1, 2, 3} and kept[3].text == clean
    assert sum(shared in r.text for r in kept.values()) == 1
    assert words("a", 9) in kept[1].text and words("b", 9) in kept[2].text
    assert all(r.n_chars == len(r.text) for r in kept.values())


def test_the_mix_is_half_as_large_again(spark, documents):
    docs = documents([(i, f"text {i} with five words", "en", ["a", "b", None][i % 3]) for i in range(300)])
    mixed = stages.mix_to_weights(spark, docs, "").collect()
    assert list(mixed[0].asDict()) == docs.columns and abs(len(mixed) - 450) <= 3
    assert {r.doc_id: r.text for r in mixed}.items() <= {r.doc_id: r.text for r in docs.collect()}.items()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of models")
def test_token_ids_decode_to_the_text(spark, documents):
    texts = ["One text", "", None, "other words, other words"]
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = stages.encode_texts(spark, documents(texts), "").select("doc_id", pieces.decode("ids", model).alias("text"))
    assert sorted((r.doc_id, r.text or "") for r in found.collect()) == [(i, t or "") for i, t in enumerate(texts)]


@pytest.mark.parametrize("stage", [stage for _, stage in stages.STAGES[:-1]])
def test_every_stage_takes_an_empty_table(spark, documents, stage):
    docs = documents([])
    found = stage(spark, docs, "")
    assert found.columns == docs.columns and found.count() == 0


def test_only_near_copies_go(spark, documents):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [
        (7, text("a")), (7, text("b")), (3, text("b") + " end"),
        (None, text("c")), (None, text("d")), (None, text("d") + " end"), (None, text("a")),
        (9, text("e")), (9, text("e")),
    ]
    docs = documents([(i, t, "en", "s") for i, t in rows])
    kept = keep_one_of_near_copies(spark, docs, "").collect()
    assert docs.columns == list(kept[0].asDict())
    found = sorted((r.doc_id or 0, r.text.split()[0]) for r in kept)
    assert found == [(0, "c0"), (0, "d0"), (3, "b0"), (7, "a0"), (9, "e0")]
