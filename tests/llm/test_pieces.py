import os
import random

import pyarrow as pa
import sentencepiece

from pyspark.sql import functions as F

from corpus_rows import documents
from subscope.llm import chunks
from subscope.llm.pieces import decode, encode, fold, read_model

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_ids_equal_the_library_and_decode_to_the_text(spark, documents, data_root):
    rng = random.Random(8)
    texts = [None, "", " ", "  two  spaces ", "line\nline\n\n\ttab", "日本語テキスト 😀 Ünïcödé", "x" * 500, "ab" * 90 + " end", "a" * 63, "=" * 100, "▁", "nul\0 in\0side \0", "don't stop-me. (now)"]
    texts += ["".join(rng.choice("aeintrs .,'\n1É*") for _ in range(rng.randrange(1, 300))) for _ in range(100)]
    texts += [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()]
    model, library = read_model(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = encode(documents(texts), model).select("doc.doc_id", "ids", decode(F.col("ids"), model).alias("back")).collect()
    assert len(rows) == len(texts)
    wrong = [(texts[r.doc_id], r.ids) for r in rows if r.ids != library.encode(texts[r.doc_id] or "")]
    assert not wrong
    assert all(r.back == (texts[r.doc_id] or "").replace("▁", " ") for r in rows)


def test_empty_table(spark, documents):
    assert encode(documents([]), read_model(MODEL)).count() == 0


def test_packed_documents_take_less_than_their_texts(spark, documents):
    rng = random.Random(3)
    words = ["".join(rng.choices("aeiknorst", k=8)) for _ in range(2000)]
    rows = {i: " ".join(rng.choices(words, k=400)) for i in range(300)} | {300: None, 301: ""}
    found = chunks.packed(documents(list(rows.values())), chunk_bytes=1 << 18).toArrow()
    assert len(found) > 3 and len(set(found["_chunk"].to_pylist())) == len(found)
    assert sum(map(len, found["docs"].to_pylist())) < 0.6 * sum(len(text or "") for text in rows.values())
    assert {r["doc_id"]: r["text"] for r in chunks.unpack(found).to_pylist()} == rows


def test_lattices_are_folded_in_order_of_rank():
    # "bc" is merged before "ab", and "x" has no piece.
    pieces = {"a": 9, "b": 9, "c": 9, "bc": 0, "ab": 1}
    spans = [(word, i, j, pieces[word[i:j]]) for word in ("abc", "ab", "abx", "abab") for i in range(4) for j in range(i + 1, 5) if j <= len(word) and word[i:j] in pieces]
    random.Random(1).shuffle(spans)
    words, sizes, lengths = fold(pa.table(dict(zip(("word", "begin", "end", "rank"), map(list, zip(*spans))))))
    each, found = iter(lengths.tolist()), {}
    for word, size in zip(words, sizes):
        found[word] = [next(each) for _ in range(size)]
    assert found == {"abc": [1, 2], "ab": [2], "abx": [], "abab": [2, 2]}
