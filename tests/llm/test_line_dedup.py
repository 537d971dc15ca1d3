from collections import Counter

from corpus_rows import documents
from subscope.llm.line_dedup import drop_common_lines

BLANKS = " \t\n\x0b\x0c\r"


def key_of(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def plain(texts, least, length):
    held = Counter(k for t in texts for k in {key_of(x) for x in (t or "").split("\n")})
    out = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key_of(x)) < length or held[key_of(x)] < least]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_same_as_plain_python(spark, documents):
    shared = ["  Accept Cookies\t", "accept cookies", "ACCEPT COOKIES\r", "Ämter", "ämter", " accept cookies"]
    texts = [None, "", "\n", "\n\n", " \t", *shared * 2]
    texts += [f"own {i}\n{shared[i % 6]}\n\n own {i} \n{shared[(i + 1) % 3]}\ntail" for i in range(9)]
    texts += ["own 1\n" * 3 + "x" * 300_000, "\n".join(f"row {i}" for i in range(40_000)) + "\naccept cookies" * 20_000]
    rows = [(None if i % 7 == 3 else i // 2, t, None, None) for i, t in enumerate(texts)]
    docs = documents([*rows, rows[-1]]).withColumnsRenamed({"n_chars": "lost", "lang": "lines", "source": "h"})
    texts.append(texts[-1])
    for least, length in ((5, 1), (3, 0), (9, 6)):
        found = drop_common_lines(docs, least, length).select("doc.text", "n_lines", "n_dropped", "kept_text").collect()
        expected = [(t, *r) for t, r in zip(texts, plain(texts, least, length))]
        assert Counter(map(tuple, found)) == Counter(expected)


def test_empty_table(spark, documents):
    assert drop_common_lines(documents([]), 2).collect() == []
