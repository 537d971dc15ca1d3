import gzip
import random
import time

import pytest
from pyspark.sql import functions as F

from corpus_rows import documents
from subscope.llm import language_id, mixing, warc
from subscope.llm.page_text import extract_text, labelled_tree, main_text

PAGE = "page_id long, url string, html string"


def test_languages_of_held_out_texts(spark, documents):
    rng = random.Random(4)
    # Made-up languages, each with its own syllables.
    parts = {"aa": ["ka", "tok", "mi", "ru"], "bb": ["schl", "ein", "ung", "ber"], "cc": ["eau", "tion", "oux", "ent"]}
    word = lambda lang: "".join(rng.choices(parts[lang], k=rng.randrange(1, 4)))
    rows = [(i, " ".join(word(lang) for _ in range(rng.randrange(8, 60))), lang, "s") for i, lang in enumerate(rng.choices(list(parts), k=300))]
    odd = [(900, None, "aa", None), (901, "", None, "s"), (902, "12 -- !!", "bb", "s"), (903, "TOKMI karu!! mitokka " * 3000, None, "s")]
    docs = documents(rows + odd)
    found = language_id.identify(docs, language_id.fit_dictionaries(docs.where("doc_id % 3 = 0")), margin=0.001)
    got = {r.doc_id: r for r in found.select("doc.doc_id", "lang_pred", "score", "rejected").collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang, _ in rows) >= 0.98 * len(rows)
    assert [got[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 and (r.rejected or r.lang_pred != "und") for r in got.values())
    assert {r.lang_pred for r in language_id.identify(docs, {}).collect()} == {"und"}


def test_copies_do_not_thin_out_the_sample(spark, documents):
    # Made-up texts: each language has one that stands there 1,000 times.
    rows = [(i, f"word{'abcdefghij'[i % 10] * 3} again", f"l{i % 10}", "s") for i in range(10_000)]
    rows += [(i, f"other {'x' * (i % 500 + 1)}", "many", "s") for i in range(5000)]
    found = language_id.fit_dictionaries(documents(rows))
    assert set(found) == {"many", *(f"l{i}" for i in range(10))}
    assert found["many"].count(b"other") == language_id.SAMPLE_DOCUMENTS


def test_dictionaries_learn_from_every_text(spark, documents):
    # Made-up words, each in two texts, more texts than there are excerpts.
    words = ["".join("abcdefghij"[int(c)] for c in str(i)) for i in range(1000, 1000 + 2 * language_id.SAMPLE_DOCUMENTS)]
    texts = [f"{a} {b}" for a, b in zip(words, words[1:] + words[:1])]
    assert set(language_id.fit_dictionaries(documents(texts))["en"].decode().split()) == set(words)


def test_excerpts_come_from_all_over_the_texts(spark, documents):
    opening = "shared opening " * 60
    found = language_id.fit_dictionaries(documents([opening + f"own {'y' * i} " * 300 for i in range(1, 40)]))["en"]
    assert found.count(b"own") > found.count(b"shared")


def test_a_long_text_is_not_rejected_for_its_length(spark, documents):
    rng = random.Random(8)
    # Made-up languages of 300 random words each.
    words = [["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(300)] for _ in range(2)]
    dictionaries = {name: " ".join(w).encode() for name, w in zip(("aa", "bb"), words)}
    docs = documents([" ".join(rng.choices(words[1], k=k)) for k in (400, 1_000_000)])
    found = language_id.identify(docs, dictionaries, margin=0.002).select("lang_pred", "rejected").collect()
    assert [tuple(r) for r in found] == [("bb", False)] * 2


def targets(sizes, weights, share, most):
    """Share out step by step: whoever is above the limit stops there."""
    total, fixed = share * sum(sizes), {}
    while True:
        free = [i for i in range(len(sizes)) if i not in fixed]
        weight = sum(weights[i % len(weights)] for i in free)
        rest = total - sum(fixed.values())
        over = [i for i in free if rest * weights[i % len(weights)] / weight > most * sizes[i]]
        if not over:
            return [fixed.get(i, rest * weights[i % len(weights)] / weight if weight else 0) for i in range(len(sizes))]
        fixed |= {i: most * sizes[i] for i in over}


def test_mix_meets_the_targets(spark, documents):
    rng = random.Random(9)
    names = ["B", "a", "hot", "z", "é", None]
    rows = [(i, " ".join(["w"] * rng.randrange(1, 30)), "en", rng.choices(names, [1, 3, 20, 2, 5, 1])[0]) for i in range(2000)]
    rows += [(5000, None, "en", "a"), (5001, "", "en", "only empty")]
    docs = documents(rows)
    mix = mixing.mix_sources(docs, [3, 1, 2], 1.5)
    got = mix.groupBy("doc.source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    got.sort(key=lambda r: (r.source is None, r.source))
    assert [r.target for r in got] == pytest.approx(targets([r.size for r in got], [3, 1, 2], 1.5, 2.0))
    assert all(abs(r.taken - r.target) <= 15 and r.most <= 2 for r in got)
    again = mixing.mix_sources(docs.repartition(7), [3, 1, 2], 1.5)
    assert sorted(map(tuple, again.select("doc.doc_id", "copies").collect())) == sorted(map(tuple, mix.select("doc.doc_id", "copies").collect()))
    assert mixing.repeat_taken(mix).columns == docs.columns
    assert mixing.repeat_taken(mix).count() == mix.agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(documents([]), [1]).count() == 0


def test_archives_read_back_what_was_written(spark, scratch):
    pages = [(1, "http://a/", "<p>é</p>"), (2, None, None), (3, "http://b c/", "WARC/1.1\r\nWARC-Type: response\r\n\r\n"), (4, "x", "<p>é</p>"), (5, "x", "<p>é</p>"), (6, "y", "")]
    warc.write_archives(spark.createDataFrame(pages, PAGE), f"{scratch}/a")
    rows = {r.record_id[12:-1]: r for r in warc.read_archives(spark, f"{scratch}/a").collect()}
    assert {k: (r.record_type, (r.refers_to or "")[12:-1], r.payload_length) for k, r in rows.items()} == {
        "1": ("revisit", "5", 9), "2": ("revisit", "6", 0), "3": ("response", "", 33), "4": ("revisit", "5", 9), "5": ("response", "", 9), "6": ("response", "", 0)}
    assert rows["5"].payload.decode() == "<p>é</p>" and rows["1"].payload_digest == rows["5"].payload_digest
    assert all(r.problem is None for r in rows.values())
    warc.write_archives(spark.createDataFrame([], PAGE), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_sound_records_survive_damage():
    def record(n, body):
        http = b"HTTP/1.1 200 OK\r\n\r\n" + body
        return b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: %d\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n" % (n, len(http)) + http + b"\r\n\r\n"

    # Archives that the test damages on purpose.
    sound = [record(n, b"body %d" % n) for n in range(5)]
    for pack in (lambda x: x, gzip.compress):
        parts = [pack(x) for x in sound]
        parts[1] = parts[1][:-20] + parts[1][-14:]
        parts[3] = parts[3][:-9]
        found = list(warc.salvage(b"junk" + b"".join(parts)))
        assert [x["record_id"] for x in found if "problem" not in x] == ["0", "2", "4"]
        assert sum(x["length"] for x in found) == 4 + sum(map(len, parts))
        assert [x["begin"] for x in found] == [sum(x["length"] for x in found[:i]) for i in range(len(found))]


def test_main_text_leaves_furniture_out(spark):
    html = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header><nav><ul><li><a>One</a><li><a>Two</a></ul></nav>
    <div class="cookie-notice"><p>We use cookies on this site to make it work well for you and for others.</p></div>
    <article><h1>A &amp; B</h1><p>First   <b>paragraph</b>\n with a <a href=x>link</a> and several more words in it.<p>Short.<script>x()</script></p>
    <div id="comments"><p>Reader: I disagree with every word of this article, strongly and at length.</p></div></article>
    <aside><p>Also read this other long text about something else entirely, if you like.</p></aside><footer>&copy; 2026 Someone</footer></body></html>"""
    assert main_text(html, labelled_tree()) == "A & B\n\nFirst paragraph with a link and several more words in it.\n\nShort."
    odd = spark.createDataFrame([(1, "u", None), (2, "u", ""), (3, "u", "<div><p>unclosed <b>text of a plain page that has no article element at all"), (4, "u", html)], PAGE)
    got = {r.page_id: r.main_text for r in extract_text(odd).select("doc.page_id", "main_text").collect()}
    assert got[1] == got[2] == "" and got[3].startswith("unclosed text of") and got[4].startswith("A & B")


def test_names_on_wrappers_do_not_remove_the_article():
    article = "<h1>Title of it</h1>" + "<p>A paragraph with quite a few plain words in it, one after another.</p>" * 3
    comments = '<div id="comments">' + "<article class=comment><p>A reader writes at great length about something that nobody asked for.</p></article>" * 9 + "</div>"
    frame = "<nav><ul><li><a>One</a><li><a>Two</a></ul></nav>{}<div class=ads><p>Buy this thing now, it is cheap and it is good for you.</p></div><footer><p>Some notes about the owner of these pages.</p></footer>"
    expected = main_text(frame.format(f"<article>{article}</article>"), labelled_tree())
    assert expected.startswith("Title of it") and expected.count("paragraph") == 3
    wrappers = [
        '<main class="has-sidebar">{}</main>', '<div class="ad-free"><article>{}</article></div>', '<article class="post comments-open">{}</article>',
        '<div id="search-result"><main>{}</main></div>', '<form action="/"><article>{}</article></form>', '<div class="ad-free">{}</div>',
    ]
    for wrapper in wrappers:
        assert main_text(frame.format(wrapper.format(article)), labelled_tree()) == expected, wrapper
    for wrapper in wrappers[:5]:
        assert main_text(frame.format(wrapper.format(article) + comments), labelled_tree()) == expected, wrapper


def test_pages_of_unclosed_tags_take_little_time():
    page = "<main><i><div class=ad>" + "<b>" * 100_000 + "text" + "</i></u>" * 100_000 + "<div class=promo>" * 50_000 + "</section>" * 50_000
    began = time.perf_counter()
    main_text(page, labelled_tree())
    assert time.perf_counter() - began < 10
