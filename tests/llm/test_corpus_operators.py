"""Quality, benchmark search, pages, archives and nearest vectors on small rows."""

from __future__ import annotations

import gzip
import hashlib
import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from diurnal.llm import decontamination, neighbours, pages, quality, warc


def _words(rnd: random.Random, n: int) -> str:
    return " ".join("".join(rnd.choices("abcdefghijklm", k=rnd.randint(2, 7))) for _ in range(n))


def test_quality_keeps_good_documents_of_sparse_sites(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(600):
        bad = i % 4 == 0
        text = _words(rnd, 80) + (" awfulword" if bad else "")  # made-up mark of a poor text
        rows.append((i, text, f"site{i % 5}" if i % 50 else None, "en", not bad))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, good boolean").withColumn("quality", F.lit(1))
    model = quality.fit(docs, docs.select("doc_id", "good").filter("doc_id < 400"))
    found = quality.quality(docs, model, F.col("source"), F.col("lang"))
    kept = {r.doc_id: r.quality.posterior >= quality.KEPT for r in found.collect()}
    assert not any(kept[i] for i, *_, good in rows if not good)
    assert sum(kept[i] for i, *_, good in rows if good) >= 0.97 * 450
    unlabelled = quality.fit(docs, docs.select("doc_id", F.lit(None).cast("boolean").alias("good")))
    assert quality.quality(docs.limit(0), unlabelled, F.col("source"), F.col("lang")).count() == 0


def test_quality_tells_words_of_one_stem_apart(spark):
    rnd = random.Random(8)
    rows = []
    for i in range(600):
        bad = i % 4 == 0
        # Made-up words: the poor texts' one begins and ends like harmless ones.
        text = f"{_words(rnd, 60)} {'stemmonger' if bad else rnd.choice(['stemmer harmonger', 'harmonger stemming'])}"
        rows.append((i, text, f"site{i % 5}", "en", not bad))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, good boolean")
    model = quality.fit(docs, docs.select("doc_id", "good").filter("doc_id < 400"))
    found = quality.quality(docs.drop("good"), model, F.col("source"), F.col("lang")).collect()
    kept = {r.doc_id for r in found if r.quality.posterior >= quality.KEPT}
    assert kept == {i for i, *_, good in rows if good}


def test_common_words_is_the_longest_common_subsequence():
    rnd = random.Random(6)
    for _ in range(200):
        a, b = ([rnd.choice("abcd") for _ in range(rnd.randint(0, 12))] for _ in range(2))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        assert decontamination.common_words(a, b) == table[-1, -1] == len(pages.shared_lines(a, b))


def test_benchmark_items_copied_and_paraphrased(spark):
    rnd = random.Random(7)
    items = [(i, f"{_words(rnd, 24)}. {_words(rnd, 5)}.") for i in range(30)] + [(40, None), (41, "too short")]
    copied = [(i, f"{_words(rnd, 50)} {items[i][1].upper()} {_words(rnd, 30)}") for i in range(10)]
    changed = []
    for i in range(10, 15):
        words = items[i][1].split()
        for k in (3, 8, 13, 18):
            words[k] = "other"
        changed.append((i, f"{_words(rnd, 20)} {' '.join(words)} {_words(rnd, 20)}"))
    clean = [(i, _words(rnd, 100)) for i in range(20, 60)] + [(70, None), (71, ""), (72, "too short")]
    docs = spark.createDataFrame(copied + changed + clean, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = docs.select("doc_id", F.inline(decontamination.contamination(docs, benchmark))).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(15)}
    assert docs.select(F.size(decontamination.contamination(docs, benchmark.limit(0))).alias("n")).agg(F.sum("n")).first()[0] == 0


def test_short_benchmark_items_in_long_texts(spark):
    rnd = random.Random(9)
    items = [(i, _words(rnd, 5 + i % 12)) for i in range(60)]
    docs = [(i, f"{_words(rnd, 300)} {text} {_words(rnd, 300)}") for i, text in items[:40]] + [(i, _words(rnd, 600)) for i in range(100, 300)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = docs.select("doc_id", F.inline(decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(40)}


def test_word_ids_are_those_of_the_words_in_order():
    # Made-up texts of letters, marks and spaces that are easily cut wrongly.
    rnd = random.Random(10)
    texts = ["".join(rnd.choices("aaabB_1 \t\n\x00\x1c-.'\u00a0\u3000\u2019\u0301\u00bd\u0130\u212aΣσςñÑ漢𝒳", k=rnd.randint(1, 40))) for _ in range(3000)]
    words = [decontamination.words_of(text) for text in texts]
    terms = sorted({w for found in words for w in found})[::2]
    place = {w: i for i, w in enumerate(terms)}
    found = decontamination.word_ids(pa.array([*texts, None]), pa.array(terms))
    for text, listed, (same, ids) in zip(texts, words, found):
        assert same == text and ids.tolist() == ([place.get(w, -1) for w in listed] or [-1])


def test_shared_lines_outside_the_article_go(spark):
    page = "<title>t</title><div>Site name</div><nav>menu</nav><div>{}</div><div class='cookie-notice'>{}</div><p>All rights<p>{}"
    rows = [
        (1, "http://a.org/x/1", page.format("First &amp; only", "n1", "end 1")),
        (2, "http://a.org/x/2", page.format("Second\n text", "n2", "end 2")),
        (3, "https://b.org/", "<article><h1>Head</h1><p>Same<br>line<aside>no</aside></article><p>loose"),
        (4, "https://b.org/2", "<article><h1>Head</h1><p>Same<br>line</article><form>no</form><p>loose"),
        (5, None, None), (6, "::", ""), (7, "//c/", "plain <b"),
    ]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    got = {r.page_id: r.text for r in pages.extract_text(docs.coalesce(1)).collect()}
    assert got[3] == got[4] == "Head\n\nSame line"
    assert got[5] == got[6] == "" and got[7] == "plain <b"
    assert "menu" not in got[1] and "n1" not in got[1] and got[1].endswith("end 1") and "First & only" in got[1]
    near = [pages.Page(i, u, "a.org", u[12:], pages.text_lines(h)) for i, u, h in rows[:2]]
    assert pages.main_text(near[0], near[1]) == "First & only\n\nend 1"
    assert pages.main_text(near[1], near[0]) == "Second text\n\nend 2"


def test_copies_of_a_page_keep_their_text(spark):
    page = "<div>Site name</div><p>{}</p><p>All rights</p>"
    rows = [(i, f"http://a.org/x?visit={i}", page.format("Same text")) for i in range(5)]
    rows += [(10, "http://a.org/y", page.format("Other text")), (11, "http://b.org/", "<p>Alone"), (12, "http://b.org/?again", "<p>Alone")]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string")
    # One task, so that all pages of a host are neighbours.
    got = list(pages._with_neighbours(pages.Page(i, u, u[7:12], u[12:].split("?")[0], pages.text_lines(h)) for i, u, h in rows))
    texts = {p.page_id: pages.main_text(p, pages._nearest(p, before, after)) for p, before, after in got}
    assert texts == {**dict.fromkeys(range(5), "Same text"), 10: "Other text", 11: "Alone", 12: "Alone"}
    assert all(r.text for r in pages.extract_text(docs).collect())


def test_texts_do_not_depend_on_the_ranges(spark):
    page = "<div>Site name</div><p>{}</p><p>All rights</p>"
    rows = [(i, f"http://a.org/{i // 20:03}/{i:03}", page.format(f"Text {i}")) for i in range(60)]
    rows += [(100 + i, f"http://a.org/copies?{i}", page.format("Copied")) for i in range(40)] + [(200, "http://b.org/", "<p>Alone")]
    rows += [(300 + i, f"http://c.org/{i}", "<p>Only copies") for i in range(9)]
    want = {i: f"Text {i}" for i in range(60)} | {100 + i: "Copied" for i in range(40)} | {200: "Alone"} | {300 + i: "Only copies" for i in range(9)}
    docs = spark.createDataFrame(rows, "page_id long, url string, html string")
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        for parts in (1, 8, 60):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            assert {r.page_id: r.text for r in pages.extract_text(docs).collect()} == want
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_words_of_an_article_are_no_notices(spark):
    kept = '<h2 id="related-work">Related work</h2><section id="social-history">History</section><div class="share-price">Price</div>'
    html = f'<article>{kept}<div class="box share">Share this</div><p role="navigation">Menu</p><aside>Aside</aside></article><div id="related-work">Links</div>'
    docs = spark.createDataFrame([(1, "http://a.org/", html)], "page_id long, url string, html string")
    assert pages.extract_text(docs).first().text == "Related work\n\nHistory\n\nPrice"


def test_archive_versions_revisits_and_odd_files(spark):
    body = [b"<p>" + bytes([65 + i]) * 1500 for i in range(2)] + [b"short", b""]

    def arc(version: int, contents: list[bytes]) -> bytes:
        about = f"{version} 0 made-up\n{' '.join(warc.ARC_FIELDS[version])}\n".encode()
        parts = [b"filedesc://x 0.0.0.0 20010203 text/plain %d\n" % len(about), about]
        for i, payload in enumerate(contents):
            content = b"HTTP/1.0 200 OK\r\nX-No: %d\r\n\r\n" % i + payload
            more = b"" if version == 1 else b"200 - - 0 x "
            parts.append(b"\nhttp://a/b c 1.2.3.4 20010203040506 text/html %s%d\n" % (more, len(content)) + content)
        return b"".join(parts)

    files = [
        ("one", arc(1, [body[0], body[1], body[2]])), ("two", gzip.compress(arc(2, [body[0], body[2], body[3]]))),
        ("cut", arc(1, [body[1]])[:-10]), ("junk", b"not an archive\n"), ("empty", b""), (None, None),
    ]
    archives = spark.createDataFrame(files, "path string, content binary")
    order = F.concat_ws("/", "archive", F.lpad(F.col("position").cast("string"), 9, "0"))
    records = warc.read_warc(warc.convert(archives, order)).collect()
    assert len(records) == 7
    by_id = {r.record_id: r for r in records}
    assert {r.url for r in records} == {"http://a/b c"} and {r.date for r in records} == {"2001-02-03T04:05:06Z"}
    revisits = [r for r in records if r.type == "revisit"]
    assert len(revisits) == 1 and bytes(by_id[revisits[0].refers_to].payload) == body[0] and revisits[0].payload_bytes == len(body[0])
    assert all(r.digest == hashlib.sha1(r.payload).hexdigest() for r in records if r.payload is not None)
    assert warc.read_warc(warc.convert(archives.limit(0))).count() == 0


def test_archives_are_read_on_after_bad_lines(spark):
    about = f"1 0 made-up\n{' '.join(warc.ARC_FIELDS[1])}\n".encode()
    parts = [b"filedesc://x 0.0.0.0 20010203 text/plain %d\n" % len(about), about]
    for i in range(5):
        url = b"http://a.org/\n1" if i == 1 else b"http://a.org/%d" % i
        body = b"<p>page %d\nhttp://a.org/ 5\n" % i
        parts.append(b"\n%s 1.2.3.4 20010203040506 text/html %d\n" % (url, len(body)) + body)
    plain = b"".join(parts)
    packed = b"".join(map(gzip.compress, parts))
    files = [("plain", plain + b"\njunk at the end"), ("packed", packed), ("damaged", packed + b"\x1f\x8bdamaged"), ("short", gzip.compress(plain)[:-12])]
    archives = spark.createDataFrame(files, "path string, content binary")
    found = warc.read_arc(archives).collect()
    for name, lost in (("plain", [14, 15]), ("packed", [14]), ("damaged", [14, 9])):
        rows = [r for r in found if r.archive == name]
        assert [bytes(r.payload)[3:9] for r in rows if not r.unread] == [b"page %d" % i for i in range(5)]
        assert [r.unread for r in rows if r.unread] == lost
    assert sum(r.archive == "short" and not r.unread for r in found) >= 4
    assert warc.read_warc(warc.convert(archives.filter("path = 'plain'"))).count() == 5


def test_long_pages_are_aligned_in_little_memory():
    rnd = random.Random(12)
    a = [f"line {rnd.randrange(9000)}" if rnd.random() < 0.9 else "same" for _ in range(10_000)]
    b = [line for line in a if rnd.random() < 0.7] + ["end"] * 3000
    tracemalloc.start()
    found = pages.shared_lines(a, b)
    assert tracemalloc.get_traced_memory()[1] < 10 << 20  # a whole table of bits would take 12 MB
    tracemalloc.stop()
    assert len(found) == len(b) - 3000
    it = iter(b)
    assert all(a[i] in it for i in sorted(found))


def test_nearest_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(700, 12)) * rng.uniform(0.5, 2, size=(700, 1))
    vectors[600:] = vectors[5]  # many copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 12), (903, [1.0] * 11 + [None]), (904, [float("nan")] * 12), (None, [1.0] * 12), (905, [1.0])]
    docs = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    got = {}
    for r in neighbours.nearest(docs, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 700, 20):
        score = vectors @ vectors[q]
        want = [i for i in np.lexsort((np.arange(700), -np.round(score, 9))).tolist() if i != q][:10]
        hits += len(set(want) & {i for i, _ in got[q]})
        assert len(got[q]) == 10 and all(abs(s - score[i]) < 1e-9 for i, s in got[q])
    assert hits >= 0.95 * 350
    assert neighbours.nearest(docs.limit(0), F.lit(True), 3).count() == 0
