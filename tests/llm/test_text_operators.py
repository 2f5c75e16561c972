"""BPE, token files, personal data, near-duplicates and languages on small rows."""

from __future__ import annotations

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from diurnal.llm import bpe, components, elias_fano, language, personal_data, simhash, storage, token_files

#: Made up: odd white space, marks, scripts and special-token text.
PARTS = ["a", "word", " ", "  ", "\n", " \n", "\t", "'s", "'", "23", "é", "。", "字", "\x1c", "\x85", "<|endoftext|>", "...", "x" * 40, "😀"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rnd = random.Random(2)
    rows = [(i if i % 7 else None, "".join(rnd.choice(PARTS) for _ in range(rnd.randint(0, 120)))) for i in range(200)]
    rows += [(900, None), (901, ""), (902, "a" * 3000), (903, " " * 3000), (904, "word word"), (904, "word word")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clash"))


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_chunked_bpe_equals_whole_texts(spark, odd_docs):
    ranks = bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken"))
    plain: tiktoken.Encoding = bpe.encoding(ranks)
    encoded = bpe.encode(odd_docs, ranks, chunk=64, overlap=16)
    got = sorted((r.doc_id or -1, bytes(r.ids), bytes(r.bytes)) for r in bpe.decode(encoded, ranks).collect())
    want = sorted(
        (r.doc_id or -1, np.array(plain.encode_ordinary(r.text or ""), "<u4").tobytes(), (r.text or "").encode()) for r in odd_docs.collect()
    )
    assert got == want
    assert bpe.encode(odd_docs.limit(0), ranks).count() == 0


def test_token_files_hold_what_the_tokenizer_gives(spark, odd_docs):
    path = _tokenizer_file("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    files = token_files.write_token_files(odd_docs, token_files.read_tokenizer(path), end_id=2)
    got = token_files.read_token_files(files).orderBy("start").collect()
    want = sorted((r.doc_id or -1, *plain.encode(r.text or "", add_special_tokens=False).ids, 2) for r in odd_docs.collect())
    assert sorted((r.doc_id or -1, *np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want
    assert [r.start for r in got] == np.cumsum([0, *(len(r.ids) // 4 for r in got[:-1])]).tolist()
    assert [r.doc_id or -1 for r in got] == sorted(r.doc_id or -1 for r in got)
    one = token_files.TokenFile(files.first().path)
    assert one[len(one) - 1].tolist()[-1] == 2
    assert token_files.read_token_files(token_files.write_token_files(odd_docs.limit(0), token_files.read_tokenizer(path))).count() == 0


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 3, 3, 900], list(range(0, 100_000, 37)), [0, 2**40]])
def test_elias_fano_round_trip(values):
    coded = elias_fano.EliasFano.from_bytes(elias_fano.EliasFano.encode(np.array(values, np.uint64)).to_bytes())
    assert coded.values().tolist() == values
    assert [coded.select(i) for i in range(0, len(values), 7)] == values[::7]
    for first in range(0, len(values), 311):
        assert coded.select_range(first, first + 600).tolist() == values[first : first + 600]


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[ -]", "", m)) <= 19 and _luhn(re.sub("[ -]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_base_spans_equal_plain_expressions(spark):
    # Made-up fragments of addresses and numbers.
    parts = ["1", "255", "256", ".", ".", "-", " ", "+", "@", "b.c", "_", "é", "😀", "(", ")", "4111111111111111", "@x.y", "00012"]
    rnd = random.Random(1)
    rows = [(i, "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 30)))) for i in range(1500)]
    rows += [(2000, "a@b.c " * 1000 + "1." * 2000 + "7" * 20000 + "x" * 100_000), (2001, None), (2002, "")]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit(0)))
    for row in found.collect():
        want = [
            (kind, m.start(), m.end())
            for kind, (pattern, valid) in BASE.items() for m in re.finditer(pattern, row.text or "") if valid(m.group())
        ]
        assert [(s.kind, s.start, s.end) for s in row.spans if s.kind in BASE] == want


def test_checksums_context_and_redaction(spark):
    # Made-up numbers; the IBANs are textbook examples, one with a wrong check digit.
    text = "ssn 123-45-6789, GB82 WEST 1234 5698 7654 32, GB83WEST12345698765432, 987-65-4321, é me@x.org"
    docs = spark.createDataFrame([(text,), (None,)], "text string")
    row, empty = personal_data.personal_data(docs).withColumn("out", personal_data.redact(F.col("text"), F.col("spans"))).collect()
    assert row.out == "ssn [SSN], [IBAN], GB83WEST12345698765432, 987-65-4321, é [EMAIL]"
    assert empty.spans == [] and empty.out is None


def test_context_reaches_over_lists_and_both_sides(spark):
    # Made-up numbers.
    a, b = "123-45-6789", "987-65-4321"
    texts = {
        f"SSN: {a}, {b}": 2, f"ssn\n{f'{a}\n' * 700}": 700, f"{a}, {b} (SSN)": 2, f"SSN {a} and {b} and {a}": 3,
        f"{a}, {b}": 0, f"tax order {a}, {b}": 0, f"order {a}, ssn {b}": 1, f"ssn {a}. {'Other words ' * 9}{b}": 1,
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = personal_data.personal_data(docs).collect()
    assert {r.text: sum(s.kind == "ssn" for s in r.spans) for r in found} == texts


def _fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    rnd = random.Random(3)
    base = [" ".join(rnd.choice("abcdefgh") * rnd.randint(1, 4) for _ in range(150)) for _ in range(12)]
    texts = [*base, *base[:4], None, "", " \n", "One", "one", "É x"]
    for text in base * 6:
        words = text.split()
        words[rnd.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    rows = [(i if i != 13 else None, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    got = simhash.near_duplicates(docs).collect()
    prints = [_fingerprint(t or "") for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i in range(len(texts)):
            near = [group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4]
            group[i] = min(near)
    want = {i: min(k for k in range(len(texts)) if group[k] == group[i] and k != 13) for i in range(len(texts)) if i != 13}
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    assert {r.doc_id: r.fingerprint % 2**64 for r in got if r.doc_id is not None} == {i: prints[i] for i in want}
    kept = simhash.without_near_duplicates(docs)
    assert {r.doc_id for r in kept.collect()} - {None} == set(want.values()) and kept.columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_texts_of_lone_documents_are_not_sent_to_a_join(spark):
    rnd = random.Random(5)
    texts = [" ".join(rnd.choices("abcdefgh", k=60)) for _ in range(300)]
    rows = [*enumerate(texts), (300, texts[7]), (301, texts[8]), (9, texts[9]), (None, "no key")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        kept = simhash.without_near_duplicates(docs)
        assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == list(range(300)) and kept.count() == 301
        plan = kept._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    sent = simhash.parted(docs, spark.createDataFrame([(7,), (300,)], "doc_id long"), "doc_id")
    assert {7, 300} <= {r.doc_id for r in sent[0].collect()} and sent[0].count() < 10 and sent[0].count() + sent[1].count() == len(rows)
    assert "__mask" in plan


def test_long_posting_lists_are_linked_in_blocks(spark):
    center = 0x0123456789ABCDEF
    prints = [center] + [center ^ 1 << a ^ 1 << b for a in range(40) for b in range(a)]
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    linked = components.connected_components(simhash.near_fingerprints(df, limit=64)).collect()
    assert len(linked) == len(prints) and len({r.component for r in linked}) == 1


def test_languages_of_held_out_texts(spark):
    # Made-up languages: words of different syllables.
    rnd = random.Random(4)
    syllables = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "un", "ge", "ver"], "cc": ["ño", "ción", "la", "do"]}
    text = lambda lang: " ".join("".join(rnd.choices(syllables[lang], k=rnd.randint(1, 4))) for _ in range(60))
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(syllables) * 40)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !?", "bb"), (902, text("aa"), None)], "doc_id long, text string, lang string")
    model = language.train(docs.filter("doc_id < 60"))
    found = {r.doc_id: r.found for r in docs.select("doc_id", language.identify(docs, model).alias("found")).collect()}
    assert all(found[i].lang == lang and 0.5 < found[i].score <= 1 for i, _, lang in rows)
    assert found[900].lang == found[901].lang == "und" and found[902].lang == "aa"
    untrained = language.train(docs.limit(0))
    assert {r.found.lang for r in docs.select(language.identify(docs, untrained).alias("found")).collect()} == {"und"}
    # Every context's chances add up to one.
    assert np.allclose(np.exp2(-model.bits.astype(float)).reshape(-1, 256, 3).sum(axis=1), 1, atol=1e-3)


def test_rare_languages_keep_contexts_of_their_own(spark):
    # Made-up languages: one with many texts, one with few.
    rnd = random.Random(10)
    text = lambda letters: " ".join("".join(rnd.choices(letters, k=5)) for _ in range(80))
    rows = [(i, text("abcdefghijkl"), "many") for i in range(200)] + [(1000 + i, text("mnopqrstuvwx"), "few") for i in range(3)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), contexts=80)
    own = [sum(chr(code & 255) in letters for size, code in model.contexts.tolist() if size) for letters in ("abcdefghijkl", "mnopqrstuvwx")]
    assert min(own) >= 0.7 * max(own)


def test_components_of_chains_rings_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(0, 99)]
    ring = [(200 + i, 200 + (i + 7) % 50) for i in range(50)]
    odd = [(300, 300), (None, 301), (302, None), (5, 4), (5, 4)]
    df = spark.createDataFrame(chain[::2] + ring + odd + chain[1::2], "a bigint, b bigint").repartition(5)
    found = components.connected_components(df).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(100)] + [(200 + i, 200) for i in range(50)]
    assert components.connected_components(df.limit(0)).count() == 0
    assert sorted(components.stars([("c", "b"), ("d", "c"), ("a", "d")])) == [("b", "a"), ("c", "a"), ("d", "a")]


@pytest.mark.parametrize("read", [storage.utf8, storage.strings])
def test_few_texts_of_a_batch_are_copied_at_once(read):
    column = pa.array([None, "", *["é" + "x" * 9_999] * 3_000])
    tracemalloc.start()
    try:
        length = sum(len(text) for text in read(column))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert length == 3_000 * len(next(iter(read(column.slice(2)))))
    assert peak < 5e6  # the texts hold 30 MB
