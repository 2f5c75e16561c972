"""Fill-in-the-middle texts against plain string work."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from diurnal.llm import fill_in_middle as fim


def _expected(key, text, units: bool):
    text = text or ""
    pieces = re.findall(r"[A-Za-z]+|[^A-Za-z]" if units else r"(?s:.)", text)
    assert "".join(pieces) == text
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(pieces)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(pieces[:a]), "".join(pieces[a:b]), "".join(pieces[b:])
    if not text or any(m in text for m in fim.MARKS) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("units", [True, False])
def test_texts_are_cut_marked_and_restored(spark, units):
    rnd = random.Random(3)
    # Made up: marks cut short, characters of one to four bytes, white space.
    parts = ["word", "A", "z", "é", "字", "😀", "\n", " ", "<", "<P", "S>", ">", "\\E", "\x00", "́"]
    rows = [(i, "".join(rnd.choices(parts, k=rnd.randint(0, 60)))) for i in range(400)]
    rows += [(500, None), (501, ""), (502, "has <M> inside"), (None, "no key"), (7, "again"), (7, "again"), (503, "é字a" * 700_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("output", F.lit("clash"))
    found = docs.select("doc_id", "text", fim.fill_in_middle(F.col("text"), F.col("doc_id"), units=units).alias("made"))
    found = found.withColumn("back", fim.restored(F.col("made.output"), F.col("made.form")))
    got = found.collect()
    assert len(got) == len(rows)
    for row in got:
        assert tuple(row.made) == _expected(row.doc_id, row.text, units)
        assert row.back == (row.text or "")
    assert {row.made.form for row in got} == {"plain", "psm", "spm"}
    assert found.limit(0).count() == 0


def test_places_in_bytes_and_characters():
    text = "aé字😀b" * 3 + "é"
    wide = fim.WideCharacters.of(np.frombuffer(text.encode(), np.uint8))
    for i in range(len(text) + 1):
        byte = len(text[:i].encode())
        assert (wide.byte(i), wide.character(byte)) == (byte, i)


@pytest.mark.parametrize("marks", [("<P>", "<P>", "<M>"), ("P", "S", "M"), ("<P", "<P>", "<M>"), ("<P<", "<S>", "<M>"), ("", "<S>", "<M>")])
def test_marks_that_could_be_misread_are_refused(marks):
    with pytest.raises(ValueError):
        fim.restored(F.lit(""), F.lit("psm"), marks)


def test_marks_of_ones_own(spark):
    marks = ("<|prefix|>", "<|suffix|>", "<|middle|>")
    docs = spark.range(50).select("id", F.lit("some <P> text").alias("text"))
    made = docs.select("text", fim.fill_in_middle(F.col("text"), F.col("id"), marks=marks).alias("made"))
    rows = made.select("text", "made.form", fim.restored(F.col("made.output"), F.col("made.form"), marks).alias("back")).collect()
    assert all(r.back == r.text for r in rows) and any(r.form != "plain" for r in rows)
