"""The n-gram join against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from diurnal.llm import ngram_join


def _shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def _all_pairs(rows, percent):
    sets = [_shingles(text) for _, text in rows]
    up = list(range(len(rows)))

    def top(i):
        while up[i] != i:
            i = up[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if None not in (rows[i][0], rows[j][0]) and a and 100 * len(a & b) >= percent * len(a | b):
                up[max(top(i), top(j))] = min(top(i), top(j))
    smallest = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            smallest[top(i)] = min(key, smallest.get(top(i), key))
    return sorted(((key, len(sets[i]), None if key is None else smallest[top(i)]) for i, (key, _) in enumerate(rows)), key=str)


def _edited(rnd: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rnd.randrange(len(words))] = f"new{rnd.random()}"
    return " ".join(words)


@pytest.mark.parametrize("percent, product", [(90, 1 << 21), (90, 3000), (70, 1 << 21)])
def test_groups_equal_all_pairs(spark, percent, product):
    rnd = random.Random(percent)
    vocabulary = [f"W{i}é" for i in range(400)]
    keys, rows = iter(rnd.sample(range(10_000), 2000)), []
    # Texts of every size on both sides of the bound, one large group of near copies.
    for size, copies in [*((rnd.randint(1, 90), rnd.randint(1, 6)) for _ in range(70)), (150, 120)]:
        base = rnd.choices(vocabulary, k=size)
        rows += [(next(keys), _edited(rnd, base, rnd.randint(0, 1 + size // 40))) for _ in range(copies)]
        rows.append((next(keys), " ".join(base[: max(1, round(size * percent / 100))])))
    rows += [(next(keys), text) for text in ("", " \n", None, "one", "ONE", "one two", "x\x85y", rows[0][1], rows[0][1])]
    rows += [(None, rows[5][1]), (None, None), rows[3], rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("clash"))
    got = ngram_join.overlapping_documents(docs, percent=percent, product=product).collect()
    assert sorted((tuple(r) for r in got), key=str) == _all_pairs(rows, percent)
    assert ngram_join.overlapping_documents(docs.limit(0)).count() == 0


def test_sets_that_may_link_agree_on_a_block():
    rng = np.random.default_rng(1)
    for percent in (60, 90, 97):
        sizes = ngram_join.Sizes(percent)
        for _ in range(400):
            shared, extra = rng.integers(0, 2**64, int(rng.integers(2, 400)), np.uint64), rng.integers(0, 2**64, 200, np.uint64)
            most = len(shared) * (100 - percent) // percent
            cut = int(rng.integers(0, most + 1))
            a, b = np.unique(np.concatenate([shared, extra[:cut]])), np.unique(np.concatenate([shared, extra[100 : 100 + most - cut]]))
            if len(np.setxor1d(a, b)):
                assert len(np.intersect1d(ngram_join.block_digests(a, sizes), ngram_join.block_digests(b, sizes)))
