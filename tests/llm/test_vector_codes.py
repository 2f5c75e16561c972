"""Vector codes against plain loops over whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from diurnal.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def _plain(rows):
    """Every distance worked out, in Python's own integers."""
    kept = [(i, [math.floor(4096 * float(np.float32(x))) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // 8
    part = lambda v, p: v[p * width : (p + 1) * width]
    first = dict(sorted(((i, v) for i, v, _ in kept), reverse=True))
    books = [[part(first[i], p) for i in sorted(first)[:16]] for p in range(8)]

    def nearest(v, p):
        return min((sum((a - b) ** 2 for a, b in zip(part(v, p), entry)), k) for k, entry in enumerate(books[p]))

    for _ in range(6):
        found = [[[] for _ in book] for book in books]
        for _, v, _ in kept:
            for p in range(8):
                found[p][nearest(v, p)[1]].append(part(v, p))
        books = [[[sum(c) // len(group) for c in zip(*group)] if group else entry for group, entry in zip(found[p], books[p])] for p in range(8)]
    coded = [(i, bytes(nearest(v, p)[1] for p in range(8)), sum(nearest(v, p)[0] for p in range(8)), label) for i, v, label in kept]
    total = {}
    for *_, error, label in coded:
        total[label] = total.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((i, code, error, total[label]) for i, code, error, label in coded), digest


@pytest.mark.parametrize("count, width", [(300, 4), (9, 2), (40, 1)])
def test_codes_equal_plain_loops(spark, count, width):
    rnd = random.Random(count)
    rows = [(i, [rnd.choice([0.0, 0.25, rnd.gauss(0, 0.2)]) for _ in range(8 * width)], rnd.choice([1, 2, None])) for i in range(count)]
    rows += [(count + i, rows[3][1], 1) for i in range(30)]  # copies
    rows += [(-1, None, 1), (-2, [None] * 8 * width, 1), (-3, [float("nan")] * 8 * width, 2), (-4, [float("inf")] * 8 * width, None), (-5, [], 1)]
    vectors = spark.createDataFrame(rows, SCHEMA).withColumn("code", F.lit("clash")).repartition(5)
    books = vector_codes.train(vectors)
    got = sorted((r.vec_id, bytes(r.code), r.error, r.group_error) for r in vector_codes.compress(vectors, books).collect())
    assert (got, books.sha256()) == _plain(rows)


def test_listed_entries_hold_the_nearest():
    rng = np.random.default_rng(4)
    for width in (1, 7, 200, 5000):
        entries, parts = rng.integers(-900, 900, (16, 3)), rng.integers(-1500, 1500, (3000, 3))
        entries[9] = entries[2]
        index, distance = vector_codes.NearestEntry(entries, width)(parts)
        away = ((parts[:, None] - entries) ** 2).sum(axis=2)
        assert np.array_equal(index, away.argmin(axis=1)) and np.array_equal(distance, away.min(axis=1))


def test_odd_tables(spark):
    empty = spark.createDataFrame([(1, None, 1)], SCHEMA)
    assert vector_codes.compress(empty, vector_codes.train(empty)).count() == 0
    # Rows without a key and repeated rows are coded; the length is no multiple of the parts.
    few = spark.createDataFrame([(None, [1.0] * 5, 1), (2, [0.5] * 5, 1), (2, [0.5] * 5, 1)], SCHEMA)
    rows = vector_codes.compress(few, vector_codes.train(few)).collect()
    assert sorted(map(str, (r.vec_id for r in rows))) == ["2", "2", "None"] and len({r.group_error for r in rows}) == 1
    with pytest.raises(ValueError):
        vector_codes.train(spark.createDataFrame([(1, [1.0], 1), (2, [1.0, 2.0], 1)], SCHEMA))
