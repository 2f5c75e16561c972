"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, so two within four differing bits agree in at
least four of their eight bytes. An inverted index over bytes at their
positions finds such pairs: every four positions contain one of 20 chosen
triples, so it is enough to post each fingerprint under its 20 triples of
positional bytes. Fingerprints that meet in a posting list are compared by
the number of positional bytes they share, those reaching four by their
differing bits.

Copies share a fingerprint and are indexed once. A posting list gives a link
to its smallest member for each group it connects, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .key_filter import parted
from .storage import stored, utf8

HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BYTES = 8

#: Hashes tallied at once, and the longest posting list that one step compares.
HASH_BLOCK = 1 << 16
LIST_BLOCK = 1 << 14


def covering_triples() -> list[tuple[int, int, int]]:
    """20 triples of the byte positions 0 to 7; any four positions hold one.

    Turán's design: positions fall into three parts; a triple lies within one
    part, or takes two positions from a part and one from the next.
    """
    part = [p % 3 for p in range(BYTES)]

    def chosen(triple: tuple[int, ...]) -> bool:
        parts = sorted(part[p] for p in triple)
        return parts in ([0, 0, 0], [1, 1, 1], [2, 2, 2], [0, 0, 1], [1, 1, 2], [0, 2, 2])

    return [t for t in combinations(range(BYTES), 3) if chosen(t)]


def shingle_hashes(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of every run of ``words`` words, A-Z in lower case, repeats included."""
    tokens = text.lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    joined = b" ".join(tokens)
    if len(tokens) <= words:
        return np.array([xxhash.xxh64_intdigest(joined, HASH_SEED)], np.uint64)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = [0, *(ends[:-words] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    pairs = zip(starts, ends[words - 1 :].tolist(), strict=True)
    return np.fromiter((digest(joined[i:j], HASH_SEED) for i, j in pairs), np.uint64, len(starts))


def majority_bits(hashes: np.ndarray) -> int:
    """The fingerprint: a bit is 1 if it is set in over half the hashes."""
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASH_BLOCK):
        rows = np.unpackbits(hashes[i : i + HASH_BLOCK].view(np.uint8), bitorder="little").reshape(-1, 64)
        whole = len(rows) // 128 * 128  # 128 ones still fit a byte
        counts += rows[:whole].reshape(-1, 128, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        counts += rows[whole:].sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and the 64-bit ``fingerprint`` (as a signed long) of every row.

    A text of fewer than ``words`` words is one shingle; a text without words,
    or null, has fingerprint zero.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [majority_bits(shingle_hashes(t, words)) for t in utf8(batch.column("text"))]
            yield pa.record_batch([batch.column("key"), pa.array(found, pa.int64())], ["key", "fingerprint"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(compute, f"key {kind}, fingerprint bigint").withColumnRenamed("key", key)


def _postings(prints: DataFrame) -> DataFrame:
    """One row per fingerprint and triple: ``slot`` names triple and bytes."""
    byte = [F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(F.lit(255)) for p in range(BYTES)]

    def slot(number: int, triple: tuple[int, int, int]) -> Column:
        a, b, c = (byte[p] for p in triple)
        return F.lit(number << 24) + a * (1 << 16) + b * (1 << 8) + c

    slots = F.array(*[slot(n, t) for n, t in enumerate(covering_triples())])
    return prints.select("fingerprint", F.explode(slots).alias("slot"))


def _group_links(slots: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within posting lists, which stand sorted by slot.

    Rows are compared with those 1, 2, 3, ... places on in the same list. The
    result ties each row to the first row of the part of its list it is
    connected to, so it has fewer rows than the lists.
    """
    root = np.arange(len(prints))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    left, step = np.arange(len(prints)), 1
    while True:
        left = left[left + step < len(prints)]
        left = left[slots[left] == slots[left + step]]
        if not len(left):
            break
        open_ = left[root[left] != root[left + step]]
        differing = prints[open_] ^ prints[open_ + step]
        shared = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
        near = (shared >= BYTES - distance) & (np.bitwise_count(differing) <= distance)
        if near.any():
            for i in open_[near].tolist():
                a, b = top(i), top(i + step)
                root[max(a, b)] = min(a, b)
            while not np.array_equal(root, root[root]):
                root = root[root]
        step += 1
    linked = np.flatnonzero(root != np.arange(len(root)))
    return prints[linked], prints[root[linked]]


def _link_lists(batches: Iterator[pa.RecordBatch], distance: int, limit: int | None) -> Iterator[pa.RecordBatch]:
    """Links (slot null) of the sorted posting lists of a partition. The rows
    of a list longer than ``limit`` come back as they are (b null)."""
    slots, prints, long_list = np.empty(0, np.int64), np.empty(0, np.uint64), None

    def links(n: int) -> pa.RecordBatch:
        a, b = _group_links(slots[:n], prints[:n], distance)
        return pa.record_batch([pa.nulls(len(a), pa.int64()), pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["slot", "a", "b"])

    def passed_on(n: int) -> pa.RecordBatch:
        return pa.record_batch([pa.array(slots[:n]), pa.array(prints[:n].view(np.int64)), pa.nulls(n, pa.int64())], ["slot", "a", "b"])

    for batch in batches:
        slots = np.concatenate([slots, batch.column("slot").to_numpy()])
        prints = np.concatenate([prints, batch.column("fingerprint").to_numpy().view(np.uint64)])
        if long_list is not None:
            n = int(np.searchsorted(slots, long_list, "right"))
            yield passed_on(n)
            slots, prints, long_list = slots[n:], prints[n:], long_list if n == len(slots) else None
        if len(slots) > (limit or LIST_BLOCK):
            n = int(np.searchsorted(slots, slots[-1], "left"))
            if n:
                yield links(n)
                slots, prints = slots[n:], prints[n:]
            if limit and len(slots) > limit:
                long_list = int(slots[-1])
                yield passed_on(len(slots))
                slots, prints = slots[:0], prints[:0]
    yield links(len(slots))


def near_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE, limit: int = LIST_BLOCK) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``distance``
    (at most 4) differing bits of each other, directly or through others.

    Posting lists longer than ``limit`` are cut into blocks, and every two
    blocks of a list are compared in a task of their own.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be from 0 to {MAX_DISTANCE}")
    schema = "slot bigint, a bigint, b bigint"
    lists = _postings(prints).repartition("slot").sortWithinPartitions("slot")
    found = stored(lists.mapInArrow(lambda rows: _link_lists(rows, distance, limit), schema), "near-fingerprints")
    links, rest = found.filter("b is not null").select("a", "b"), found.filter("b is null").select("slot", "a")
    if rest.isEmpty():
        return links
    blocks = rest.groupBy("slot").agg(F.ceil(F.count("*") / (limit / 2)).alias("blocks"))
    rest = rest.join(blocks, "slot").withColumn("own", F.pmod(F.xxhash64("a"), F.col("blocks")))
    rest = rest.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    pair = F.xxhash64("slot", F.least("own", "other"), F.greatest("own", "other"))
    lists = rest.select(pair.alias("slot"), F.col("a").alias("fingerprint")).repartition("slot").sortWithinPartitions("slot")
    more = lists.mapInArrow(lambda rows: _link_lists(rows, distance, None), schema)
    return links.union(more.select("a", "b"))


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """Groups of near-duplicate documents.

    Returns one row per row of ``docs``: ``key``, ``fingerprint`` (a signed
    long) and ``component_id``, the smallest ``key`` among all documents
    reachable over links of at most ``distance`` differing bits, itself
    included. Texts without words, null ones too, have fingerprint zero and
    link like any other. Repeated rows stay repeated; a null key stays null and
    is passed over when the smallest is sought. Other columns are not read.
    """
    prints = stored(fingerprints(docs, key, text, words), "fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "distinct-fingerprints")
    linked = connected_components(near_fingerprints(first.select("fingerprint"), distance))
    member = first.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    member = member.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    member = member.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(member, "fingerprint").select(key, "fingerprint", "component_id")


def without_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest key.

    Rows that repeat a key are one document, of which one row stays. Rows
    without a key can't be told apart and all stay.
    """
    found = near_duplicates(docs, key, text, words, distance).groupBy(key)
    found = stored(found.agg(F.max(F.col(key) == F.col("component_id")).alias("first"), F.count("*").alias("rows")), "near-duplicates")
    # Most documents are alone and unrepeated; their texts needn't be sent to a join.
    some, alone = parted(docs, found.filter("not first or rows > 1").select(key), key)
    left = some.join(found.filter("not first").select(key), key, "left_anti").select(*docs.columns)
    repeated = found.filter((F.col("rows") > 1) & F.col(key).isNotNull()).select(key)
    if repeated.isEmpty():
        return alone.union(left)
    order = Window.partitionBy(key).orderBy(F.xxhash64(*docs.columns))
    once = left.join(repeated, key, "left_semi").withColumn("__place", F.row_number().over(order)).filter("__place = 1")
    return alone.union(left.join(repeated, key, "left_anti").select(*docs.columns)).union(once.select(*docs.columns))
