"""Documents whose sets of word n-grams overlap, by a blocked sparse matrix product.

The matrix has a row per document and a column per n-gram; its product with
itself counts the n-grams that two documents share. Two things keep the product
small:

- The columns fall into blocks, more for longer documents. Documents that link
  can differ in so few n-grams that they agree on all columns of some block. Only
  rows that do are multiplied. A block is known by its number and a digest of the
  n-grams a document has in it.
- Rows that meet, directly or through others, are multiplied together in tasks of
  bounded size. Shared n-grams are counted for one row at a time, and pairs below the
  bound that follows from their sizes are dropped. A row that already hangs
  together with all others it could add to is passed over, so a group of near
  copies costs a few rows of the product and not all pairs.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .key_filter import parted
from .simhash import shingle_hashes
from .storage import stored, utf8

SHINGLE_WORDS, PERCENT = 3, 90

#: Blocks beyond those needed, so that two rows also agree on one that isn't empty.
SPARE = 2
#: N-grams of the rows that a task multiplies together.
PRODUCT = 1 << 21
#: Documents whose blocks are compared before they are sent to other tasks.
BATCH = 1 << 13

ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Sizes:
    """What the sizes of two sets allow if the intersection is to hold ``percent``
    of the union. Sets of one size class link within it and with the next one."""

    percent: int = PERCENT
    starts: list[int] = field(default_factory=lambda: [1])

    def band(self, size: int) -> int:
        """The class of a size; a set of the class after the next is too large to link."""
        while self.starts[-1] <= size:
            self.starts.append(self.starts[-1] * 100 // self.percent + 1)
        return bisect_right(self.starts, size) - 1

    def blocks(self, band: int) -> int:
        """Column blocks for pairs whose smaller set is in ``band``; none if they
        would have to be equal."""
        smaller = self.starts[band + 1] - 1
        both = smaller + smaller * 100 // self.percent
        differing = both * (100 - self.percent) // (100 + self.percent)
        return differing + 1 + SPARE if differing else 0

    def linked(self, shared: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        return 100 * shared >= self.percent * (one + other - shared)


def block_digests(grams: np.ndarray, sizes: Sizes) -> np.ndarray:
    """Digests of a set's columns (hashes, ascending) by block."""
    band, found = sizes.band(len(grams)), []
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams * ODD ^ grams >> np.uint64(29), dtype=np.uint64)])
    for scheme in range(max(band - 1, 0), band + 1):
        blocks = sizes.blocks(scheme)
        if not blocks:
            continue
        # The upper half of a hash says which block its column belongs to.
        block = (grams >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
        edges = np.searchsorted(block, np.arange(blocks + 1, dtype=np.uint64))
        digest = (sums[edges[1:]] - sums[edges[:-1]] + np.arange(1, blocks + 1, dtype=np.uint64)) * ODD + np.uint64(scheme)
        empty = edges[1:] == edges[:-1]
        # Rows agree on more than SPARE blocks, so up to SPARE empty ones can go.
        found.append(digest if empty.sum() > SPARE else digest[~empty])
    return np.concatenate([*found, np.empty(0, np.uint64)]).view(np.int64)


def _described_set(text: bytes, words: int) -> tuple[np.ndarray, int | None]:
    """Hashes of a text's n-grams, ascending, and a digest of them."""
    grams = np.unique(shingle_hashes(text, words))
    return grams, int.from_bytes(xxhash.xxh64_digest(grams.tobytes()), signed=True) if len(grams) else None


def _described(rows: DataFrame, words: int, sizes: Sizes) -> DataFrame:
    """Per row of key and text: size of its set, a digest of it, null for an
    empty one, and its block digests."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64())]
        for batch in batches:
            found = []
            for text in utf8(batch.column("text")):
                grams, node = _described_set(text, words)
                found.append((len(grams), node, block_digests(grams, sizes) if len(grams) else None))
            columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)]
            yield pa.record_batch([batch.column("key"), *columns], ["key", "n", "node", "blocks"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(describe, f"key {kind}, n bigint, node bigint, blocks array<bigint>")


def _stars(digests: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of rows in order of digest: which are the first of theirs, and links from
    the nodes of the others to the node of the first."""
    first = np.ones(len(digests), bool)
    first[1:] = digests[1:] != digests[:-1]
    top = nodes[first][np.cumsum(first) - 1]
    other = nodes != top
    return first, *np.unique(np.stack([nodes[other], top[other]]), axis=1)


def _meetings(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all sets with an equal block digest."""

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each digest in some documents (b null), and links of the others (digest null)."""
        for whole in batches:
            for i in range(0, len(whole), BATCH):
                nodes, blocks = whole.slice(i, BATCH).columns
                digests, nodes = blocks.flatten().to_numpy(), np.repeat(nodes.to_numpy(), blocks.value_lengths().to_numpy())
                order = np.argsort(digests, kind="stable")
                first, a, b = _stars(digests[order], nodes[order])
                posts = [pa.array(digests[order][first]), pa.array(nodes[order][first]), pa.nulls(first.sum(), pa.int64())]
                yield pa.record_batch(posts, ["digest", "a", "b"])
                yield pa.record_batch([pa.nulls(len(a), pa.int64()), pa.array(a), pa.array(b)], ["digest", "a", "b"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), np.int64)
        for batch in batches:
            digests, nodes = np.concatenate([held, [column.to_numpy() for column in batch.columns]], axis=1)
            first, a, b = _stars(digests, nodes)
            held = np.array([digests[first][-1:], nodes[first][-1:]])
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    posts = sets.filter("size(blocks) > 0").select("node", "blocks").mapInArrow(posted, "digest bigint, a bigint, b bigint")
    posts = stored(posts, "ngram-blocks")
    met = posts.filter("digest is not null").select("digest", "a").repartition("digest").sortWithinPartitions("digest")
    return met.mapInArrow(joined, "a bigint, b bigint").union(posts.filter("digest is null").select("a", "b"))


def product_links(grams: np.ndarray, size: np.ndarray, sizes: Sizes) -> np.ndarray:
    """For each row of a sparse matrix the first row it is connected to by links.

    ``grams`` holds the columns of all rows one after the other, ``size`` how many each has.
    """
    start = np.concatenate([[0], np.cumsum(size)])
    order = np.argsort(grams, kind="stable")
    rows, ordered = np.repeat(np.arange(len(size)), size)[order], grams[order]
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    column = np.empty(len(ordered), np.int64)
    column[order] = np.cumsum(new) - 1
    first = np.append(np.flatnonzero(new), len(ordered))

    root, weight = list(range(len(size))), [1] * len(size)

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    largest, left = 0, range(len(size))
    while left:
        waiting = []
        for i in left:
            # Pairs within the largest group need no count; its rows come last.
            if top(i) == largest:
                waiting.append(i)
                continue
            columns = column[start[i] : start[i + 1]]
            length = first[columns + 1] - first[columns]
            columns, length = columns[length > 1], length[length > 1]
            within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            met, shared = np.unique(rows[np.repeat(first[columns], length) + within], return_counts=True)
            for j in met[sizes.linked(shared, size[i], size[met])].tolist():
                a, b = sorted((top(i), top(j)))
                if a != b:
                    root[b] = a
                    weight[a] += weight[b]
                    if b == largest or weight[a] > weight[largest]:
                        largest = a
        left = [i for i in waiting if top(i) != largest]
    return np.array([top(i) for i in range(len(size))], np.int64)


def _links(sets: DataFrame, sizes: Sizes) -> DataFrame:
    """Links (a, b) within cells of ``sets`` (cell, node, grams)."""

    def multiply(table: pa.Table) -> pa.Table:
        grams = table["grams"].combine_chunks()
        nodes, size = table["node"].to_numpy(), grams.value_lengths().to_numpy().astype(np.int64)
        root = product_links(grams.flatten().to_numpy(), size, sizes)
        hung = root != np.arange(len(root))
        return pa.table({"a": nodes[hung], "b": nodes[root[hung]]})

    return sets.groupBy("cell").applyInArrow(multiply, "a bigint, b bigint")


def _cells(members: DataFrame, product: int) -> DataFrame:
    """``members`` (node, component, n) with the ``cell`` in which it is
    multiplied. Small components share cells; one too large for a task is dealt into
    parts, and every two of them make a cell."""
    size = members.groupBy("component").agg(F.sum("n").alias("size"))
    size = size.withColumn("parts", F.ceil(2 * F.col("size") / product))
    total = size.agg(F.sum("size")).first()[0] or 0
    rows = members.join(size, "component")
    small = F.pmod(F.xxhash64("component"), F.lit(max(1, 2 * total // product)))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1), lambda i: i != part)
    pair = F.transform(others, lambda i: F.xxhash64("component", F.least(i, part), F.greatest(i, part)))
    return rows.select("node", F.explode(F.when(F.col("parts") <= 2, F.array(small)).otherwise(pair)).alias("cell"))


def overlapping_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, percent: int = PERCENT, product: int = PRODUCT
) -> DataFrame:
    """Groups of documents linked by the n-grams they share.

    A document's set holds its different runs of ``words`` words, A-Z in lower
    case; with fewer words, the whole sequence. Two documents link if the
    intersection of their sets has at least ``percent`` (50 to 100) hundredths of the size of the union.

    Returns one row per row of ``docs``: ``key``, ``n_shingles``, the size of the
    set, and ``component_id``, the smallest key reachable over links, itself
    included. A text that is null or has no words has an empty set and links with
    nothing. Rows without a key link nothing either and have no component; rows
    that repeat a key each count with their own text. Other columns aren't read.
    N-grams and sets are told apart by 64-bit hashes.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100")
    sizes = Sizes(percent)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sets = stored(_described(rows, words, sizes), "ngram-sets")
    keyed = sets.filter("key is not null and node is not null")
    members = stored(connected_components(_meetings(keyed)), "ngram-meetings")

    # The texts of the documents that met, one for each set, are read again.
    first = keyed.groupBy("node").agg(F.min("key").alias("first"), F.max("n").alias("n"))
    members = stored(members.join(first, "node"), "ngram-members")

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_described_set(text, words) for text in utf8(batch.column("text"))]
            # A repeated key may come with another text.
            found = [(node, gram.view(np.int64)) for (gram, node), wanted in zip(found, batch.column("node").to_pylist(), strict=True) if node == wanted]
            yield pa.record_batch([pa.array([n for n, _ in found], pa.int64()), pa.array([g for _, g in found], pa.list_(pa.int64()))], ["node", "grams"])

    keys = members.select(F.col("first").alias("key"), "node")
    wanted = parted(rows, keys, "key")[0].join(keys, "key").select("node", "text")
    wanted = wanted.mapInArrow(grams, "node bigint, grams array<bigint>").groupBy("node").agg(F.first("grams").alias("grams"))
    linked = connected_components(_links(wanted.join(_cells(members, product), "node"), sizes))

    nodes = keyed.groupBy("node").agg(F.min("key").alias("first"), F.count("*").alias("rows")).join(linked, "node", "left")
    nodes = nodes.filter("rows > 1 or component is not null").withColumn("component", F.coalesce("component", "node"))
    smallest = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    nodes = stored(nodes.join(smallest, "component").select("node", "component_id"), "ngram-groups")
    found = sets.select("key", "n", "node").join(nodes, "node", "left")
    component = F.when(F.col("key").isNotNull(), F.coalesce("component_id", "key"))
    return found.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"))
