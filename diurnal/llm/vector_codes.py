"""Short codes for vectors: each part of a vector is replaced by the nearest of a few entries.

Components become whole numbers first, so that sums and distances are exact
and the codes don't depend on how rows are split over tasks.

The nearest entry is sought by grid cells. All parts that fall into one cell
share a short list of entries: one whose smallest distance to the cell's box is
above another's largest can't be nearest anywhere in it. Tasks remember the
lists of the cells they met and work out only the listed distances.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import stored

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096

#: Cells that a task remembers for one part, and parts worked on at once.
CELLS, BLOCK = 200_000, 1 << 14


def usable(vector: Column) -> Column:
    """Whether a vector has components and all are finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def whole_numbers(column: pa.Array, scale: int) -> np.ndarray:
    """Vectors of one length as rows of floor(scale * x)."""
    flat = np.floor(column.flatten().to_numpy().astype(np.float64) * scale)
    # Squared distances between two vectors have to fit 64 bits.
    length = len(flat) // max(len(column), 1)
    if len(flat) and np.abs(flat).max() > 2**30 / max(length, 1) ** 0.5:
        raise OverflowError("vector components are too large for exact distances; scale the vectors down")
    return flat.astype(np.int64).reshape(len(column), -1)


@dataclass
class NearestEntry:
    """Finds the nearest of ``entries`` (rows of whole numbers) for many parts."""

    entries: np.ndarray
    width: int = 0
    listed: dict[bytes, int] = field(default_factory=dict)
    masks: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self) -> None:
        # Cells a little smaller than the entries' spread tell entries apart and still repeat.
        spread = self.entries.std(axis=0).mean() if self.entries.size else 0
        self.width = self.width or max(1, int(spread))

    def candidates(self, cells: np.ndarray) -> np.ndarray:
        """For each cell which entries can be nearest somewhere in it."""
        low = cells[:, None, :] * self.width
        high = low + self.width - 1
        below, above = low - self.entries, self.entries - high
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
        return least <= most.min(axis=1, keepdims=True)

    def _lists(self, parts: np.ndarray) -> np.ndarray:
        cells = np.ascontiguousarray(np.floor_divide(parts, self.width))
        if not parts.shape[1]:
            return np.ones((len(parts), len(self.entries)), bool)
        keys = cells.view(np.dtype((np.void, cells.dtype.itemsize * cells.shape[1]))).ravel().tolist()
        if len(self.listed) > CELLS:
            self.listed, self.masks = {}, []
        new = {key: i for i, key in enumerate(keys) if key not in self.listed}
        if new:
            self.listed.update(zip(new, range(len(self.listed), len(self.listed) + len(new)), strict=True))
            self.masks.append(self.candidates(cells[list(new.values())]))
            self.masks = [np.concatenate(self.masks)]
        return self.masks[0][np.fromiter(map(self.listed.__getitem__, keys), np.int64, len(keys))]

    def __call__(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of each part's nearest entry, the first of equal ones."""
        index, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
        for i in range(0, len(parts), BLOCK):
            some = parts[i : i + BLOCK]
            row, entry = np.nonzero(self._lists(some))
            away = ((some[row] - self.entries[entry]) ** 2).sum(axis=1)
            start = np.searchsorted(row, np.arange(len(some)))
            nearest = np.minimum.reduceat(away, start)
            first = np.minimum.reduceat(np.where(away == nearest[row], entry, len(self.entries)), start)
            index[i : i + BLOCK], distance[i : i + BLOCK] = first, nearest
        return index, distance


@dataclass(frozen=True)
class Codebooks:
    """For each part of a vector its entries; vectors have ``length`` components."""

    entries: list[np.ndarray]
    length: int
    scale: int = SCALE

    def parts(self, vectors: np.ndarray) -> list[np.ndarray]:
        return _cut(vectors, len(self.entries))

    def sha256(self) -> str:
        """Digest of all components in decimal, by part, entry and place, joined by commas."""
        numbers = (str(x) for part in self.entries for entry in part.tolist() for x in entry)
        return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def _cut(vectors: np.ndarray, parts: int) -> list[np.ndarray]:
    edges = [vectors.shape[1] * i // parts for i in range(parts + 1)]
    return [vectors[:, a:b] for a, b in zip(edges, edges[1:], strict=False)]


def _sums(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """Sum and number of the parts nearest to each entry, by component, one row a task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntry(entries) for entries in books.entries]
        sums = [np.zeros((len(entries), entries.shape[1] + 1), np.int64) for entries in books.entries]
        for batch in batches:
            for find, total, part in zip(nearest, sums, books.parts(whole_numbers(batch.column(0), books.scale)), strict=True):
                index, _ = find(part)
                order = np.argsort(index, kind="stable")
                used, start = np.unique(index[order], return_index=True)
                if len(used):
                    total[used, :-1] += np.add.reduceat(part[order], start, axis=0)
                    total[used, -1] += np.diff([*start, len(order)])
        flat = np.concatenate([total.ravel() for total in sums])
        yield pa.record_batch([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "total"])

    return vectors.select("vector").mapInArrow(add, "place bigint, total bigint")


def train(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> Codebooks:
    """Codebooks fitted to all usable rows of ``vectors``.

    Each part of the vectors with the ``entries`` smallest keys starts as an
    entry. A round assigns every part to its nearest entry and moves the entry
    to their mean, rounded down; entries without parts stay. If the length isn't
    a multiple of ``parts``, parts differ by one component. A repeated key counts
    once in the start, with its smallest vector; rows without a key aren't used
    for it. Fewer keys make fewer entries, an empty table none.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector")).filter(usable(F.col("vector")))
    lengths = [r[0] for r in rows.select(F.size("vector")).distinct().limit(2).collect()]
    if len(lengths) > 1:
        raise ValueError("vectors differ in length")
    keys = [r[0] for r in rows.select("key").filter("key is not null").distinct().orderBy("key").limit(entries).collect()]
    first = rows.filter(F.col("key").isin(keys)).groupBy("key").agg(F.min("vector").alias("vector")).orderBy("key").collect()
    if not first:
        return Codebooks([np.empty((0, 0), np.int64)] * parts, 0, scale)
    start = whole_numbers(pa.array([r["vector"] for r in first], pa.list_(pa.float64())), scale)
    books = Codebooks(_cut(start, parts), lengths[0], scale)
    for _ in range(rounds):
        found = _sums(rows, books).groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
        flat, moved = np.array([r["total"] for r in found], np.int64), []
        for part in books.entries:
            size = part.shape[0] * (part.shape[1] + 1)
            total, flat = flat[:size].reshape(len(part), -1), flat[size:]
            moved.append(np.where(total[:, -1:] > 0, np.floor_divide(total[:, :-1], np.maximum(total[:, -1:], 1)), part))
        books = Codebooks(moved, books.length, scale)
    return books


def encode(vector: Column, books: Codebooks) -> Column:
    """A struct column over usable vectors of the codebooks' length: ``code``, a
    byte for each part with the index of its nearest entry (the first of equal
    ones), and ``error``, the squared distances summed over the parts."""
    if any(len(part) > 256 for part in books.entries):
        raise ValueError("an index above 255 doesn't fit its byte")

    @F.arrow_udf("struct<code:binary,error:bigint>")
    def coded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        nearest = [NearestEntry(entries) for entries in books.entries]
        for column in columns:
            found = [find(part) for find, part in zip(nearest, books.parts(whole_numbers(column, books.scale)), strict=True)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            errors = np.sum([distance for _, distance in found], axis=0, dtype=np.int64)
            yield pa.StructArray.from_arrays([pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(errors)], ["code", "error"])

    return coded(vector)


def compress(vectors: DataFrame, books: Codebooks, key: str = "vec_id", vector: str = "embedding", group: str = "label") -> DataFrame:
    """``key``, ``code`` and ``error`` of every usable row, as :func:`encode`
    gives them, with ``group_error``, the error summed over all rows of equal
    ``group`` (null ones together)."""
    rows = vectors.select(F.col(key), F.col(group).alias("__group"), F.col(vector).cast("array<double>").alias("__vector"))
    rows = rows.filter(usable(F.col("__vector"))).withColumn("__found", encode(F.col("__vector"), books))
    rows = stored(rows.select(key, "__group", F.col("__found.code").alias("code"), F.col("__found.error").alias("error")), "vector-codes")
    totals = rows.groupBy(F.col("__group").alias("__same")).agg(F.sum("error").alias("group_error"))
    return rows.join(totals, F.col("__group").eqNullSafe(F.col("__same"))).select(key, "code", "error", "group_error")
