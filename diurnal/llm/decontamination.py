"""Benchmark passages in documents, copied or paraphrased, by latent semantics.

Benchmark items are cut into short passages with TF-IDF weights, the document
frequencies counted over the whole corpus. A randomised singular value
decomposition, run as joins and sums over the passages, gives each term a place
in a small latent space. Every run of words in a document whose weight lies
mostly in benchmark terms is placed there too and compared with the passages by
cosine. What comes near is checked word by word: the longest common subsequence
with the item must cover most of it, or half of it with its answer close by.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import TEXTS_AT_ONCE, stored, strings

#: Words of a passage, dimensions of the latent space and spare ones while it is sought.
PASSAGE_WORDS, DIMENSIONS, SPARE = 12, 64, 8
#: Cosine from which a passage is a candidate, the share of a run's weight that
#: must lie in known terms and the share of the passage's that the run must have.
#: A single rare term can bring a run near a passage, but has little of its weight.
NEAR, KNOWN, SHARED = 0.6, 0.4, 0.4
#: Share of an item's words to find in order: alone, or with its answer.
COPIED, PARAPHRASED = 0.8, 0.5
#: Items of fewer words say too little to be recognised.
LEAST_WORDS = 5
#: Benchmark passages searched for in one pass over the documents.
PASSAGES_AT_ONCE = 10_000
WORD = re.compile(r"\w+")
#: What parts words: characters beyond ASCII, and a table that makes spaces of ASCII ones.
NO_WORD = re.compile(r"[^\x00-\x7f\w]+")
SPACED = bytes(i if i > 127 or WORD.match(chr(i)) else 32 for i in range(256))
FOUND = "array<struct<item_id:bigint,start:bigint,cosine:double,share:double,answer:boolean>>"


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def word_ids(texts: pa.Array, terms: pa.Array) -> Iterator[tuple[str, np.ndarray]]:
    """Each text with the places of its words in ``terms``, -1 for other words.

    Most words of a corpus are rare, so looking them up by the few terms is far
    quicker than remembering each. An empty text counts as one unknown word.
    """
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        some = list(strings(texts.slice(start, TEXTS_AT_ONCE)))
        lowered = (text.lower() for text in some)
        spaced = [text if text.isascii() else NO_WORD.sub(" ", text) for text in lowered]
        words = pc.ascii_split_whitespace(pa.array([text.encode().translate(SPACED).strip() for text in spaced], pa.string()))
        ids = pc.index_in(words.flatten(), value_set=terms).fill_null(-1).to_numpy()
        yield from zip(some, np.split(ids, words.offsets.to_numpy()[1:-1]), strict=True)


def common_words(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, a bit of a number per word of ``a``."""
    at: dict[str, int] = {}
    for i, word in enumerate(a):
        at[word] = at.get(word, 0) | 1 << i
    every = (1 << len(a)) - 1
    left = every
    for word in b:
        hit = left & at.get(word, 0)
        left = (left + hit | left - hit) & every
    return len(a) - left.bit_count()


@dataclass(frozen=True)
class Item:
    """One benchmark item: its words, and those of its answer."""

    item_id: int
    words: list[str]
    answer: list[str]


@dataclass(frozen=True)
class Index:
    """Benchmark passages in latent space. ``squares`` has the squares of the terms'
    weights, then a zero for padding and the square for words that no item has.
    ``passage_size`` has the number of a passage's words, fewer for short items,
    whose passages come first.
    ``passage_shares`` has the share of each passage's weight in each of its terms."""

    items: list[Item]
    terms: dict[str, int]
    squares: np.ndarray
    places: np.ndarray
    passages: np.ndarray
    passage_size: np.ndarray
    passage_terms: np.ndarray
    passage_shares: np.ndarray
    passage_item: np.ndarray
    passage_start: np.ndarray


def _items(rows: list, answer: str | None) -> list[Item]:
    """Items of enough words. Without an answer of its own, an item's is its last sentence."""
    found = []
    for row in rows:
        text = row["text"]
        last = re.split(r"[.!?]\s+", text.strip())[-1]
        item = Item(row["item_id"], words_of(text), words_of(row[answer] or "" if answer else last))
        if len(item.words) >= LEAST_WORDS:
            found.append(item)
    return found


def document_frequencies(docs: DataFrame, terms: dict[str, int], text: str = "text") -> tuple[np.ndarray, int]:
    """In how many rows of ``docs`` each term (numbered from 0) is, and the number of rows."""
    shared = docs.sparkSession.sparkContext.broadcast(list(terms))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found, rows = pa.array(shared.value, pa.string()), np.zeros(len(shared.value) + 1, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for _, ids in word_ids(batch.column("text"), known):
                found[ids] += 1  # once for each id, however often it is there
        found[-1] = rows
        term = np.flatnonzero(found)
        yield pa.record_batch({"term": pa.array(term, pa.int64()), "n": pa.array(found[term], pa.int64())})

    counts = docs.select(F.col(text).alias("text")).mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n"))
    found = np.zeros(len(terms) + 1, np.int64)
    for term, n in counts.collect():
        found[term] = n
    return found[:-1], int(found[-1])


def _times(matrix: DataFrame, factor: DataFrame, by: str, to: str, size: int) -> DataFrame:
    """The product of a sparse matrix (row, column, weight) and a dense factor
    (id, v): for each ``to`` the weighted sum of the vectors of its ``by``."""
    sums = [F.sum(F.col("weight") * F.col("v")[i]) for i in range(size)]
    found = matrix.join(factor, F.col(by) == F.col("id")).groupBy(to).agg(F.array(*sums).alias("v"))
    return found.withColumnRenamed(to, "id")


def _gram(factor: DataFrame, size: int) -> np.ndarray:
    """The inner products of a factor's columns, summed within tasks first."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            v = batch.column("v").flatten().to_numpy().reshape(-1, size)
            total += v.T @ v
        yield pa.record_batch({"sums": pa.array([total.ravel()], pa.list_(pa.float64()))})

    parts = factor.select("v").mapInArrow(partial, "sums array<double>").collect()
    return np.sum([np.array(p["sums"]) for p in parts], axis=0).reshape(size, size) if parts else np.zeros((size, size))


def _whitener(gram: np.ndarray, size: int) -> np.ndarray:
    """A map that makes a factor's columns orthonormal, strongest first; columns
    without a direction of their own become zero."""
    values, vectors = np.linalg.eigh(gram)
    values, vectors = values[::-1][:size], vectors[:, ::-1][:, :size]
    kept = values > max(values[0], 1e-300) * 1e-10
    return vectors * np.where(kept, 1 / np.sqrt(np.where(kept, values, 1)), 0)


def _orthonormal(factor: DataFrame, size: int) -> DataFrame:
    factor = stored(factor, "factor")
    turn = _whitener(_gram(factor, size), size)

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = batch.column("v").flatten().to_numpy().reshape(-1, size) @ turn
            yield pa.record_batch({"id": batch.column("id"), "v": pa.array(list(v), pa.list_(pa.float64()))})

    return factor.mapInArrow(turned, "id bigint, v array<double>")


def term_places(matrix: DataFrame, terms: int, dimensions: int = DIMENSIONS, rounds: int = 1) -> np.ndarray:
    """The leading right singular vectors of a matrix (row, column, weight).

    Its product with random vectors spans nearly the same space as its leading
    left singular vectors, the more so after ``rounds`` of power iteration. One
    more product gives a small matrix with the same right singular vectors.
    """
    size = dimensions + SPARE
    chance = lambda i, salt: (F.pmod(F.xxhash64("id", i, F.lit(salt)), F.lit(1 << 30)) + 1) / ((1 << 30) + 1)
    normal = F.transform(F.sequence(F.lit(1), F.lit(size)), lambda i: F.sqrt(-2 * F.log(chance(i, 0))) * F.cos(2 * np.pi * chance(i, 1)))
    start = matrix.select(F.col("column").alias("id")).distinct().select("id", normal.alias("v"))
    span = _orthonormal(_times(matrix, start, "column", "row", size), size)
    for _ in range(rounds):
        back = _orthonormal(_times(matrix, span, "row", "column", size), size)
        span = _orthonormal(_times(matrix, back, "column", "row", size), size)
    small = stored(_times(matrix, span, "row", "column", size), "factor")
    turn = _whitener(_gram(small, size), dimensions)
    found = np.zeros((terms, dimensions))
    for row in small.toLocalIterator():
        found[row["id"]] = np.array(row["v"]) @ turn
    return found


def build_index(docs: DataFrame, items: list[Item], text: str = "text") -> Index:
    """The index of some benchmark items, with statistics of all ``docs``."""
    spark = docs.sparkSession
    terms = {term: i for i, term in enumerate(sorted({w for item in items for w in item.words}))}
    counts, rows = document_frequencies(docs, terms, text)
    weights = np.log((rows + 1) / (np.append(counts, 0) + 1)) + 1
    cut = [
        (n, start) for n, item in enumerate(items)
        for start in sorted({*range(0, len(item.words) - PASSAGE_WORDS, PASSAGE_WORDS // 2), max(0, len(item.words) - PASSAGE_WORDS)})
    ]
    cut.sort(key=lambda passage: min(PASSAGE_WORDS, len(items[passage[0]].words)))
    ids = [[terms[w] for w in items[n].words[start : start + PASSAGE_WORDS]] for n, start in cut]
    cells = [(row, column, float(weights[column] * n)) for row, found in enumerate(ids) for column, n in Counter(found).items()]
    matrix = stored(spark.createDataFrame(cells, "row bigint, column bigint, weight double"), "passages")
    places = np.vstack([term_places(matrix, len(terms)) * weights[:-1, None], np.zeros(DIMENSIONS)]).astype(np.float32)
    passages = np.array([places[found].sum(axis=0) for found in ids])
    passages /= np.maximum(np.linalg.norm(passages, axis=1, keepdims=True), 1e-12)
    listed = np.array([found + [-1] * (PASSAGE_WORDS - len(found)) for found in ids])
    squares = np.insert(weights**2, len(terms), 0.0)
    shares = np.where(listed < 0, 0, squares[listed])
    shares /= shares.sum(axis=1, keepdims=True)
    return Index(items, terms, squares, places, passages, (listed >= 0).sum(axis=1), listed, shares, np.array([n for n, _ in cut]), np.array([start for _, start in cut]))


def _shared_weight(run_ids: np.ndarray, row: np.ndarray, passage: np.ndarray, index: Index) -> np.ndarray:
    """For pairs of a run (a row of ``run_ids``) and a passage the share of the
    passage's weight in the run."""
    present = np.zeros((len(run_ids), len(index.terms) + 1), bool)
    present[np.arange(len(run_ids))[:, None], run_ids] = True
    return np.einsum("ij,ij->i", present[row[:, None], index.passage_terms[passage]], index.passage_shares[passage])


def _confirmed(words: list[str], start: int, item: Item) -> tuple[float, bool] | None:
    """Share of the item's words found in order around ``start`` and whether its
    answer is there; None if that is too little."""
    spare = max(4, len(item.words) // 4)
    near = words[max(0, start - spare) : start + len(item.words) + spare]
    share = common_words(item.words, near) / len(item.words)
    if share < PARAPHRASED:
        return None
    answer = bool(item.answer) and common_words(item.answer, near) >= COPIED * len(item.answer)
    return (share, answer) if share >= COPIED or answer else None


def find_items(text: str, ids: np.ndarray, index: Index) -> list[tuple[int, int, float, float, bool]]:
    """The items in a text with these word ids, each once: item_id, first word, cosine, share, answer."""
    words = None
    if len(ids) < PASSAGE_WORDS:  # padding weighs nothing
        ids = np.concatenate([ids, np.full(PASSAGE_WORDS - len(ids), -2, np.int32)])
    squares = index.squares[ids]
    totals, knowns = (np.concatenate([[0], np.cumsum(x)]) for x in (squares, squares * (ids >= 0)))
    found: dict[int, tuple] = {}
    runs_of = []
    for size in np.unique(index.passage_size).tolist():
        # Runs are as long as the passages sought, so that the words around a short item don't hide it.
        total, known = (x[size:] - x[:-size] for x in (totals, knowns))
        starts = np.flatnonzero((known > 0) & (known >= KNOWN * total))
        runs_of += [(size, starts[i : i + 512]) for i in range(0, len(starts), 512)]
    for size, at in runs_of:
        first, last = np.searchsorted(index.passage_size, [size, size + 1])
        run_ids = np.where(ids < 0, len(index.terms), ids)[at[:, None] + np.arange(size)]
        runs = index.places[run_ids].sum(axis=1)
        cosine = runs @ index.passages[first:last].T / np.maximum(np.linalg.norm(runs, axis=1, keepdims=True), 1e-12)
        row, passage = np.nonzero(cosine >= NEAR)
        score, passage = cosine[row, passage], passage + first
        near = _shared_weight(run_ids, row, passage, index) >= SHARED
        row, passage, score = row[near], passage[near], score[near]
        tried = set()
        for k in np.argsort(-score, kind="stable").tolist():
            n, begins = int(index.passage_item[passage[k]]), int(at[row[k]] - index.passage_start[passage[k]])
            if n in found or (n, begins) in tried:
                continue
            tried.add((n, begins))
            words = words or words_of(text)
            if checked := _confirmed(words, begins, index.items[n]):
                found[n] = (index.items[n].item_id, max(0, begins), min(1.0, float(score[k])), *checked)
    return [found[n] for n in sorted(found)]


def contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", answer: str | None = None) -> Column:
    """A column of ``docs``: the benchmark items that each text holds.

    ``benchmark`` has ``item_id`` and ``text``, and may name a column with the
    answers. The column is an array of item_id, start (the item's first word in
    the text), cosine, share (of the item's words found in order) and answer;
    it is empty for null, empty and clean texts. Items without a text or of
    fewer than five words are never found, and repeated items are found each.
    A large benchmark is searched for in parts.
    """
    columns = ["item_id", "text", *([answer] if answer else [])]
    known = benchmark.filter("text is not null").select(*columns)
    passages = known.agg(F.sum(F.ceil(F.size(F.split("text", r"\s+")) * 2 / PASSAGE_WORDS))).first()[0] or 0
    parts = -(-int(passages) // PASSAGES_AT_ONCE)
    found = F.array().cast(FOUND)
    for part in range(parts):
        items = _items(known.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect(), answer)
        if items:
            found = F.concat(found, _search(docs, build_index(docs, items, text), text))
    return found


def _search(docs: DataFrame, index: Index, text: str) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(index)
    names = ["item_id", "start", "cosine", "share", "answer"]

    @F.arrow_udf(FOUND)
    def search(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.bool_()]
        kind = pa.list_(pa.struct(list(zip(names, kinds, strict=True))))
        known = pa.array(list(shared.value.terms), pa.string())
        for column in columns:
            found = [[dict(zip(names, x, strict=True)) for x in find_items(text, ids, shared.value)] for text, ids in word_ids(column, known)]
            yield pa.array(found, kind)

    return search(docs[text])
