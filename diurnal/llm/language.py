"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to three bytes. What follows a
context is predicted from its own counts; a byte not seen there is reached by an
escape to the next shorter context, bytes already ruled out excluded (method
C). After training the statistics are frozen: the code length of a text under a
language is the sum of -log2 of its bytes' probabilities. The language with the
shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import utf8

UNKNOWN = "und"
ORDER = 3
#: Training rows per language, on average, and contexts kept per model.
TRAINING_ROWS, CONTEXTS = 2_000, 8_000
#: Bytes scored at once, and contexts whose chances are worked out at once.
BLOCK, CONTEXT_BLOCK = 1 << 20, 512
#: What stands before the first byte of a text.
PADDING = b" " * ORDER


def _lower(column: pa.Array) -> Iterator[bytes]:
    return utf8(pc.utf8_lower(column.fill_null("")))


def _grams(text: bytes) -> np.ndarray:
    """Every byte with the three before it, as one number."""
    data = np.frombuffer(PADDING + text, np.uint8).astype(np.uint32)
    return data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]


def gram_counts(texts: DataFrame) -> DataFrame:
    """How often each four bytes follow each other per language; ``texts`` has
    ``lang`` and ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), _lower(batch.column("text")), strict=True):
                by_language.setdefault(lang, []).append(_grams(text))
            for lang, grams in by_language.items():
                found, n = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.record_batch({"lang": [lang] * len(found), "gram": found.astype(np.int64), "n": n})

    return texts.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _frequent(gram: np.ndarray, n: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Contexts of all lengths, as (length, bytes as a number), most frequent first."""
    found = []
    for size in range(1, ORDER + 1):
        codes, of = np.unique(gram >> 8 & (1 << 8 * size) - 1, return_inverse=True)
        found.append(np.stack([-np.bincount(of, n, len(codes)).astype(np.int64), np.full(len(codes), size), codes]))
    ranked = np.concatenate(found, axis=1)
    order = np.lexsort(ranked[::-1])[:most]
    return list(zip(*ranked[1:, order].tolist(), strict=True))


@dataclass(frozen=True)
class Model:
    """Frozen statistics: for each kept context, following byte and language the
    code length in bits. ``contexts`` holds (length, bytes as a number)."""

    languages: list[str]
    contexts: np.ndarray
    bits: np.ndarray

    def context_of(self) -> np.ndarray:
        """For every three bytes the longest kept context they end with."""
        table = np.zeros(1 << 24, np.uint16)
        for size in range(1, ORDER + 1):
            rows = np.flatnonzero(self.contexts[:, 0] == size)
            ends = self.contexts[rows, 1]
            table.reshape(-1, 1 << 8 * size)[:, ends] = rows
        return table


def train(texts: DataFrame, contexts: int = CONTEXTS, rows: int = TRAINING_ROWS, order_by: str = "doc_id") -> Model:
    """Learn from the rows of ``texts`` with a ``lang`` and a ``text``.

    The fit uses a sample of about ``rows`` whole texts per language, chosen by
    a hash of ``order_by``, and keeps ``contexts`` (at most 65,535) contexts.
    Languages take turns in naming their most frequent ones; all others are
    scored by their shorter endings.
    """
    known = texts.filter("lang is not null and text is not null").select("lang", "text", F.col(order_by).alias("order"))
    sizes = known.groupBy("lang").agg(F.count("*").alias("size"))
    place = F.pmod(F.xxhash64("order"), F.lit(1 << 30)) / (1 << 30)
    # One row per language, of which the model itself holds far more on the driver.
    sample = known.join(F.broadcast(sizes), "lang").filter(place < rows / F.col("size")).select("lang", "text")
    counts = gram_counts(sample).orderBy("lang", "gram").toPandas()
    languages = sorted(counts["lang"].unique())
    lang = np.searchsorted(np.array(languages, object), counts["lang"].to_numpy(object)) if languages else np.empty(0, np.int64)
    gram, n = counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)

    turn: dict[tuple[int, int], int] = {}
    for i in range(len(languages)):
        for place, context in enumerate(_frequent(gram[lang == i], n[lang == i], contexts)):
            turn[context] = min(place, turn.get(context, place))
    kept = set(sorted(turn, key=lambda context: (turn[context], context))[: contexts - 1])
    kept |= {(s, c & (1 << 8 * s) - 1) for size, c in kept for s in range(1, size)}  # a kept context's endings
    listed = np.array([(0, 0), *sorted(kept)], np.int64)
    row_of = {(size, c): i for i, (size, c) in enumerate(listed.tolist())}

    # Chances of following bytes, single precision as the model has them in the end.
    chance = np.empty((len(listed), 256, len(languages)), np.float32)
    for size in range(ORDER + 1):
        rows_here = np.flatnonzero(listed[:, 0] == size)
        codes = listed[rows_here, 1]
        place_of = np.searchsorted(codes, context := gram >> 8 & (1 << 8 * size) - 1)
        place_of[(place_of == len(codes)) | (codes[np.minimum(place_of, len(codes) - 1)] != context if len(codes) else True)] = -1
        for i in range(0, len(codes), CONTEXT_BLOCK):
            some = codes[i : i + CONTEXT_BLOCK]
            hit = (place_of >= i) & (place_of < i + len(some))
            seen = np.zeros((len(some), 256, len(languages)))
            np.add.at(seen, (place_of[hit] - i, gram[hit] & 255, lang[hit]), n[hit])
            shorter = [row_of[size - 1, c & (1 << 8 * (size - 1)) - 1] for c in some.tolist()] if size else []
            below = chance[shorter].astype(float) if size else np.full(seen.shape, 1 / 256)
            kinds, sums = (seen > 0).sum(axis=1, keepdims=True), seen.sum(axis=1, keepdims=True)
            left = np.where(seen > 0, 0, below)
            reached = left / np.maximum(left.sum(axis=1, keepdims=True), 1e-300)
            found = np.where(seen > 0, seen, kinds * reached) / np.maximum(sums + np.where(kinds < 256, kinds, 0), 1)
            chance[rows_here[i : i + len(some)]] = np.where(kinds > 0, found, below)
    bits = np.maximum(chance, np.float32(1e-30), out=chance).reshape(len(listed) * 256, len(languages))
    np.negative(np.log2(bits, out=bits), out=bits)
    return Model(languages, listed, bits)


def code_lengths(text: bytes, model: Model, context_of: np.ndarray) -> np.ndarray:
    """Bits that ``text`` takes under each language."""
    total = np.zeros(len(model.languages))
    for i in range(0, len(text), BLOCK):
        before = (PADDING + text[:i])[-ORDER:] if i < BLOCK else text[i - ORDER : i]
        data = np.frombuffer(before + text[i : i + BLOCK], np.uint8).astype(np.int32)
        context = context_of[data[:-3] << 16 | data[1:-2] << 8 | data[2:-1]].astype(np.int32)
        total += model.bits[context << 8 | data[3:]].sum(axis=0, dtype=np.float64)
    return total


def identify(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """A struct column over ``docs[text]``: ``lang`` and ``score``.

    ``score`` is the chance of the language, from 0 to 1, when all are as
    likely beforehand; of equal ones the first in order wins. A text that is
    null or has no letter, or any text if no language was learned, is ``und``
    with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = np.array([*model.languages, UNKNOWN], object)

    @F.arrow_udf("struct<lang:string,score:double>")
    def scored(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        frozen = shared.value
        context_of = frozen.context_of()
        for column in columns:
            best, score = np.full(len(column), len(names) - 1), np.zeros(len(column))
            letters = pc.match_substring_regex(column.fill_null(""), r"\pL").to_numpy(zero_copy_only=False)
            for i, text in enumerate(_lower(column)):
                if letters[i] and frozen.languages:
                    bits = code_lengths(text, frozen, context_of)
                    best[i] = bits.argmin()
                    score[i] = 1 / np.exp2(np.maximum(bits.min() - bits, -1000)).sum()
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang", "score"])

    return scored(docs[text])
