"""Byte-level BPE encoding and decoding of documents of any length.

Texts are cut into chunks that overlap. Tasks pre-tokenise chunks on their own;
two runs over the same text agree from the first boundary they share, so a
boundary found by both a chunk and its predecessor in their overlap is where
one piece ends and the next begins. The pieces are then encoded in parallel and
their ids joined. Texts of one chunk need no stitching and never leave their
task. Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored, strings

#: How byte_bpe_50k.tiktoken and byte_bpe_multi_50k.tiktoken split texts.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Code points of a chunk, and how far it reaches into the next one.
CHUNK, OVERLAP = 1 << 16, 1 << 10
#: Rows handled at once, which bounds what a batch of ids takes.
ROWS = 1024


def read_ranks(path: str) -> bytes:
    """The contents of a rank file: a token in base64 and its id per line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _tokens(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}


@lru_cache(maxsize=2)
def encoding(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoder of a rank file, made once in each worker process."""
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=_tokens(ranks), special_tokens={})


@lru_cache(maxsize=2)
def _bytes_of(ranks: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in _tokens(ranks).items()}


def boundaries(text: str, pattern: str, first: int, last: int, open_end: bool) -> list[int]:
    """Where pre-tokens of ``text`` end, from ``first`` up to ``last``, if the
    text may be cut there.

    The white space before a word is split by what follows it, so no cut is
    made after white space, nor before any but a plain space. With
    ``open_end`` the text goes on, and the end of its last pre-token is unknown.
    """
    ends = [0] + [m.end() for m in regex.finditer(pattern, text, endpos=len(text))]
    if open_end:
        ends.pop()
    return [
        p for p in ends
        if first <= p < last and p < len(text) and (p == 0 or not text[p - 1].isspace()) and (text[p] == " " or not text[p].isspace())
    ]


def _mapped(df: DataFrame, schema: str, made: Callable[[pa.RecordBatch], dict]) -> DataFrame:
    """``df`` with the columns that ``made`` gives for a few rows at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                yield pa.record_batch(made(batch.slice(i, ROWS)))

    return df.mapInArrow(run, schema)


def _pieces(long_texts: DataFrame, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """Texts (key, text) as pieces (key, piece, text) cut at shared boundaries."""
    count = F.ceil(F.length("text") / chunk).cast("int")
    parts = long_texts.select("id", "text", F.explode(F.sequence(F.lit(0), count - 1)).alias("part"), count.alias("parts"))
    text = F.substr("text", F.col("part") * chunk + 1, F.lit(chunk + overlap))
    parts = parts.select("id", "part", "parts", text.alias("text")).repartition("id", "part")

    def ends(batch: pa.RecordBatch) -> dict:
        head, tail = [], []
        last = batch.column("part").to_numpy() + 1 == batch.column("parts").to_numpy()
        for text, is_last in zip(strings(batch.column("text")), last.tolist(), strict=True):
            head.append(boundaries(text, pattern, 0, overlap, not is_last))
            tail.append([p - chunk for p in boundaries(text, pattern, chunk, chunk + overlap, not is_last)])
        kept = {name: batch.column(name) for name in ("id", "part", "parts", "text")}
        return kept | {"head": pa.array(head, pa.list_(pa.int32())), "tail": pa.array(tail, pa.list_(pa.int32()))}

    schema = "id bigint, part int, parts int, text string, head array<int>, tail array<int>"
    in_order = Window.partitionBy("id").orderBy("part")
    shared = F.array_min(F.array_intersect(F.lag("tail").over(in_order), "head"))
    found = _mapped(parts, schema, ends).withColumn("cut", F.when(F.col("part") == 0, 0).otherwise(shared))
    # A chunk out of step with its predecessor goes on with its piece, and so do all after it.
    in_step = F.bool_and(F.col("cut").isNotNull()).over(in_order)
    found = found.withColumn("cut", F.when(in_step, F.col("cut"))).withColumn("next", F.lead("cut").over(in_order))
    start = F.coalesce("cut", F.lit(0))
    end = F.when(F.col("part") + 1 == F.col("parts"), F.length("text")).otherwise(chunk + F.coalesce("next", F.lit(0)))
    found = found.select(
        "id", "part", F.count("cut").over(in_order).alias("piece"), F.substr("text", start + 1, end - start).alias("text")
    )
    texts = F.array_sort(F.collect_list(F.struct("part", "text")))
    return found.groupBy("id", "piece").agg(F.array_join(F.transform(texts, lambda x: x["text"]), "").alias("text"))


def encode(
    docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text",
    pattern: str = PATTERN, chunk: int = CHUNK, overlap: int = OVERLAP,
) -> DataFrame:
    """``key`` and ``ids`` of every row of ``docs``.

    ``ids`` is binary: the token ids as little-endian unsigned 32-bit integers,
    those of the whole text without special tokens. A null or empty text has
    none. Repeated rows and null keys stay as they are; other columns are not
    read.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    source = docs.sparkSession.sparkContext.broadcast(ranks)

    def ids(batch: pa.RecordBatch) -> dict:
        encoder = encoding(source.value, pattern)
        found = [np.array(encoder.encode_ordinary(t), "<u4").tobytes() for t in strings(batch.column("text"))]
        kept = {name: batch.column(name) for name in batch.schema.names if name != "text"}
        return kept | {"ids": pa.array(found, pa.binary())}

    short = _mapped(rows.filter(F.length("text") <= chunk), f"key {kind}, ids binary", ids)
    numbered = stored(rows.filter(F.length("text") > chunk).withColumn("id", F.monotonically_increasing_id()), "long-texts")
    encoded = _mapped(_pieces(numbered, pattern, chunk, overlap), "id bigint, piece bigint, ids binary", ids)
    parts = F.array_sort(F.collect_list(F.struct("piece", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    whole = encoded.groupBy("id").agg(joined.alias("ids"))
    return short.union(numbered.select("id", "key").join(whole, "id").select("key", "ids")).withColumnRenamed("key", key)


def decode(encoded: DataFrame, ranks: bytes, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``encoded`` (``key`` and ``ids`` as ``encode`` gives them) with the
    ``bytes`` that the ids stand for; null ids give no bytes."""
    rows = encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
    source = encoded.sparkSession.sparkContext.broadcast(ranks)

    def texts(batch: pa.RecordBatch) -> dict:
        token = _bytes_of(source.value).__getitem__
        found = [b"".join(map(token, np.frombuffer(x or b"", "<u4").tolist())) for x in batch.column("ids").to_pylist()]
        return {"key": batch.column("key"), "ids": batch.column("ids"), "bytes": pa.array(found, pa.binary())}

    kind = rows.schema["key"].dataType.simpleString()
    found = _mapped(rows, f"key {kind}, ids binary, bytes binary", texts)
    return found.select(F.col("key").alias(key), F.col("ids").alias(ids), "bytes")
