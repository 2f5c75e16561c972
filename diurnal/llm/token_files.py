"""Token-id files for training: one array of ids, and where documents begin.

A file holds the ids of many documents one after another, 16 or 32 bits each.
Document boundaries and keys follow as Elias-Fano sequences, then a short
footer. The files of a run continue each other in ascending order of the key.
"""

from __future__ import annotations

import json
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import fresh_path
from .bpe import PATTERN
from .elias_fano import EliasFano
from .storage import stored, strings

#: Words whose ids a worker remembers before it forgets those it hasn't met
#: since as many others, and the longest such word.
KNOWN_WORDS, LONGEST_WORD = 700_000, 64
#: Ids that are read at once, and documents whose boundaries are looked up at once.
READ_IDS, READ_DOCUMENTS = 1 << 22, 1 << 16
#: Pre-tokens as byte-level tokenizers match them, and the last character up to
#: which this expression and theirs surely tell letters and white space alike.
PRE_TOKEN, LAST_PLAIN = regex.compile(PATTERN), "\u024f"
#: What often follows a word, one pre-token together.
MARKS = ".,;:!?"
FILES = "path string, first bigint, documents bigint, tokens bigint"


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[int, str]:
    """The letters that stand for the 256 bytes in byte-level vocabularies:
    printable Latin-1 characters for themselves, the rest numbered from 256."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = (b for b in range(256) if b not in shown)
    return {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(rest)}


class WordEncoder:
    """Ids of whole texts by a byte-level BPE tokenizer, with the ids of earlier
    words remembered.

    Its pre-tokens never join a space to the text before it when a word follows.
    So a text can be split before such spaces and the parts be encoded alone. A
    text with other white space after a space is encoded at once.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def _piece(self, text: str) -> bytes:
        """The ids of one pre-token, by the tokenizer's model."""
        known, name = (self.known, text[1:]) if text[0] == " " else (self.pieces, text)
        ids = known.get(name) or (self.earlier.get(name) if known is self.known else None)
        if ids is None:
            letters = text.encode().decode("latin-1").translate(self.letters)
            ids = array(self.code, [token.id for token in self.model.tokenize(letters)]).tobytes()
            if len(name) <= LONGEST_WORD:
                known[name] = ids
        return ids

    def _part(self, text: str) -> bytes:
        """The ids of a text whose start and end are those of pre-tokens."""
        if text and max(text) > LAST_PLAIN:
            return self._whole(text)
        return b"".join(map(self._piece, PRE_TOKEN.findall(text)))

    def __call__(self, text: str) -> bytes:
        first, *words = text.split(" ")
        ids = list(map(self.known.get, words))
        if None in ids:
            if len(self.known) > KNOWN_WORDS:
                self.known, self.earlier = {}, self.known
            if len(self.pieces) > KNOWN_WORDS // 4:
                self.pieces.clear()
            for i in [i for i, found in enumerate(ids) if found is None]:
                word = words[i]
                if not word or word[0].isspace():
                    return self._whole(text)
                core = word.rstrip(MARKS)
                if word in self.earlier:
                    ids[i] = self.earlier[word]
                elif core.isalpha() and max(core) <= LAST_PLAIN:
                    ids[i] = self._piece(f" {core}") + (self._piece(word[len(core) :]) if core != word else b"")
                else:
                    ids[i] = self._part(f" {word}")
                if len(word) <= LONGEST_WORD:
                    self.known[word] = ids[i]
        return b"".join([self._part(first), *ids])


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def _write(path: str, rows: Iterator[tuple[int | None, bytes]], kind: np.dtype) -> tuple[int, int]:
    """Write one file; returns its number of documents and of ids."""
    system, name = fs.FileSystem.from_uri(path)
    system.create_dir(name.rpartition("/")[0])
    keys, starts, nulls = [], [0], 0
    with system.open_output_stream(name) as out:
        for key, ids in rows:
            out.write(ids)
            starts.append(starts[-1] + len(ids) // kind.itemsize)
            if key is None:
                nulls += 1
            else:
                keys.append(key)
        low = keys[0] if keys else 0
        parts = [EliasFano.encode(np.array(x, object) - y).to_bytes() for x, y in ((starts, 0), (keys, low))]
        footer = json.dumps({"kind": kind.str, "nulls": nulls, "low": low, "parts": [*map(len, parts)]}).encode()
        out.write(b"".join([*parts, footer, len(footer).to_bytes(4, "little")]))
    return len(starts) - 1, starts[-1]


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str | None = None, key: str = "doc_id", text: str = "text", end_id: int | None = None,
) -> DataFrame:
    """Encode every whole text and write the ids in ascending order of ``key``.

    ``end_id`` is appended to each document. ``key`` is an integer column; rows
    without one come first, repeated keys stay side by side. A null or empty
    text has no ids but ``end_id``. Other columns are not read. ``folder``
    must be reachable from every executor and defaults to a new one in the
    shared work folder. Returns one row per file, in order of ``first``: path,
    the number of ids in all files before it, its documents and its ids. Files
    that a lost task left behind are not listed.
    """
    folder = folder or fresh_path(docs.sparkSession, "token-files")
    source = docs.sparkSession.sparkContext.broadcast(tokenizer)
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(source.value)
        end = b"" if end_id is None else np.array([end_id], encoder.kind).tobytes()
        smallest = []

        def encoded() -> Iterator[tuple[int | None, bytes]]:
            for batch in batches:
                for k, t in zip(batch.column("key").to_pylist(), strings(batch.column("text")), strict=True):
                    smallest.append(k) if not smallest else None
                    yield k, encoder(t) + end

        path = f"{folder}/{uuid.uuid4().hex}.ids"
        documents, tokens = _write(path, encoded(), encoder.kind)
        if documents:
            yield pa.record_batch({"path": [path], "low": pa.array(smallest, pa.int64()), "documents": [documents], "tokens": [tokens]})

    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    files = stored(ordered.mapInArrow(write, "path string, low bigint, documents bigint, tokens bigint"), "token-file-list")
    before = F.sum("tokens").over(Window.orderBy("low").rowsBetween(Window.unboundedPreceding, -1))
    return files.select("path", F.coalesce(before, F.lit(0)).alias("first"), "documents", "tokens")


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        size = self.file.size()
        footer_size = int.from_bytes(self.file.read_at(4, size - 4), "little")
        footer = json.loads(self.file.read_at(footer_size, size - 4 - footer_size))
        self.kind, self.nulls, self.low = np.dtype(footer["kind"]), footer["nulls"], footer["low"]
        data = self.file.read_at(sum(footer["parts"]), size - 4 - footer_size - sum(footer["parts"]))
        self.starts, self.keys = EliasFano.from_bytes(data[: footer["parts"][0]]), EliasFano.from_bytes(data[footer["parts"][0] :])

    def __len__(self) -> int:
        return self.starts.count - 1

    def keys_of(self, first: int, last: int) -> list[int | None]:
        """The keys of the documents from ``first`` up to that before ``last``."""
        found = self.keys.select_range(first - self.nulls, last - self.nulls)
        return [None] * (last - first - len(found)) + [int(k) + self.low for k in found]

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids from position ``first`` up to ``last``."""
        size = self.kind.itemsize
        return np.frombuffer(self.file.read_at((last - first) * size, first * size), self.kind)

    def __getitem__(self, i: int) -> np.ndarray:
        """The ids of the i-th document."""
        return self.ids(self.starts.select(i), self.starts.select(i + 1))


def read_token_files(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents of the files that ``write_token_files`` lists: ``key``,
    ``start`` (ids in all documents before it) and ``ids``, binary, as
    little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("first").to_pylist(), strict=True):
                file = TokenFile(path)
                i = 0
                while i < len(file):
                    starts = file.starts.select_range(i, i + READ_DOCUMENTS + 1).astype(np.int64)
                    n = max(1, int(np.searchsorted(starts, starts[0] + READ_IDS, "right")) - 1)
                    ids = file.ids(starts[0], starts[n]).astype("<u4")
                    cut = (starts[: n + 1] - starts[0]).tolist()
                    found = [ids[a:b].tobytes() for a, b in zip(cut, cut[1:])]
                    yield pa.record_batch({
                        "key": pa.array(file.keys_of(i, i + n), pa.int64()), "start": pa.array(starts[:n] + before), "ids": pa.array(found, pa.binary()),
                    })
                    i += n

    paths = files.select("path", "first")
    spread = paths.repartition(max(1, paths.count()))
    return spread.mapInArrow(read, "key bigint, start bigint, ids binary").withColumnRenamed("key", key)
