"""The operators applied to the tables of a folder; each query takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, decontamination, fill_in_middle, language, neighbours, ngram_join, pages, personal_data, quality, simhash, token_files, vector_codes
from .storage import table


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id of its group."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: counts, a digest and all spans."""
    found = personal_data.personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, kind)) for kind in personal_data.BASE_KINDS]
    counts = [(F.size("spans") - n).cast("bigint").alias(f"n_{k}") for n, k in zip(counts, personal_data.BASE_KINDS, strict=True)]
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    # A barrier, so that the search isn't repeated for each column made from it.
    found = found.select("doc_id", F.explode(F.array("spans")).alias("spans"))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def token_files_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Training files of token ids, read back: where each document begins, how
    many ids it has and their checksum. Each document ends with id 2."""
    tokenizer = token_files.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    files = token_files.write_token_files(table(spark, folder, "documents"), tokenizer, end_id=2)
    tokens = (F.length("ids") / 4).cast("bigint")
    return token_files.read_token_files(files).select("doc_id", "start", tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of BPE tokens, with digests of its ids and of the
    bytes they decode to."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = bpe.decode(bpe.encode(table(spark, folder, "documents"), ranks), ranks)
    tokens = (F.length("ids") / 4).cast("bigint")
    digests = F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256")
    return decoded.select("doc_id", tokens.alias("n_tokens"), *digests)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of those that
    name theirs; the rest are held out."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def good_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled documents, good if of quality and not toxic."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return table(spark, folder, "labels").select("doc_id", good.alias("good"))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that pass the quality filter, with what it found. A
    document's source is its site, its language the section."""
    docs = table(spark, folder, "documents")
    model = quality.fit(docs, good_labels(spark, folder))
    found = quality.quality(docs, model, F.col("source"), F.col("lang"), columns=["doc_id", "source", "lang"])
    return found.select("doc_id", "source", "lang", "quality.*").filter(F.col("posterior") >= quality.KEPT)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, copied or paraphrased."""
    docs = table(spark, folder, "documents")
    found = decontamination.contamination(docs, table(spark, folder, "benchmark"))
    return docs.select("doc_id", F.inline(found))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page and its length."""
    found = pages.extract_text(table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding by inner product."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def vector_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-byte codes of all embeddings, their errors, and a digest of the
    codebooks they refer to."""
    vectors = table(spark, folder, "embeddings")
    books = vector_codes.train(vectors)
    found = vector_codes.compress(vectors, books)
    code, digest = F.lower(F.hex("code")).alias("code"), F.lit(books.sha256()).alias("codebooks_sha256")
    return found.select("vec_id", code, "error", F.col("group_error").alias("label_error"), digest)


def middles_last(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle training text: how it was cut, and
    digests of the text made and of the one rebuilt from it."""
    docs = table(spark, folder, "documents")
    made = docs.select("doc_id", fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("made")).select("doc_id", "made.*")
    digests = F.sha2("output", 256), F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256)
    lengths = "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars"
    return made.select(*lengths, digests[0].alias("output_sha256"), digests[1].alias("restored_sha256"))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return ngram_join.overlapping_documents(table(spark, folder, "documents"))
