"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it kept, and a folder with
the tables ``labels`` and ``benchmark``. All but the last return the columns of
``documents``.

Columns other than ``doc_id``, ``text``, ``source`` and ``lang`` pass through as
they are, except ``n_chars``, which follows the text. An empty table gives an
empty one. Rows may repeat or lack any value; each stage says what it does then.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diurnal.llm import bpe, decontamination, personal_data, quality, queries, simhash
from diurnal.llm.storage import stored, table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality filter accepts; poor and toxic ones go.

    Null and empty texts say nothing themselves, so the share of good documents
    in their source and language decides. Repeated rows are judged alike.
    """
    model = quality.fit(docs, queries.good_labels(spark, folder))
    found = quality.quality(docs, model, F.col("source"), F.col("lang"))
    return found.filter(F.col("quality.posterior") >= quality.KEPT).select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates.

    Null texts, and texts without a word, are one group. Of repeated rows one stays.
    """
    return simhash.without_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items; null and empty texts have none."""
    found = decontamination.contamination(docs, table(spark, folder, "benchmark"))
    return docs.filter(F.size(found) == 0)


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with personal data replaced by its kind; null texts stay null."""
    found = personal_data.personal_data(docs, spans="__spans")
    # A barrier, so that the spans are found once for all columns made from them.
    found = found.select(*docs.columns, F.explode(F.array("__spans")).alias("__spans"))
    found = found.withColumn("text", personal_data.redact(F.col("text"), F.col("__spans")))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, as little-endian 32-bit integers; none for
    a null or empty text."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return bpe.encode(docs, ranks).select("doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("benchmark", keep_uncontaminated),
    ("personal_data", hide_personal_data),
    ("token_ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
