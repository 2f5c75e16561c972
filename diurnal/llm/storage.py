"""Tables written between steps, and columns as the batch functions read them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_path

#: Texts of a batch that are copied together.
TEXTS_AT_ONCE = 64


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps read the files, so nothing before them runs again when an
    executor is lost or a table is used twice.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def utf8(column: pa.Array) -> Iterator[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null gives empty.

    Few are copied at once: a batch can hold thousands of long texts, and a
    worker process keeps the memory that it once needed.
    """
    for start in range(0, len(column), TEXTS_AT_ONCE):
        yield from column.slice(start, TEXTS_AT_ONCE).cast(pa.binary()).fill_null(b"").to_pylist()


def strings(column: pa.Array) -> Iterator[str]:
    """The texts of an Arrow string column, copied like those of :func:`utf8`;
    null gives the empty text."""
    for start in range(0, len(column), TEXTS_AT_ONCE):
        yield from column.slice(start, TEXTS_AT_ONCE).fill_null("").to_pylist()
