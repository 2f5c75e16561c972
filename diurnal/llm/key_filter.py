"""A filter of fixed size that keeps most rows, and their texts, out of a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter, which goes to every task.
FILTER_BITS = 1 << 24


def parted(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` may be in the column ``key`` of
    ``keys``, which a join has to tell, and those whose ``key`` surely isn't."""
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    word, place = F.shiftright(bit, 6), F.pmod(bit, F.lit(64)).cast("int")
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), place)).alias("__mask")
    masks = keys.groupBy(word.alias("__word")).agg(mask)
    marked = rows.join(F.broadcast(masks), word == F.col("__word"), "left")
    found = F.coalesce(F.getbit("__mask", place) == 1, F.lit(False))
    return marked.filter(found).select(*rows.columns), marked.filter(~found).select(*rows.columns)
