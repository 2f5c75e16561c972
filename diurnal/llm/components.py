"""Connected components of a table of links, by joins alone.

Alternating "large star" and "small star" steps (Kiveris et al., 2014) hang
every node below a smaller neighbour until each component is one star around
its smallest node. No step gathers a component in one place: a node's
neighbours only meet in a partially aggregated minimum. Before each round the
tasks shorten the paths among the links they read, which saves rounds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored

#: Links whose paths a task shortens together.
LINKS_AT_ONCE = 500_000


def stars(links: Iterable[tuple]) -> list[tuple]:
    """Links that join the same nodes, each to the smallest it is connected to."""
    above = {}

    def top(node):
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    for a, b in links:
        a, b = top(a), top(b)
        above[max(a, b)] = min(a, b)
    return [(node, top(node)) for node in above if above[node] != node]


def _shortened(links: DataFrame) -> DataFrame:
    kind = links.schema["a"].dataType.simpleString()

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            held.extend(zip(*(column.to_pylist() for column in batch.columns), strict=True))
            if len(held) >= LINKS_AT_ONCE:
                yield pa.RecordBatch.from_arrays(_columns(stars(held), batch.schema), schema=batch.schema)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays(_columns(stars(held), batch.schema), schema=batch.schema)

    return links.select("a", "b").mapInArrow(shorten, f"a {kind}, b {kind}")


def _columns(links: list[tuple], schema: pa.Schema) -> list[pa.Array]:
    return [pa.array([link[i] for link in links], field.type) for i, field in enumerate(schema)]


def _with_minimum(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with the smallest of a and all its partners as ``low``."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(low, "a").withColumn("low", F.least("a", "low"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    hung = _with_minimum(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return hung.distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Every link runs from the larger node ``a`` to the smaller ``b``."""
    found = _with_minimum(links)
    hung = found.filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return hung.union(found.select("a", F.col("low").alias("b"))).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether each node hangs below one other, below which it has none itself."""
    upper = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    lower = links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    nodes = upper.union(lower).groupBy("node").agg((F.sum("up") + F.max("down")).alias("roles"))
    return nodes.filter("roles > 1").agg(F.count("*")).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has two columns of one orderable type, in any direction;
    repeated links, self links and links holding a null add nothing. Returns
    ``node`` and ``component``, the smallest node it is connected to, with one
    row per node that has a link to another node (a component's smallest node
    included). An empty table gives an empty table.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = stored(_shortened(links.filter("a > b")).distinct(), "links")
    while not _are_stars(links):
        links = stored(_small_star(_large_star(_shortened(links))), "links")
    tops = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops)
