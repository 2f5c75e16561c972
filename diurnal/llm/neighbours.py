"""Nearest vectors by inner product, over neighbour graphs built by NN-descent.

Distinct vectors are dealt into shards of bounded size. In each shard a graph
links every vector to its nearest others. It starts at random and improves in
rounds: joins bring every vector the neighbours of its neighbours, in both
directions, and the nearest of all are kept. A query walks every shard's graph
greedily, always on from the best vectors seen so far. A task takes a block of
queries through many shards and hands on only the best of all.

An extra component gives all vectors the same length, so that those near each
other in the graph also have like inner products with a query.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Vectors of a shard on average, links of each, and queries that walk a graph together.
SHARD, LINKS, QUERIES = 2_000, 24, 1_000
#: Shards that a task walks for the same queries, one after the other.
SHARDS_AT_ONCE = 64
#: Rounds at most; fewer if less than this share of the links changes.
ROUNDS, STILL = 8, 0.01
#: Vectors a walk keeps in view, goes on from at once, and starts from.
BEAM, STEP, STARTS = 64, 8, 32
#: Links that count backwards too, as no other vector may link to an outlying one.
BACK = 8
#: Query rows whose scores a walk holds at once.
WALK = 256


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that isn't zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(table: pa.Table, column: str = "vector") -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(table.num_rows, -1)


def _levelled(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with a component that makes them all as long as the longest."""
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, rest]).astype(np.float32)


def _nearest_of(table: pa.Table, vectors: pa.Table, links: int, longest: float) -> pa.Table:
    """For each node of a shard the nearest of its candidates."""
    vectors = vectors.sort_by("node")
    space, nodes = _levelled(_matrix(vectors), longest), vectors["node"].to_numpy()
    found, changed = [], []
    for node, old, candidates in zip(*(table[c].to_pylist() for c in ("node", "near", "candidates")), strict=True):
        ids = np.array(candidates, np.int64)
        ids = ids[ids != node]
        own = space[np.searchsorted(nodes, node)]
        score = space[np.searchsorted(nodes, ids)] @ own
        best = ids[np.argsort(-score, kind="stable")[:links]]
        found.append(best)
        changed.append(len(set(best.tolist()) - set(old or [])))
    return pa.table({
        "shard": table["shard"], "node": table["node"], "near": pa.array(found, pa.list_(pa.int64())), "changed": pa.array(changed, pa.int64()),
    })


GRAPH = "shard bigint, node bigint, near array<bigint>, changed bigint"


def neighbour_graph(vectors: DataFrame, links: int = LINKS, rounds: int = ROUNDS) -> DataFrame:
    """The nearest ``links`` others of each vector in its shard, as far as found.

    ``vectors`` has ``shard``, ``node`` (a long, each once) and ``vector``.
    Returns shard, node and near. A shard of one vector has no links.
    """
    longest = vectors.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))).first()[0] or 0.0

    def kept(candidates: DataFrame) -> DataFrame:
        both = candidates.groupBy("shard").cogroup(vectors.groupBy("shard"))
        return stored(both.applyInArrow(lambda a, b: _nearest_of(a, b, links, longest), GRAPH), "graph")

    # Neighbours in some random orders of a shard make a connected start.
    nodes = vectors.select("shard", "node")
    start = None
    for salt in range(4):
        order = Window.partitionBy("shard").orderBy(F.xxhash64("node", F.lit(salt)), "node")
        steps = F.array(*[f(F.col("node"), n).over(order) for n in range(1, links // 8 + 1) for f in (F.lag, F.lead)])
        part = nodes.select("shard", "node", F.array_compact(steps).alias("some"))
        start = part if start is None else start.union(part)
    start = start.groupBy("shard", "node").agg(F.array_distinct(F.flatten(F.collect_list("some"))).alias("candidates"))
    graph = kept(start.withColumn("near", F.array().cast("array<bigint>")))
    for _ in range(rounds):
        out = graph.select("shard", "node", F.explode("near").alias("via"))
        both = out.union(out.select("shard", F.col("via").alias("node"), F.col("node").alias("via"))).distinct()
        further = graph.select(F.col("shard"), F.col("node").alias("via"), F.array_append("near", F.col("node")).alias("further"))
        lists = both.join(further, ["shard", "via"]).groupBy("shard", "node")
        reached = lists.agg(F.array_distinct(F.flatten(F.collect_list("further"))).alias("candidates"))
        now = graph.select("shard", "node", "near")
        graph = kept(now.join(reached, ["shard", "node"]).select("shard", "node", "near", F.array_union("near", "candidates").alias("candidates")))
        changed, size = graph.agg(F.sum("changed"), F.sum(F.size("near"))).first()
        if not size or changed <= STILL * size:
            break
    return graph.select("shard", "node", "near")


@dataclass(frozen=True)
class Links:
    """The rows each row is linked to: those of row i stand from ``start[i]`` on."""

    start: np.ndarray
    to: np.ndarray

    @classmethod
    def of(cls, near: list[np.ndarray]) -> Links:
        """From lists of rows, nearest first."""
        sizes = np.array([len(x) for x in near], np.int64)
        source, to = np.repeat(np.arange(len(near)), sizes), np.concatenate([*near, np.empty(0, np.int64)]).astype(np.int64)
        back = np.arange(len(to)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < BACK
        source, to = np.divmod(np.unique(np.concatenate([source * len(near) + to, to[back] * len(near) + source[back]])), len(near))
        return cls(np.searchsorted(source, np.arange(len(near) + 1)), to)

    def from_rows(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each link of ``rows`` the place in ``rows`` and where it leads."""
        sizes = self.start[rows + 1] - self.start[rows]
        place = np.repeat(np.arange(len(rows)), sizes)
        within = np.arange(len(place)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return place, self.to[self.start[rows[place]] + within]


def walk(queries: np.ndarray, space: np.ndarray, links: Links, beam: int = BEAM) -> np.ndarray:
    """Greedy search of a graph over the rows of ``space`` by many queries at once.

    Returns the score of each query with each row it met, minus infinity
    elsewhere. A walk ends when the best ``beam`` rows met have all been gone
    on from.
    """
    rows, beam = np.arange(len(queries))[:, None], min(beam, len(space))
    step = min(STEP, beam)
    score = np.full((len(queries), len(space)), -np.inf, np.float32)
    used = np.zeros(score.shape, bool)
    starts = np.unique(np.linspace(0, len(space) - 1, STARTS).astype(int))
    score[:, starts] = queries @ space[starts].T
    while True:
        best = np.argpartition(-score, beam - 1, axis=1)[:, :beam]
        value = np.where(used[rows, best], -np.inf, score[rows, best])
        pick = np.argpartition(-value, step - 1, axis=1)[:, :step]
        open_, at = np.isfinite(value[rows, pick]), best[rows, pick]
        if not open_.any():
            return score
        row, k = np.nonzero(open_)
        used[row, at[row, k]] = True
        place, reached = links.from_rows(at[row, k])
        flat = np.unique(row[place] * len(space) + reached)
        flat = flat[np.isinf(score.ravel()[flat])]
        row, node = np.divmod(flat, len(space))
        score[row, node] = np.einsum("ij,ij->i", queries[row], space[node])


def _found_in(queries: pa.Table, shard: pa.Table, count: int) -> pa.Table:
    """The best ``count`` nodes of a shard for each query, scored in double precision."""
    schema = pa.schema([("query_id", pa.int64()), ("node", pa.int64()), ("score", pa.float64())])
    if not queries.num_rows or not shard.num_rows:
        return schema.empty_table()
    vectors, nodes = _matrix(shard), shard["node"].to_numpy()
    order = np.argsort(nodes)
    links = Links.of([order[np.searchsorted(nodes, ids, sorter=order)] for ids in shard["near"].to_pylist()])
    asked, ids, space = _matrix(queries), queries["query_id"].to_numpy(), vectors.astype(np.float32)
    found, count = [], min(count, len(nodes))
    for i in range(0, len(asked), WALK):
        score = walk(asked[i : i + WALK].astype(np.float32), space, links, max(BEAM, 2 * count))
        best = np.argpartition(-score, count - 1, axis=1)[:, :count]
        row, k = np.nonzero(np.isfinite(np.take_along_axis(score, best, axis=1)))
        node = best[row, k]
        exact = np.einsum("ij,ij->i", asked[i + row], vectors[node])
        found.append(pa.table([ids[i + row], nodes[node], exact], schema=schema))
    return pa.concat_tables(found)


def _best_of(queries: pa.Table, shards: pa.Table, count: int) -> pa.Table:
    """The best ``count`` nodes of some shards for each query."""
    found = [_found_in(queries, shards.filter(pc.equal(shards["shard"], shard)), count) for shard in pc.unique(shards["shard"])]
    found = pa.concat_tables([_found_in(queries, shards.slice(0, 0), count), *found])
    query = found["query_id"].to_numpy()
    order = np.lexsort((found["node"].to_numpy(), -found["score"].to_numpy(), query))
    place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    return found.take(order[place < count])


def nearest(vectors: DataFrame, queries: Column, count: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``count`` rows with the largest inner product for each query row.

    ``queries`` is a condition on ``vectors`` that picks the query rows; every
    other row is a candidate, copies of the query too. Returns query_id, rank
    from 1, ``key`` and score (in double precision), ties to the smaller key.
    Vectors that are null, empty, all zero or hold a null or a number that isn't
    finite take no part, nor do those of another length than most and rows
    without a key; a repeated row counts once.
    """
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = stored(rows.filter(F.size("vector") == (lengths["n"] if lengths else 0)).distinct(), "vectors")
    nodes = stored(rows.groupBy("vector").agg(F.min("id").alias("node")), "distinct-vectors")
    shards = max(1, round(nodes.count() / SHARD))
    nodes = stored(nodes.withColumn("shard", F.pmod(F.xxhash64("node"), F.lit(shards))), "sharded-vectors")
    graph = neighbour_graph(nodes).join(nodes.select("node", "vector"), "node")

    asked = rows.filter("asks").select(F.col("id").alias("query_id"), "vector")
    blocks = max(1, round(asked.count() / QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    bundles = math.ceil(shards / SHARDS_AT_ONCE)
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks))).withColumn("bundle", every(bundles))
    graph = graph.withColumn("block", every(blocks)).withColumn("bundle", F.pmod("shard", F.lit(bundles)))
    pairs = asked.groupBy("bundle", "block").cogroup(graph.groupBy("bundle", "block"))
    found = pairs.applyInArrow(lambda a, b: _best_of(a, b, count + 1), "query_id bigint, node bigint, score double")

    def first(df: DataFrame, by: str, order: list[Column], most: int) -> DataFrame:
        return df.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order))).filter(F.col("rank") <= most)

    found = first(found, "query_id", [F.desc("score"), F.col("node")], count + 1).drop("rank")
    copies = rows.join(nodes.select("vector", "node"), "vector").select("node", "id")
    copies = first(copies, "node", [F.col("id")], count + 1).drop("rank")
    found = found.join(copies, "node").filter("id != query_id")
    found = first(found, "query_id", [F.desc("score"), F.col("id")], count)
    return found.select("query_id", "rank", F.col("id").alias(key), "score")
