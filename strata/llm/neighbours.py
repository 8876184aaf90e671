"""Approximate nearest neighbours by inner product: NN-descent and greedy graph search.

A graph links every vector to its nearest known neighbours.  It starts from
groups of vectors on the same side of random planes.  Each round then joins the
neighbours of every vector with each other, since a neighbour of a neighbour is
likely one too (Dong et al., 2011), until few links change.  Queries walk the
graph greedily: each step looks at the neighbours of the best vectors found so
far, until that finds no better ones.  Both take more steps on larger tables.

Vectors of different lengths are never linked, so each length has a part of the
graph to itself.

Equal vectors are one node, so thousands of copies neither crowd the graph nor
fill a task; results list the copies with the smallest ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.fs import delete, materialize
from strata.llm.vectors import matrix, usable
from strata.plans.inputs import table

NEIGHBOURS = 28
#: Rounds go on until no more than this share of all links is new.
SETTLED = 0.001
#: Links that a round joins with each other: a node's nearest, and as many that point to it.
JOINED = 10
#: Better links that each join may propose to a node.
PROPOSED = 5
#: Random partitions that the graph starts from, and the vectors in one of their groups, about.
PARTITIONS, GROUP_SIZE = 10, 2_000
#: Vectors in a random group, about, which gives links to those that planes separate from all others.
RANDOM_GROUP_SIZE = 200
#: Nodes that each step of a search expands, and nodes that it remembers, at least.
EXPANDED, REMEMBERED = 32, 160
_EDGES = "a long, b long, near double"


def _nearest(edges: DataFrame, k: int) -> DataFrame:
    """The ``k`` best links of every node; ``fresh`` are those that no older link equals."""
    best = Window.partitionBy("a").orderBy(F.desc("near"), "b")
    links = edges.groupBy("a", "b").agg(F.max("near").alias("near"), F.min("fresh").alias("fresh"))
    return links.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")


def _by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch's rows, apart for every length of ``x``."""
    lengths = batch.column("x").value_lengths().to_numpy()
    for n in np.unique(lengths):
        yield batch.take(pa.array(np.flatnonzero(lengths == n)))


def _top_links(ids: np.ndarray, x: np.ndarray, k: int, worst: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """For every vector the ``k`` nearest others in the group, if nearer than its worst link."""
    k = min(k, len(ids) - 1)
    links = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for s in range(0, len(ids) if k > 0 else 0, 512):  # bounds the memory of large groups
        near = x[s : s + 512] @ x.T
        near[ids[s : s + 512, None] == ids] = -np.inf
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        a, b = np.repeat(np.arange(len(top)), k), top.ravel()
        better = near[a, b] > (-np.inf if worst is None else worst[a + s])
        a, b = a[better], b[better]
        links.append((ids[a + s], ids[b], near[a, b].astype(float)))
    return tuple(np.concatenate(c) for c in zip(*links, strict=True))


def start_graph(nodes: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Links within groups that random planes cut out, for a few sets of planes, and within random groups."""
    counts = {r["dim"]: r["count"] for r in nodes.groupBy(F.size("x").alias("dim")).count().collect()}
    planes_of = {dim: max(0, int(np.log2(n / GROUP_SIZE))) for dim, n in counts.items()}

    def side(batches):
        for b in (own for batch in batches for own in _by_length(batch)):
            x, ids = matrix(b.column("x")), b.column("vec_id")
            planes = planes_of[x.shape[1]]
            for p in range(PARTITIONS + 1):
                if p == PARTITIONS:
                    mixed = ids.to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)
                    code = mixed % np.uint64(max(1, counts[x.shape[1]] // RANDOM_GROUP_SIZE))
                else:
                    random = np.random.default_rng(p).standard_normal((x.shape[1], planes))
                    code = (x @ random > 0) @ (1 << np.arange(planes)) if planes else np.zeros(len(x), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), p, np.int32)), pa.array(np.full(len(x), x.shape[1], np.int32)), pa.array(code.astype(np.int64)), ids, b.column("x")],
                    ["p", "dim", "code", "vec_id", "x"],
                )

    def link(group: pa.Table) -> pa.Table:
        ids, x = group.column("vec_id").to_numpy(), matrix(group.column("x").combine_chunks())
        a, b, near = _top_links(ids, x, neighbours)
        return pa.table({"a": a, "b": b, "near": near})

    # A crowded side is dealt out to groups of a bounded size.
    sided, _ = materialize(nodes.mapInArrow(side, "p int, dim int, code long, vec_id long, x array<float>"), "plane-sides")
    sizes = sided.groupBy("p", "dim", "code").agg(F.ceil(F.count("*") / (2 * GROUP_SIZE)).alias("parts"))
    dealt = sided.join(sizes, ["p", "dim", "code"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    links = dealt.groupBy("p", "dim", "code", "part").applyInArrow(link, _EDGES)
    return _nearest(links.withColumn("fresh", F.lit(True)), neighbours)


def descend(graph: DataFrame, nodes: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """One round of NN-descent: joins the neighbours of every node with each other.

    Nodes without a fresh link are passed over: their neighbours have met before.
    """
    close = _nearest(graph, JOINED)
    back = _nearest(close.select(F.col("b").alias("a"), F.col("a").alias("b"), "near", "fresh"), JOINED)
    changed = F.max("fresh").over(Window.partitionBy("a"))
    worst = graph.groupBy(F.col("a").alias("b")).agg(F.min("near").alias("worst"))
    known = nodes.select(F.col("vec_id").alias("b"), "x").join(worst, "b", "left").withColumn("worst", F.coalesce("worst", F.lit(-1e300)))
    met = (
        close.union(back).groupBy("a", "b").agg(F.max("fresh").alias("fresh"))
        .withColumn("changed", changed).where("changed").select("a", "b").join(known, "b")
        .groupBy("a").agg(F.collect_list("b").alias("ids"), F.collect_list("worst").alias("worst"), F.flatten(F.collect_list("x")).alias("x"))
    )

    def link(batches):
        for b in batches:
            out = []
            for row in zip(b.column("ids"), b.column("worst"), b.column("x"), strict=True):
                ids, worst_, x = (c.values.to_numpy() for c in row)
                out.append(_top_links(ids, x.reshape(len(ids), -1), PROPOSED, worst_))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(t)) for c, t in zip(zip(*out, strict=True), "qqd", strict=True)], ["a", "b", "near"])

    found = met.drop("a").mapInArrow(link, _EDGES).withColumn("fresh", F.lit(True))
    return _nearest(graph.withColumn("fresh", F.lit(False)).union(found), neighbours)


def build_graph(nodes: DataFrame) -> DataFrame:
    """The nearest known neighbours of every node: ``a``, ``b`` and their inner product ``near``.

    ``nodes`` has ``vec_id`` and ``x`` (floats).
    """
    graph, folder = materialize(start_graph(nodes), "neighbour-graph")
    while graph.where("fresh").count() > SETTLED * graph.count():
        better, new_folder = materialize(descend(graph, nodes), "neighbour-graph")
        delete(nodes.sparkSession, folder)
        graph, folder = better, new_folder
    return graph.drop("fresh")


def search(graph: DataFrame, nodes: DataFrame, queries: DataFrame, wanted: int) -> DataFrame:
    """Greedy search from every query's own node: ``query`` and its near nodes.

    ``queries`` has one column, the ``vec_id`` of nodes.  Each step compares the
    query with the neighbours of the best nodes that were not expanded yet.  A
    query is done when a step finds none of its ``wanted`` nearest; it remembers
    twice as many or more on its way.  Returned are
    ``query``, ``b`` and ``near``.
    """
    queries = queries.toDF("query")
    best = Window.partitionBy("query").orderBy(F.desc("near"), "b")
    asked = nodes.select(F.col("vec_id").alias("query"), F.col("x").alias("asked"))
    seen = queries.join(graph, queries["query"] == graph["a"]).select("query", "b", "near", F.lit(False).alias("expanded"))

    def compare(batches):
        for b in (own for batch in batches for own in _by_length(batch)):
            near = np.einsum("ij,ij->i", matrix(b.column("asked")), matrix(b.column("x"))).astype(float)
            yield pa.RecordBatch.from_arrays([b.column("query"), b.column("b"), pa.array(near)], ["query", "b", "near"])

    done = []
    while not done or not seen.isEmpty():
        turn = F.row_number().over(Window.partitionBy("query", "expanded").orderBy(F.desc("near"), "b"))
        marked = seen.withColumn("now", ~F.col("expanded") & (turn <= EXPANDED))
        front = marked.where("now").select("query", F.col("b").alias("a"))
        reached = front.join(graph, "a").select("query", "b").where("query <> b").distinct().join(seen.select("query", "b"), ["query", "b"], "left_anti")
        vectors = nodes.select(F.col("vec_id").alias("b"), "x")
        found = reached.join(vectors, "b").join(asked, "query").mapInArrow(compare, "query long, b long, near double")
        everything = marked.select("query", "b", "near", (F.col("expanded") | F.col("now")).alias("expanded"), F.lit(False).alias("new")).union(
            found.select("*", F.lit(False), F.lit(True))
        )
        kept = everything.withColumn("place", F.row_number().over(best)).where(F.col("place") <= max(REMEMBERED, 2 * wanted))
        improved = F.max(F.col("new") & (F.col("place") <= wanted)).over(Window.partitionBy("query"))
        step, _ = materialize(kept.withColumn("improved", improved).drop("place", "new"), "search-step")
        done.append(step.where("not improved").select("query", "b", "near"))
        seen = step.where("improved").drop("improved")
    return reduce(DataFrame.union, done)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """About the ``k`` nearest vectors, by largest inner product, of every row that ``is_query`` picks.

    ``vectors`` has ``vec_id`` (unique whole numbers) and ``embedding``.  Returned
    are ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, which is exact; ties
    go to the smaller ``vec_id``.  A query is not its own neighbour, and only
    vectors of its length can be.  Vectors that are null, empty, all zero, or hold
    a null or non-finite component take no part.
    """
    vectors = usable(vectors).where(F.exists("embedding", lambda v: v != 0))

    content = [F.xxhash64("embedding").alias("h1"), F.xxhash64(F.reverse("embedding")).alias("h2")]
    keyed = vectors.select(F.col("vec_id").cast("long"), *content)
    firsts = keyed.groupBy("h1", "h2").agg(F.min("vec_id").alias("node"))
    copies, _ = materialize(keyed.join(firsts, ["h1", "h2"]).select("vec_id", "node"), "vector-copies")
    nodes, _ = materialize(
        vectors.join(copies.where("vec_id = node").select("node"), F.col("vec_id") == F.col("node"))
        .select("node", F.col("embedding").cast("array<float>")).toDF("vec_id", "x"),
        "vector-nodes",
    )
    queries = copies.where(is_query).select(F.col("vec_id").alias("query_id"), F.col("node").alias("query"))
    graph = build_graph(nodes)
    # Scores are compared exactly below; a few more nodes than asked for make up for rounding.
    near = search(graph, nodes, queries.select("query").distinct(), k + 10)
    best = Window.partitionBy("query").orderBy(F.desc("near"), "b")
    near = near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 10).select("query", F.col("b").alias("node"))
    own = queries.select("query", F.col("query").alias("node")).distinct()
    # Of equal vectors only the smallest ids can be among the k nearest, and one may be the query itself.
    few = copies.withColumn("n", F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))).where(F.col("n") <= k + 1)
    pairs = queries.join(near.union(own), "query").join(few.select("node", "vec_id"), "node").where("vec_id <> query_id")
    product = F.aggregate(F.zip_with("asked", "embedding", lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    asked = vectors.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("asked"))
    scored = pairs.select("query_id", "vec_id").join(vectors, "vec_id").join(asked, "query_id").select("query_id", "vec_id", product.alias("score"))
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """About the 20 nearest vectors to every twentieth one."""
    return nearest_neighbours(table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)
