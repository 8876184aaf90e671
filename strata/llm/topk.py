"""Exact top-k search by inner product, in three phases with a uniform threshold.

A score is the sum of the parts that a few slices of the components give (Cao and
Wang, 2004).  Each slice of a block of vectors is a row of its own, so tasks see
parts of scores only.

1. Every slice lists its best candidates for each query.  The leaders of the lists
   are scored in full; the k-th best of them is a cutoff that the true k-th best
   cannot be below.
2. A score that reaches the cutoff has a slice that gives at least an equal share
   of it.  So only listed candidates that reach this share are collected.
3. The full scores of those are resolved exactly, and the k best are returned.

A list that ends above the share has left out candidates that may matter, as when
thousands of vectors are alike.  For that query the whole block is scored in phase 3.
It returns at most k candidates for a query, so many equal scores do no harm.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.fs import materialize
from strata.llm.vectors import in_blocks, unpack, usable
from strata.plans.inputs import table

SLICES = 2
QUERY_BLOCK, CANDIDATE_BLOCK = 1_024, 4_096
#: A slice lists this many times k candidates of a block for each query.
LISTED = 4
#: Groups of candidate blocks; each group meets its own copy of the queries.
SPREAD = 16
#: Scores up to here are exact in doubles.
_EXACT = 2.0**53
_LOWEST = np.iinfo(np.int64).min + 1


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exactly."""
    bound = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    kind = np.float64 if bound < _EXACT else np.int64
    return (queries.astype(kind) @ candidates.T.astype(kind)).astype(np.int64)


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """Whether each score is among its row's k best; ties go to the earlier column."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, bool)
    kth = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
    above, level = scores > kth, scores == kth
    return above | (level & (level.cumsum(1) <= k - above.sum(1, keepdims=True)))


def _in_slices(blocks: DataFrame) -> DataFrame:
    """Rows of ``dim``, ``block``, ``ids``, ``data``, cut into one row for each slice of the components."""

    def cut(batches):
        for b in batches:
            for r in b.to_pylist():
                _, x = unpack(r["ids"], r["data"])
                for i, part in enumerate(np.array_split(x, min(SLICES, x.shape[1]), axis=1)):
                    yield pa.RecordBatch.from_pylist([{**r, "slice": i, "data": part.tobytes()}], schema=shape)

    shape = pa.schema([("dim", pa.int32()), ("block", pa.int64()), ("slice", pa.int32()), ("ids", pa.binary()), ("data", pa.binary())])
    return blocks.select("dim", "block", "ids", "data").mapInArrow(cut, "dim int, block long, slice int, ids binary, data binary")


def _lists(queries: DataFrame, blocks: DataFrame, length: int) -> DataFrame:
    """Each slice's ``length`` best candidates of every block, for every query, best first.

    ``rest`` is a bound of the parts left out; it is null if none are.  ``asked``
    names the block of queries, so that later groups stay as small as that.
    """

    def task(batches):
        for b in batches:
            for r in b.to_pylist():
                (ask, x), (ids, y) = unpack(r["query_ids"], r["query_data"]), unpack(r["ids"], r["data"])
                parts = np.where(ask[:, None] == ids, _LOWEST, _scores(x, y))
                n = min(length, len(ids))
                top = np.argpartition(-parts, n - 1, axis=1)[:, :n]
                top = np.take_along_axis(top, np.argsort(-np.take_along_axis(parts, top, 1), axis=1), 1)
                listed = np.take_along_axis(parts, top, 1)
                rest = pa.array(listed[:, -1], mask=np.full(len(ask), n == len(ids)))
                same = [pa.array(np.full(len(ask), v, np.int64)) for v in (ask[0], r["block"], r["slice"], min(SLICES, r["dim"]))]
                ends = pa.array(np.arange(len(ask) + 1, dtype=np.int32) * n)
                lists = [pa.ListArray.from_arrays(ends, pa.array(v.ravel())) for v in (ids[top], listed)]
                yield pa.RecordBatch.from_arrays([pa.array(ask), *same, *lists, rest], names)

    names = ["query_id", "asked", "block", "slice", "slices", "vec_ids", "parts", "rest"]
    asked = _in_slices(in_blocks(queries, QUERY_BLOCK).withColumn("block", F.lit(0)))
    asked = asked.select("dim", "slice", F.col("ids").alias("query_ids"), F.col("data").alias("query_data"))
    asked = asked.withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    spread = F.pmod(F.xxhash64("block"), F.lit(SPREAD)).cast("int")
    return (
        _in_slices(blocks)
        .withColumn("spread", spread)
        .join(asked.hint("merge"), ["dim", "slice", "spread"])
        .drop("spread")
        .mapInArrow(
            task,
            "query_id long, asked long, block long, slice long, slices long, vec_ids array<long>, parts array<long>, rest long",
        )
    )


def _cutoffs(lists: DataFrame, queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Each query's ``embedding`` and ``cutoff``: the k-th best full score of its lists' leaders.

    A query with fewer than k candidates gets the lowest number.
    """
    first = F.arrays_zip(F.slice("vec_ids", 1, k).alias("vec_id"), F.slice("parts", 1, k).alias("part"))
    leading = Window.partitionBy("query_id", "slice").orderBy(F.desc("part"), "vec_id")
    leaders = (
        lists.select("query_id", "slice", F.inline(first))
        .where("vec_id != query_id")
        .withColumn("place", F.row_number().over(leading))
        .where(F.col("place") <= k)
        .select("query_id", "vec_id")
        .distinct()
    )
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))
    products = F.zip_with("query", "embedding", lambda x, y: x.cast("long") * y.cast("long"))
    score = F.aggregate(products, F.lit(0).cast("long"), lambda total, x: total + x)
    scored = leaders.join(candidates, "vec_id").join(asked, "query_id").groupBy("query_id").agg(F.collect_list(score).alias("scores"))
    kth = F.get(F.sort_array("scores", asc=False), F.lit(k - 1))
    return asked.join(scored, "query_id", "left").select("query_id", "query", F.coalesce(kth, F.lit(int(_LOWEST))).alias("cutoff"))


def _resolved(wanted: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """The k best full scores that each block gives for each query, of its wanted candidates or of all."""

    def task(batches):
        for b in batches:
            for r in b.to_pylist():
                ids, y = unpack(r["ids"], r["data"])
                order = np.argsort(ids, kind="stable")
                ids, y = ids[order], y[order]
                vectors, chosen, whole = {}, {}, set()
                for w in r["wanted"]:  # one entry for each slice that has something to add
                    vectors[w["query_id"]] = w["query"]
                    chosen.setdefault(w["query_id"], []).extend(w["vec_ids"])
                    if w["whole"]:
                        whole.add(w["query_id"])
                found = []
                if whole:
                    ask = np.array(sorted(whole))
                    other = ask[:, None] != ids
                    scores = _scores(np.array([vectors[q] for q in ask.tolist()]), y)
                    q, c = np.nonzero(_best(np.where(other, scores, _LOWEST), k) & other)
                    found.append((ask[q], ids[c], scores[q, c]))
                for query in chosen.keys() - whole:
                    rows = np.flatnonzero(np.isin(ids, chosen[query]))
                    scores = _scores(np.array([vectors[query]]), y[rows])
                    best = _best(scores, k)[0]
                    found.append((np.full(best.sum(), query), ids[rows][best], scores[0][best]))
                columns = [np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    one = F.struct("query_id", "query", "whole", "vec_ids")
    grouped = wanted.groupBy("block", "asked").agg(F.collect_list(one).alias("wanted"))
    return blocks.join(grouped, "block").select("ids", "data", "wanted").mapInArrow(task, "query_id long, vec_id long, score long")


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the largest inner product for every query.

    Both tables have ``vec_id`` (unique whole numbers) and ``embedding`` (whole
    numbers, as doubles).  Returned are ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.  A query is not its
    own candidate.  Vectors of different length are not compared; those that are
    null, empty or hold a null or non-finite component take no part.
    """
    queries, candidates = usable(queries), usable(candidates)
    blocks = in_blocks(candidates, CANDIDATE_BLOCK).drop("notes").withColumn("block", F.monotonically_increasing_id())
    blocks, _ = materialize(blocks.repartition("block"), "candidate-blocks")
    lists, _ = materialize(_lists(queries, blocks, LISTED * k), "score-lists")
    # An equal share of the cutoff, rounded down so that nothing is missed.
    share = F.expr("(cutoff - pmod(cutoff, slices)) div slices")
    pairs = F.arrays_zip("vec_ids", "parts")
    enough = F.filter(pairs, lambda p: (p["parts"] >= F.col("share")) & (p["vec_ids"] != F.col("query_id")))
    wanted = (
        lists.join(_cutoffs(lists, queries, candidates, k), "query_id")
        .withColumn("share", share)
        .withColumn("whole", F.coalesce(F.col("rest") >= F.col("share"), F.lit(False)))
        .withColumn("vec_ids", F.when(F.col("whole"), F.array().cast("array<long>")).otherwise(enough["vec_ids"]))
        .where(F.col("whole") | (F.size("vec_ids") > 0))
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = _resolved(wanted, blocks, k).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(vectors: DataFrame, scale: int = 1_024) -> DataFrame:
    """The vectors with every component multiplied by ``scale`` and rounded down."""
    return usable(vectors).select("vec_id", F.transform("embedding", lambda v: F.floor(v * scale).cast("double")).alias("embedding"))


def most_similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 most similar vectors to every hundredth one, by exact inner product of whole numbers."""
    vectors = whole_numbers(table(spark, source_dir, "embeddings"))
    return top_k(vectors.where("vec_id % 100 = 0"), vectors, 10)
