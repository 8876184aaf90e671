"""Packing documents into as few training sequences as possible.

Only lengths decide where a document goes, so packing works on how many pieces
there are of each length: at most as many numbers as a sequence has tokens,
however large the corpus.  Pieces above a third of the capacity fit at most two
to a sequence; a greedy matching pairs each with the longest that still fits.
Shorter pieces then fill the remaining gaps, longest first, each into the gap
that it fits best.  The resulting plan names, for each length, which sequence
and place its first, second, ... piece gets; the cluster numbers the pieces and
looks their places up.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, insort

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.fs import materialize
from strata.llm.bpe import encoding, load_ranks
from strata.plans.inputs import table

CAPACITY = 1_024
END_ID = 2
#: Pieces of one length that one task numbers, about.
GROUP_ROWS = 200_000


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of every length.

    Returns (length, first, n, sequence, offset): the pieces of this length
    numbered ``first`` to ``first + n - 1`` go to ``n`` sequences in a row from
    ``sequence``, each at ``offset``.
    """
    left, used, places = dict(counts), dict.fromkeys(counts, 0), []
    gaps: dict[int, list[tuple[int, int]]] = {}  # by size: runs of sequences (first, n) with such a gap
    sizes: list[int] = []  # of the gaps, sorted

    def put(length: int, n: int, sequence: int, offset: int) -> None:
        places.append((length, used[length], n, sequence, offset))
        used[length] += n
        left[length] -= n

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((sequence, n))

    made = 0
    large = sorted(x for x in counts if 3 * x > capacity)
    small = sorted((x for x in counts if 3 * x <= capacity), reverse=True)
    while large:
        a = large[-1]
        if not left[a]:
            large.pop()
            continue
        i = bisect_left(large, capacity - a + 1) - 1
        while i >= 0 and left[large[i]] < (2 if large[i] == a else 1):  # the last one of its length takes a shorter one
            i -= 1
        b = large[i] if i >= 0 else 0
        n = left[a] if not b else left[a] // 2 if a == b else min(left[a], left[b])
        put(a, n, made, 0)
        if b:
            put(b, n, made, a)
        leave(capacity - a - b, made, n)
        made += n
    for length in small:
        while left[length]:
            i = bisect_left(sizes, length)
            if i == len(sizes):  # no gap is large enough: new sequences, filled with this length
                per = min(capacity // length, left[length])
                n = left[length] // per
                for k in range(per):
                    put(length, n, made, k * length)
                leave(capacity - per * length, made, n)
                made += n
                continue
            gap = sizes[i]
            sequence, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[i]
            fit = min(n, left[length])
            put(length, fit, sequence, capacity - gap)
            leave(gap - length, sequence, fit)
            leave(gap, sequence + fit, n - fit)
    return places


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 or more); other columns
    are kept.  Places in a sequence follow each other without gaps from 0.
    Repeated rows each get a place of their own.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    groups = max(1, sum(counts.values()) // GROUP_ROWS)
    spark = pieces.sparkSession
    slots = spark.createDataFrame(plan(counts, capacity), "length long, first long, n long, sequence long, at long")

    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("group")
    sizes = pieces.groupBy("length", group).count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col("count")
    starts = sizes.select("length", "group", before.alias("before"))
    numbered = (
        pieces.withColumn("group", group)
        .withColumn("number", F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece")) - 1)
        .join(starts, ["length", "group"])
        .withColumn("number", F.col("number") + F.col("before"))
    )
    here = (numbered["length"] == slots["length"]) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("first") + F.col("n"))
    return numbered.join(F.broadcast(slots), here).select(
        *(numbered[c] for c in pieces.columns),
        (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"),
        F.col("at").alias("offset"),
    )


def pieces(docs: DataFrame, ranks: Broadcast, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Every text's token ids, closed by ``end_id`` and cut to ``capacity``.

    Reads ``doc_id`` and ``text`` (null counts as empty); returns ``doc_id``,
    ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and
    ``ids`` (unsigned 32-bit little-endian numbers).  All pieces but a document's
    first have ``capacity`` ids, so only one of them has to find a partner.
    """

    def rows(batches):
        enc = encoding(ranks.value)
        for b in batches:
            out = {k: [] for k in ("doc_id", "piece", "start", "length", "ids")}
            for doc_id, text in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist(), strict=True):
                ids = array("I", enc.encode_ordinary(text or ""))
                ids.append(end_id)
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for n, end in enumerate(ends):
                    start = max(0, end - capacity)
                    for k, v in zip(out, (doc_id, n, start, end - start, ids[start:end].tobytes()), strict=True):
                        out[k].append(v)
            kinds = (b.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), kinds, strict=True)], list(out))

    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(rows, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of every text goes, with a checksum of its ids."""
    cut = pieces(docs, load_ranks(docs.sparkSession))
    stored, _ = materialize(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return pack(stored)


def document_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training sequences of at most 1,024 tokens: the place of every piece of every document."""
    return packed_pieces(table(spark, source_dir, "documents"))
