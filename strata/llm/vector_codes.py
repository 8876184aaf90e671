"""Vectors as short codes: every part of a vector becomes its nearest codebook entry.

Codebooks are learned by Lloyd's method on whole numbers, so that results are exact
and the same on any cluster.  The parts of all vectors live with the entry that they
belong to: rows are dealt out by position, entry and a salt, which splits the parts
of a popular entry among many owners.  In each round the owners sum up the parts
that they hold, the new entries follow from those sums, and the parts look for
their nearest entry again.  Only parts that change their entry are shuffled; all
others stay where they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.fs import delete, materialize, new_run_folder
from strata.llm.vectors import matrix, usable
from strata.plans.inputs import table

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Parts that one owner holds, at most, about.
OWNED = 1_000_000
_MEMBERS = "vec_id long, position int, entry int, x array<long>"


def whole_vectors(vectors: DataFrame, *more: str, parts: int = PARTS, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``more`` columns, and ``x``: ``scale`` times each component, rounded down to a whole number.

    Vectors that are null, empty, or hold a null or non-finite component are left
    out, and so are those that cannot be cut into ``parts`` equal parts.  Of
    several lengths, only that of the smallest ``vec_id`` takes part.
    """
    vectors = usable(vectors, *more).where(F.size("embedding") % parts == 0)
    length = vectors.agg(F.min_by(F.size("embedding"), "vec_id")).first()[0]
    x = F.transform("embedding", lambda v: F.floor(v * scale).cast("long"))
    return vectors.where(F.size("embedding") == F.lit(length)).select("vec_id", *more, x.alias("x"))


def _nearest(x: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every row, the first of several, and its squared distance."""
    entry, distance = np.empty(len(x), np.int64), np.empty(len(x), np.int64)
    for s in range(0, len(x), 4_096):  # bounds the memory of large batches
        apart = ((x[s : s + 4_096, None] - codebook) ** 2).sum(2)
        entry[s : s + 4_096] = best = apart.argmin(1)
        distance[s : s + 4_096] = apart[np.arange(len(best)), best]
    return entry, distance


def _settled(members: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Members with their nearest entry, and whether that is a new one (``moved``)."""

    def rows(batches):
        for b in batches:
            position, before = b.column("position").to_numpy(), b.column("entry").to_numpy()
            x, entry = matrix(b.column("x")), np.empty(len(b), np.int32)
            for p in np.unique(position):
                own = position == p
                entry[own] = _nearest(x[own], codebooks[p])[0]
            yield pa.RecordBatch.from_arrays(
                [b.column("vec_id"), b.column("position"), pa.array(entry), b.column("x"), pa.array(entry != before)],
                ["vec_id", "position", "entry", "x", "moved"],
            )

    return members.mapInArrow(rows, f"{_MEMBERS}, moved boolean")


def _updated(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry as the mean of its members, rounded down; entries without any stay."""

    def sums(batches) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for b in batches:
            place = b.column("position").to_numpy(), b.column("entry").to_numpy()
            np.add.at(total, place, matrix(b.column("x")))
            np.add.at(n, place, 1)
        position, entry = np.nonzero(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(position), pa.array(entry), pa.array(n[position, entry]), pa.array(list(total[position, entry]), pa.list_(pa.int64()))],
            ["position", "entry", "n", "sums"],
        )

    owned = members.mapInArrow(sums, "position long, entry long, n long, sums array<long>")
    added = [F.sum(F.col("sums")[i]).alias(f"x{i}") for i in range(codebooks.shape[2])]
    new = codebooks.copy()
    for r in owned.groupBy("position", "entry").agg(F.sum("n"), *added).collect():  # one row per entry
        position, entry, n, *total = r
        new[position, entry] = np.array(total) // n
    return new


def learn(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks, as whole numbers by position, entry and component within the part.

    Reads ``vec_id`` and ``x`` (see ``whole_vectors``).  They start from the vectors
    with the ``entries`` smallest ids, or all if there are fewer.  Repeated vectors
    count every time.
    """
    spark, vectors = vectors.sparkSession, vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "x")
    first = vectors.orderBy("vec_id", "x").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = np.array([r["x"] for r in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    salts = -(-vectors.count() // OWNED)
    home = ["position", "entry", F.pmod(F.xxhash64("vec_id"), F.lit(salts))]

    width = codebooks.shape[2]
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.slice("x", p * width + 1, width))
    members = vectors.select("vec_id", F.posexplode(cut).alias("position", "x")).select("vec_id", "position", F.lit(-1).alias("entry"), "x")
    folders: list[str] = []
    for _ in range(rounds):
        found = new_run_folder(spark, "code-members")
        _settled(members, codebooks).write.partitionBy("moved").parquet(found)
        rows = spark.read.schema(f"{_MEMBERS}, moved boolean").parquet(found)
        arrived, moved = materialize(rows.where("moved").drop("moved").repartition(*home), "code-members")
        for old in folders:
            delete(spark, old)
        members, folders = rows.where("not moved").drop("moved").union(arrived), [found, moved]
        codebooks = _updated(members, codebooks)
    for old in folders:
        delete(spark, old)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray, keep: Sequence[str] = ("vec_id",)) -> DataFrame:
    """``keep``, ``code`` (two hexadecimal digits for every part's entry) and ``error``.

    Reads ``x``; ``error`` is the squared distance between a vector and its code.
    Every row gives one, repeated ones included.
    """
    parts = len(codebooks)

    def rows(batches):
        for b in batches:
            x = matrix(b.column(len(keep))).reshape(len(b), parts, -1)
            found = [_nearest(x[:, p], codebooks[p]) for p in range(parts)]
            digits = np.stack([entry for entry, _ in found], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*(b.column(c) for c in range(len(keep))), pa.array([d.tobytes().hex() for d in digits]), pa.array(sum(d for _, d in found))],
                [*keep, "code", "error"],
            )

    kept = ", ".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in keep)
    return vectors.select(*keep, F.col("x").alias("_x")).mapInArrow(rows, f"{kept}, code string, error long")


def digest(codebooks: np.ndarray) -> str:
    """Identifies codebooks by all their numbers."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_group_error(coded: DataFrame, group: str) -> DataFrame:
    """``coded`` with the ``error`` of all rows of a group in ``{group}_error``; nulls are one group."""
    totals = coded.groupBy(F.col(group).alias("_group")).agg(F.sum("error").alias(f"{group}_error"))
    return coded.join(totals, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each vector and of each label."""
    vectors = whole_vectors(table(spark, source_dir, "embeddings"), "label")
    codebooks = learn(vectors)
    coded, _ = materialize(encode(vectors, codebooks, ["vec_id", "label"]), "vector-codes")
    found = with_group_error(coded, "label").withColumn("codebooks_sha256", F.lit(digest(codebooks)))
    return found.select("vec_id", "code", "error", "label_error", "codebooks_sha256")
