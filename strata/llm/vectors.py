"""Blocks of embedding vectors for tasks that compare many at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, *more: str) -> DataFrame:
    """``vec_id``, ``embedding`` (doubles) and ``more`` columns of vectors with finite components only; no empty ones."""
    x = F.col("embedding").cast("array<double>")
    wrong = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.select("vec_id", x.alias("embedding"), *more).where(F.coalesce(F.size("embedding") > 0, F.lit(False)) & ~wrong)


def matrix(column: pa.Array) -> np.ndarray:
    """A list column whose rows have one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def in_blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Packs (``vec_id``, ``embedding``, ``note``) into rows of at most ``size`` vectors of one dimension.

    Returns ``dim``, ``ids``, ``data`` and ``notes``, whose bytes are longs,
    doubles and longs.  Rows are cut within each task, so no key's rows have to meet.
    """

    def rows(batches):
        for b in batches:
            lengths = b.column("embedding").value_lengths().to_numpy()
            for dim in np.unique(lengths):
                own = b.take(pa.array(np.flatnonzero(lengths == dim)))
                ids, data = own.column("vec_id").to_numpy(), matrix(own.column("embedding"))
                notes = own.column("note").to_numpy()
                for s in range(0, len(ids), size):
                    packed = [[x[s : s + size].tobytes()] for x in (ids, data, notes)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(dim)], pa.int32()), *(pa.array(x, pa.binary()) for x in packed)],
                        ["dim", "ids", "data", "notes"],
                    )

    note = F.col("note") if "note" in vectors.columns else F.lit(0)
    return vectors.select(F.col("vec_id").cast("long"), "embedding", note.cast("long").alias("note")).mapInArrow(
        rows, "dim int, ids binary, data binary, notes binary"
    )


def unpack(ids: bytes, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the matrix of a block."""
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(data, np.float64).reshape(len(ids), -1)
