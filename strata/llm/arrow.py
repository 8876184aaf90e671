"""Small helpers for functions that work on Arrow batches inside tasks."""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa


def utf8_rows(column: pa.Array) -> list[bytes | None]:
    """A text column as UTF-8 bytes, without decoding."""
    return column.cast(pa.binary()).to_pylist()


class IntLists:
    """Collects rows of 32-bit integers into one Arrow list column."""

    def __init__(self) -> None:
        self.values, self.offsets = array("i"), [0]

    def add(self, row: list[int]) -> None:
        self.values.fromlist(row)
        self.offsets.append(len(self.values))

    def column(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(np.frombuffer(self.values, np.int32))
        )
