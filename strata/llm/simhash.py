"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

A document's 64-bit fingerprint takes, for every bit, the majority over the
hashes of its word shingles, so near copies differ in few bits.  Documents whose
fingerprints differ in at most ``max_bits`` bits are linked.

The links are found without comparing all pairs.  Distinct fingerprints are
sorted by Gray rank, where neighbours share most bits, and dealt into cells of
equal size.  Over each run of 16 neighbours stands a node that holds the bits
they share, over 16 nodes another, and so on.  A search adds up the differences
on its way down and drops a whole group once they exceed ``max_bits``.  The same
tree over the cells tells which cells a fingerprint has to visit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.fs import materialize
from strata.llm.arrow import utf8_rows
from strata.llm.components import components
from strata.plans.inputs import table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Distinct fingerprints in a cell, the unit of a task's search.
CELL_SIZE = 65_536
FAN_OUT = 16
SEARCH_BLOCK = 256
_ALL = np.uint64(0xFFFF_FFFF_FFFF_FFFF)
_TOP = np.uint64(1 << 63)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text; 0 if it has no words.

    Words are what ASCII white space separates, A-Z lower-cased.  A text of
    fewer words than a shingle is one shingle.  Repeated shingles count again.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(64, np.int64)
    for s in range(0, n, 65_536):  # bounds the memory of very long texts
        block = words[s : s + 65_536 + shingle_words - 1]
        shingles = zip(*(block[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(x), SEED) for x in shingles], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    bits = np.packbits(votes * 2 > n, bitorder="little")
    return int(bits.view("<u8")[0])


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Place of each fingerprint in Gray order, where neighbours differ in one bit."""
    for s in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(s))
    return x


class GrayIndex:
    """Tree of shared bit patterns over entries that are sorted by Gray rank.

    An entry is one fingerprint, or a group of them given by the bits that all
    (``every``) and that any (``some``) of them have.
    """

    def __init__(self, every: np.ndarray, some: np.ndarray) -> None:
        levels = [(every, some)]
        while len(levels[-1][0]) > FAN_OUT:
            at = np.arange(0, len(levels[-1][0]), FAN_OUT)
            levels.append((np.bitwise_and.reduceat(levels[-1][0], at), np.bitwise_or.reduceat(levels[-1][1], at)))
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # shared bits, and which of them no upper node has
        above = np.zeros(1, np.uint64)
        for every_, some_ in reversed(levels):
            mask = ~(every_ ^ some_)
            self.levels.append((every_, mask & ~np.repeat(above, FAN_OUT)[: len(mask)]))
            above = mask

    def search(self, x: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (index into ``x``, entry) whose known bits differ in at most ``max_bits``.

        They come in blocks of a few queries, which bounds the memory even where
        most of the tree is near.
        """
        for s in range(0, len(x), SEARCH_BLOCK):
            query, entry = self._descend(x[s : s + SEARCH_BLOCK], max_bits)
            yield query + s, entry

    def _descend(self, x: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        query, node = np.arange(len(x)), np.zeros(len(x), np.int64)
        apart = np.zeros(len(x), np.uint8)
        for bits, mask in self.levels:
            node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            query, apart = np.repeat(query, FAN_OUT), np.repeat(apart, FAN_OUT)
            there = node < len(bits)
            query, node, apart = query[there], node[there], apart[there]
            apart = apart + np.bitwise_count((x[query] ^ bits[node]) & mask[node])
            near = apart <= max_bits
            query, node, apart = query[near], node[near], apart[near]
        return query, node


def _link(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Joins the trees of ``a[i]`` and ``b[i]`` in ``root``, where each node points to its tree's smallest."""
    while len(a):
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        apart = high != low
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(up := root[root], root):
            root[:] = up


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a long) of every row of ``docs``."""

    def rows(batches):
        for b in batches:
            prints = np.array([fingerprint(t or b"", shingle_words) for t in utf8_rows(b.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(rows, f"doc_id {id_type}, fingerprint long")


def _ranks(prints: pa.Array | np.ndarray) -> np.ndarray:
    """Gray ranks as signed numbers in the same order."""
    return (gray_rank(np.asarray(prints).view(np.uint64)) ^ _TOP).view(np.int64)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, cell_size: int = CELL_SIZE) -> DataFrame:
    """Links that connect the distinct fingerprints within ``max_bits`` bits of each other.

    ``prints`` has one column of distinct fingerprints.  Returned are pairs
    ``a``, ``b`` enough to connect whatever is linked, at most one per
    fingerprint and cell, not every pair of a dense group.
    """
    name = prints.columns[0]

    def add_rank(batches: Iterator[pa.RecordBatch]):
        for b in batches:
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(_ranks(b.column(0)))], ["x", "rank"])

    ranked, _ = materialize(prints.select(F.col(name).alias("x")).mapInArrow(add_rank, "x long, rank long"), "gray-ranks")
    cells = max(1, -(-ranked.count() // cell_size))
    shares = [i / cells for i in range(1, cells)]
    cuts = np.array(
        ranked.agg(F.percentile_approx("rank", shares, 100 * cells)).first()[0] if shares else [], np.int64
    )

    def add_cell(batches: Iterator[pa.RecordBatch]):
        for b in batches:
            cell = np.searchsorted(cuts, b.column("rank").to_numpy(), "left")
            yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), b.column("x")], ["cell", "x"])

    # One row of three numbers per cell comes to the driver.
    shared = (
        ranked.mapInArrow(add_cell, "cell int, x long")
        .groupBy("cell").agg(F.expr("bit_and(x)").alias("every"), F.expr("bit_or(x)").alias("some"))
        .orderBy("cell").collect()
    )
    cell_ids = np.array([r["cell"] for r in shared], np.int32)
    every, some = (np.array([r[c] for r in shared], np.int64).view(np.uint64) for c in ("every", "some"))

    def visit(batches: Iterator[pa.RecordBatch]):
        """Sends each fingerprint to its own cell and to the later ones that may hold a near one."""
        index = GrayIndex(every, some)
        for b in batches:
            x, home = b.column("x").to_numpy(), np.searchsorted(cuts, b.column("rank").to_numpy(), "left")
            for query, entry in index.search(x.view(np.uint64), max_bits):
                cell = cell_ids[entry]
                later = cell >= home[query]
                query, cell = query[later], cell[later]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell), pa.array(x[query]), pa.array(cell == home[query])], ["cell", "x", "member"]
                )

    def link(cell: pa.Table) -> pa.Table:
        x = cell.column("x").to_numpy()
        order = np.argsort(_ranks(x))
        x, member = x[order], np.flatnonzero(cell.column("member").to_numpy()[order])
        known = x[member].view(np.uint64)
        index, root = GrayIndex(known, known), np.arange(len(x))
        for query, near in index.search(x.view(np.uint64), max_bits):
            _link(root, query, member[near])
        moved = np.flatnonzero(root != np.arange(len(x)))
        return pa.table({"a": x[moved], "b": x[root[moved]]})

    return ranked.mapInArrow(visit, "cell int, x long, member boolean").groupBy("cell").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of near copies that every document belongs to.

    Reads ``doc_id`` and ``text``; returns one row (``doc_id``, ``fingerprint``
    long, ``component_id``) per input row, repeated rows included.
    ``component_id`` is the smallest ``doc_id`` that links of at most
    ``max_bits`` differing bits reach; a document without links has its own.
    Texts that are null, empty or without words have fingerprint 0 and are
    linked like any other.  The fingerprints are stored in the shared folder.
    """
    marked, _ = materialize(fingerprints(docs, shingle_words), "fingerprints")
    groups, _ = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    roots = components(near_links(groups.select("fingerprint"), max_bits))
    known = groups.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(known.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest document that it is a near copy of."""
    found = near_duplicates(table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
