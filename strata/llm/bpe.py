"""Byte-level BPE encoding and decoding.

Texts of one chunk are encoded as they are.  Longer texts are cut into
overlapping chunks that tasks pre-tokenise in parallel.  Two neighbouring
chunks see the same characters in their overlap; where both find a pre-token
boundary at the same place they have resynchronised, and the text is cut there.
The pieces between cuts are encoded in parallel and their ids joined.  Where an
overlap holds no common boundary (say, in a run of letters longer than it), the
piece simply goes on into the next chunk, so the ids never differ from those of
the whole text.
"""

from __future__ import annotations

import base64
import functools
import os
from itertools import pairwise

import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow import IntLists
from strata.plans.inputs import table

#: How the vocabulary splits a text into pre-tokens.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 1_024


def load_ranks(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The rank file's bytes for every task (under 1 MB, whatever the data).

    ``path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names.  Only the driver reads it.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


@functools.lru_cache(maxsize=2)
def _ranks(data: bytes) -> dict[bytes, int]:
    return {base64.b64decode(t): int(r) for t, r in map(bytes.split, data.splitlines())}


@functools.lru_cache(maxsize=2)
def encoding(data: bytes) -> tiktoken.Encoding:
    """The encoder for a rank file's bytes, built once per Python worker."""
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=_ranks(data), special_tokens={}
    )


def chunk_starts(length: int, chunk: int, overlap: int) -> range:
    """Where overlapping chunks of a text of ``length`` characters start."""
    return range(0, max(1, length - overlap), chunk - overlap)


def boundaries(text: str, start: int, overlap: int) -> tuple[list[int], list[int]]:
    """Pre-token ends in a chunk's first and last ``overlap`` characters.

    An end at ``p`` in the whole text is returned as ``2p``, plus 1 if white
    space follows it: no pre-token runs from other characters into white space,
    so such an end is right wherever the chunk began.  Ends after white space
    are left out, because a piece that ended there would split differently, as
    is the end of the chunk, where a pre-token may be cut short.
    """
    head, tail = [], []
    for m in regex.finditer(SPLIT_PATTERN, text):
        p = m.end()
        if (p <= overlap or p >= len(text) - overlap) and p < len(text) and not text[p - 1].isspace():
            mark = 2 * (start + p) + (text[p] in " \t\r\n")
            if p <= overlap:
                head.append(mark)
            if p >= len(text) - overlap:
                tail.append(mark)
    return head, tail


def stitch(chunks: list) -> list[int]:
    """Start of every piece, given each chunk's (number, head ends, tail ends)."""
    starts, synced = [0], True
    for (_, _, tail), (_, head, _) in pairwise(sorted(chunks)):
        common = set(tail) & set(head)
        sure = [m for m in common if m % 2]
        if sure or (common and synced):
            starts.append(min(sure or common) // 2)
            synced = True
        else:
            synced = False
    return starts


def encode(
    docs: DataFrame,
    ranks: Broadcast,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Token ids of every text, without special tokens.

    Reads ``doc_id`` and ``text``; returns one row (``doc_id``, ``ids``
    array<int>) per input row, repeated rows included.  A null text counts as
    empty, and an empty text has no ids.  Equal long texts are encoded once.
    """

    def encode_rows(batches):
        enc = encoding(ranks.value)
        for b in batches:
            ids = IntLists()
            for text in b.column("text").to_pylist():
                ids.add(enc.encode_ordinary(text))
            keep = [c for c in b.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in keep), ids.column()], [*keep, "ids"])

    def split_rows(batches):
        for b in batches:
            for content, text in zip(b.column("content").to_pylist(), b.column("text").to_pylist(), strict=True):
                for n, s in enumerate(chunk_starts(len(text), chunk_chars, overlap_chars)):
                    yield pa.RecordBatch.from_pylist(
                        [{"content": content, "chunk": n, "start": s, "text": text[s : s + chunk_chars]}],
                        pa.schema([("content", pa.string()), ("chunk", pa.int32()), ("start", pa.int64()), ("text", pa.string())]),
                    )

    def mark_rows(batches):
        for b in batches:
            rows = [
                {"content": r["content"], "chunk": r["chunk"], "head": h, "tail": t}
                for r in b.to_pylist()
                for h, t in [boundaries(r["text"], r["start"], overlap_chars)]
            ]
            yield pa.RecordBatch.from_pylist(
                rows,
                pa.schema([("content", pa.string()), ("chunk", pa.int32()), ("head", pa.list_(pa.int64())), ("tail", pa.list_(pa.int64()))]),
            )

    def cut_rows(batches):
        for b in batches:
            for r in b.to_pylist():
                for s, e in pairwise([*r["starts"], None]):
                    yield pa.RecordBatch.from_pylist(
                        [{"content": r["content"], "start": s, "text": r["text"][s:e]}],
                        pa.schema([("content", pa.string()), ("start", pa.int64()), ("text", pa.string())]),
                    )

    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    short = docs.where(F.length("text") <= chunk_chars).mapInArrow(encode_rows, f"doc_id {id_type}, ids array<int>")

    long = docs.where(F.length("text") > chunk_chars).withColumn("content", F.sha2("text", 256))
    texts = long.groupBy("content").agg(F.first("text").alias("text"))
    starts = (
        texts.mapInArrow(split_rows, "content string, chunk int, start long, text string")
        .repartition("content", "chunk")
        .mapInArrow(mark_rows, "content string, chunk int, head array<long>, tail array<long>")
        .groupBy("content")
        .agg(F.udf(stitch, "array<long>")(F.collect_list(F.struct("chunk", "head", "tail"))).alias("starts"))
    )
    part = F.struct("start", "ids")
    encoded = (
        texts.join(starts, "content")
        .mapInArrow(cut_rows, "content string, start long, text string")
        .repartition("content", "start")
        .mapInArrow(encode_rows, "content string, start long, ids array<int>")
        .groupBy("content")
        .agg(F.flatten(F.array_sort(F.collect_list(part)).getField("ids")).alias("ids"))
    )
    return short.unionByName(long.select("doc_id", "content").join(encoded, "content").drop("content"))


def decode(encoded: DataFrame, ranks: Broadcast) -> DataFrame:
    """Adds ``bytes``: the raw bytes of the row's ``ids``, joined in order.

    Null ids give null; an id that the vocabulary lacks raises KeyError.
    """

    def decode_rows(batches):
        token = {i: t for t, i in _ranks(ranks.value).items()}
        for b in batches:
            ids = b.column("ids")
            numbers, ends = ids.flatten().to_numpy(zero_copy_only=False), [0]
            for n in ids.value_lengths().to_pylist():
                ends.append(ends[-1] + (n or 0))
            texts = [
                b"".join(map(token.__getitem__, numbers[s:e].tolist())) if there else None
                for (s, e), there in zip(pairwise(ends), ids.is_valid().to_pylist(), strict=True)
            ]
            yield b.append_column("bytes", pa.array(texts, pa.binary()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode_rows, f"{schema}, bytes binary")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how many tokens it has, and digests of its ids and of the decoded bytes.

    The digests let a training run prove that it reads the same tokens, and
    that decoding gives back the text.
    """
    ranks = load_ranks(spark)
    return decode(encode(table(spark, source_dir, "documents"), ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
