"""Short licence notices in texts, found although a few characters differ.

A notice with up to ``edits`` wrong characters still holds one of its
``edits + 1`` parts unchanged.  So every part is looked up exactly, and only
around a hit does the regex library match the whole notice with bounded errors.
Texts are compared as words joined by one space, A-Z lower-cased.
"""

from __future__ import annotations

import functools
from bisect import bisect
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow import utf8_rows
from strata.plans.inputs import table


@dataclass(frozen=True)
class Notice:
    """A notice's words, the licence it names, and how many characters may differ."""

    label: str
    words: str
    edits: int


#: Phrases that name a licence by themselves, even as part of a sentence.
PHRASES = (
    Notice("mit", "under the mit license", 2),
    Notice("apache-2", "apache license version 2", 2),
    Notice("cc-by-nc", "cc by nc", 0),
)
NOTICES = (
    *PHRASES,
    Notice("gpl-3", "gnu general public license version 3", 3),
    Notice("gpl-2", "gnu general public license version 2", 3),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("mpl-2", "mozilla public license version 2", 2),
    Notice("cc-by-sa", "cc by sa", 0),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 6),
)

#: ASCII characters that separate words become spaces; the rest stays, lower-cased.
_WORDS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def words(text: bytes) -> list[bytes]:
    """A UTF-8 text's words: runs of ASCII letters and digits and of all other characters."""
    return text.translate(_WORDS).split()


@functools.cache
def _parts(notice: Notice) -> list[tuple[int, bytes]]:
    """The notice cut into one part more than it may have edits, with their places."""
    text, n = notice.words.encode(), notice.edits + 1
    cuts = [len(text) * i // n for i in range(n + 1)]
    return [(s, text[s:e]) for s, e in zip(cuts, cuts[1:], strict=False)]


@functools.cache
def _fuzzy(notice: Notice) -> regex.Pattern:
    """The notice with bounded errors; a version number at its end has to be right.

    No other number may stand before it, or "version 3. 2. Terms" would name version 2.
    """
    name = notice.words.rstrip("0123456789")
    version = notice.words[len(name) :]
    pinned = rb"(?<![0-9])(?<![0-9] )" + version.encode() if version else b""
    return regex.compile(rb"(?b)(?:%s){e<=%d}%s(?![0-9])" % (regex.escape(name.encode()), notice.edits, pinned))


def search(joined: bytes, notice: Notice) -> list[tuple[int, int, int]]:
    """(start, end, edits) of the notice in words joined by spaces, without overlaps of inexact ones.

    Every exact place is found, since each is at a fixed distance from its parts.
    A notice whose first or last word goes on is inexact, by one edit at least.
    """
    whole, found, near = notice.words.encode(), {}, set()
    for offset, part in _parts(notice):
        at = joined.find(part)
        while at >= 0:
            start = at - offset
            end = start + len(whole)
            alone = joined[max(0, start - 1) : max(0, start)] in (b"", b" ") and joined[end : end + 1] in (b"", b" ")
            if start >= 0 and alone and joined[start:end] == whole:
                found[start] = (start, end, 0)
            elif notice.edits:
                near.add(max(0, start))
            at = joined.find(part, at + 1)
    reach, exact = 0, sorted(found)
    for start in sorted(near):
        m = _fuzzy(notice).search(joined, max(reach, start - notice.edits), start + len(whole) + notice.edits + 1)
        if m:
            reach = m.end()
            after = bisect(exact, m.start() - len(whole))  # the first exact place that does not end before the match
            if after == len(exact) or exact[after] >= m.end():
                found[m.start()] = (m.start(), m.end(), max(1, sum(m.fuzzy_counts)))
    return sorted(found.values())


_PLACES = pa.list_(pa.struct([("label", pa.string()), ("notice", pa.string()), ("word", pa.int64()), ("n_words", pa.int64()), ("edits", pa.int32())]))


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Where every text names a licence.

    Reads ``doc_id`` and ``text``; returns one row (``doc_id``, ``n_words``,
    ``places`` array<struct<label, notice, word, n_words, edits>>) per input
    row, repeated rows included.  ``word`` counts a place's first word from 0.  A
    null or empty text has no words and no places.
    """

    def places(text: bytes) -> tuple[int, list[dict]]:
        found = words(text)
        joined, out = b" ".join(found), []
        for n in notices:
            at = word = 0
            for start, end, edits in search(joined, n):
                word, at = word + joined.count(b" ", at, start), start
                out.append({"label": n.label, "notice": n.words, "word": word, "n_words": joined.count(b" ", start, end) + 1, "edits": edits})
        return len(found), out

    def rows(batches):
        for b in batches:
            found = [places(t or b"") for t in utf8_rows(b.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], _PLACES)],
                ["doc_id", "n_words", "places"],
            )

    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        rows,
        f"doc_id {id_type}, n_words long, places array<struct<label:string,notice:string,word:long,n_words:long,edits:int>>",
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: the licences it names, and where the exact phrases stand.

    ``score`` is 1 for an exact notice and falls with the share of characters
    that differ in the best one; 0 without any.
    """
    found = find_notices(table(spark, source_dir, "documents"))
    phrases = [n.words for n in PHRASES]
    exact = F.filter("places", lambda p: p["notice"].isin(phrases) & (p["edits"] == 0))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    close = F.transform("places", lambda p: 1 - p["edits"] / F.length(p["notice"]))
    return found.withColumn("exact", exact).select(
        "doc_id",
        "n_words",
        F.size("exact").cast("long").alias("n_base"),
        F.array_min("exact.word").alias("first_word"),
        F.array_max("exact.word").alias("last_word"),
        labels("exact").alias("base_labels"),
        labels("places").alias("labels"),
        F.coalesce(F.array_max(close), F.lit(0.0)).alias("score"),
    )
