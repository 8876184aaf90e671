"""Phrases whose words stand together more often than chance, by relational mining.

Set-oriented mining (Houtsma and Swami, 1995) keeps, for every phrase length, a
relation of all occurrences, sorted by piece of text and position:

1. merge-join the relation with itself at adjacent positions, which gives the
   occurrences of phrases one word longer;
2. group and count them, and keep the frequent groups;
3. semi-join the relation with those, and go on to the next length.

A chunk of the relation is the occurrences of about ``CHUNK_WORDS`` words in order,
as numbers, with a gap wherever no frequent phrase starts.  Since it is sorted, the
merge-join is one pass over it.  Each chunk counts its own groups first, so only one
row per chunk and group is shuffled, however often a phrase occurs or a text is
repeated.  The semi-join works on these rows too.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.fs import delete, materialize
from strata.llm.arrow import utf8_rows
from strata.plans.inputs import table

CHUNK_WORDS = 1_000_000
NO_LANGUAGE = "und"

#: A-Z lower-cased; characters that end a piece become line feeds, tabs become spaces.
_PLAIN = bytes(range(256)).lower().translate(bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" "))
_GAP = -1
#: A place is a chunk's number and, in this many bits, one of its codes.
_CODE_BITS = 30


def _records(chunk: int, codes: np.ndarray, n: np.ndarray, keys: dict[str, pa.Array | np.ndarray]) -> Iterator[pa.RecordBatch]:
    """A chunk as one row with its occurrences, then one row per group that they fall in."""
    names = ["chunk", "codes", "code", "n", *keys]
    empty = [pa.nulls(1, k.type) if isinstance(k, pa.Array) else pa.nulls(1, pa.int64()) for k in keys.values()]
    own = [pa.array([chunk]), pa.array([codes.astype(np.int32).tobytes()], pa.binary()), pa.nulls(1, pa.int32()), pa.nulls(1, pa.int64())]
    yield pa.RecordBatch.from_arrays([*own, *empty], names)
    for s in range(0, len(n), 50_000):
        part = slice(s, s + 50_000)
        size = len(n[part])
        groups = [pa.array(np.full(size, chunk)), pa.nulls(size, pa.binary()), pa.array(np.arange(s, s + size, dtype=np.int32)), pa.array(n[part])]
        yield pa.RecordBatch.from_arrays([*groups, *(pa.array(k[part]) if isinstance(k, np.ndarray) else k[part] for k in keys.values())], names)


def _word_relation(docs: DataFrame) -> DataFrame:
    """Chunks of all word occurrences, whose groups are the words of each language."""

    def chunks(batches):
        first, made = TaskContext.get().partitionId() << 12, count()
        new = lambda: (count(2), {}, [])
        numbers, codes, parts = new()
        size = 0

        def chunk():
            tokens = np.concatenate(parts)
            tokens = tokens[tokens > 0] - 2  # nothing stands between two spaces; a piece's end is a gap
            words = [(lang, w) for lang, own in codes.items() for w in own if w not in (b"", b"\n")]
            places = np.array([codes[lang][w] for lang, w in words], np.int64) - 2
            n = np.bincount(tokens[tokens >= 0], minlength=len(words))
            keys = {"lang": pa.array([x for x, _ in words], pa.string()).take(pa.array(np.argsort(places)))}
            keys["word"] = pa.array([w for _, w in words], pa.binary()).take(pa.array(np.argsort(places))).cast(pa.string())
            return _records(first + next(made), tokens, n, keys)

        for b in batches:
            for lang, text in zip(b.column("lang").to_pylist(), utf8_rows(b.column("text")), strict=True):
                if lang not in codes:
                    codes[lang] = defaultdict(numbers.__next__, {b"": 0, b"\n": 1})
                tokens = (text.translate(_PLAIN) + b"\n").replace(b"\n", b" \n ").split(b" ")
                parts.append(np.fromiter(map(codes[lang].__getitem__, tokens), np.int32, len(tokens)))
                size += len(tokens)
                if size >= CHUNK_WORDS:
                    yield from chunk()
                    numbers, codes, parts = new()
                    size = 0
        if parts:
            yield from chunk()

    named = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return named.mapInArrow(chunks, "chunk long, codes binary, code int, n long, lang string, word string")


def _frequent(relation: DataFrame, keys: list[str], least: int) -> tuple[DataFrame, str]:
    """The groups of all chunks that occur ``least`` times or more in total, as a stored table.

    Counting and the semi-join share one shuffle.  A group has one row per chunk at
    most: ``place`` tells the chunk and the code there, and ``id`` is the first place.
    """
    every = Window.partitionBy(*keys)
    places = relation.where("codes is null").select((F.shiftleft("chunk", _CODE_BITS) + F.col("code")).alias("place"), *keys, "n")
    groups = places.select("place", *keys, F.sum("n").over(every).alias("total"), F.min("place").over(every).alias("id"))
    return materialize(groups.where(F.col("total") >= least), "frequent-groups")


def _phrases(frequent: DataFrame, keys: list[str]) -> DataFrame:
    """Every frequent group once."""
    return frequent.where("id = place").select("id", *keys, F.col("total").alias("n"))


def _longer(relation: DataFrame, frequent: DataFrame) -> DataFrame:
    """The relation of phrases one word longer, of which both shorter halves are frequent.

    Their groups are pairs of the halves' ids, ``left`` and ``right``.
    """
    chunk, code = F.shiftright("place", _CODE_BITS), F.col("place").bitwiseAND((1 << _CODE_BITS) - 1)
    kept = frequent.groupBy(chunk.alias("chunk")).agg(F.collect_list(code).alias("kept"), F.collect_list("id").alias("ids"))

    def join(batches):
        for b in batches:
            for chunk, codes, kept_, ids in zip(b.column("chunk").to_pylist(), b.column("codes"), b.column("kept"), b.column("ids"), strict=True):
                codes, kept_, ids = np.frombuffer(codes.as_buffer(), np.int32), kept_.values.to_numpy(), ids.values.to_numpy()
                place = np.full(max(codes.max(initial=0), kept_.max()) + 2, _GAP, np.int64)
                place[kept_] = np.arange(len(kept_))
                at = place[codes]  # a gap reads the last entry, which is one
                both = (at[:-1] >= 0) & (at[1:] >= 0)
                pairs, own, n = np.unique(at[:-1][both] * len(ids) + at[1:][both], return_inverse=True, return_counts=True)
                found = np.full(len(both), _GAP, np.int64)
                found[both] = own
                found = found[both | np.append(True, both[:-1])]  # of gaps in a row, one
                yield from _records(chunk, found, n, {"left": ids[pairs // len(ids)], "right": ids[pairs % len(ids)]})

    joined = relation.where("codes is not null").select("chunk", "codes").join(kept, "chunk")
    return joined.mapInArrow(join, "chunk long, codes binary, code int, n long, left long, right long")


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, list[DataFrame]]:
    """All words of every language, counted, and the phrases found ``least`` times or more, by length.

    Phrases have ``id``, ``lang``, ``phrase``, ``n``, and how often their first and last
    1, 2, ... words occur (``heads`` and ``tails``, themselves included); longer ones
    also the ids of their halves, ``left`` and ``right``.
    """
    relation, folder = materialize(_word_relation(docs), "word-occurrences")
    totals, _ = materialize(relation.groupBy("lang").agg(F.sum("n").alias("n")).where("lang is not null"), "word-totals")
    keys, itself = ["lang", "word"], F.array("n")
    frequent, groups = _frequent(relation, keys, least)
    words = _phrases(frequent, keys).select("id", "lang", F.col("word").alias("phrase"), "n", itself.alias("heads"), itself.alias("tails"))
    found = [materialize(words, "frequent-words")[0]]
    for _ in range(longest - 1):
        longer, new_folder = materialize(_longer(relation, frequent), "phrase-occurrences")
        for old in (folder, groups):
            delete(docs.sparkSession, old)
        relation, folder, keys = longer, new_folder, ["left", "right"]
        frequent, groups = _frequent(relation, keys, least)
        left = found[-1].select(F.col("id").alias("left"), "lang", F.col("phrase").alias("start"), "heads")
        right = found[-1].select(F.col("id").alias("right"), F.substring_index("phrase", " ", -1).alias("last"), "tails")
        phrases = _phrases(frequent, keys).join(left, "left").join(right, "right").select(
            "id", "left", "right", "lang", F.concat_ws(" ", "start", "last").alias("phrase"),
            "n", F.concat("heads", itself).alias("heads"), F.concat("tails", itself).alias("tails"),
        )
        found.append(materialize(phrases, "frequent-phrases")[0])
    for old in (folder, groups):
        delete(docs.sparkSession, old)
    return totals, found


def _weakest_cut(total: Column, length: int) -> Column:
    """The cut with the lowest score, the first of several: ``score``, ``k``, ``l`` and ``r``."""
    wide = lambda c: c.cast("decimal(20,0)")
    cuts = []
    for k in range(1, length):
        start, rest = F.col("heads")[k - 1], F.col("tails")[length - k - 1]
        score = F.call_function("div", wide(F.col("n")) * wide(total) * 1_000, wide(start) * wide(rest))
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), start.alias("l"), rest.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, listed: int = 2_000) -> DataFrame:
    """The ``listed`` phrases of every language whose words stand together most.

    Reads ``text`` and ``lang`` (null: ``und``).  Texts are cut into pieces at
    punctuation and line ends, and pieces into words at spaces and tabs, A-Z
    lower-cased.  Candidates have 2 to ``longest`` words and occur ``least`` times
    or more in their language; repeated documents count every time.  A phrase
    scores by how much more often it occurs than its two parts would together by
    chance, in thousandths, for the cut where that is least.  A phrase that only
    ever occurs within one longer candidate is left out.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, its count ``a``, the counts ``l``
    and ``r`` of its parts, the words ``n`` of the language, and ``score``; ties go to
    the more frequent, then to the alphabetically first.  Null and empty texts have
    no words, and an empty table no phrases.
    """
    totals, found = frequent_phrases(docs, least, longest)
    totals = totals.withColumnRenamed("n", "total")
    scored = []
    for length, phrases in enumerate(found[1:], 2):
        if length < longest:
            # A phrase within any longer one is also within one that is longer by a word.
            longer = found[length].select(F.explode(F.array("left", "right")).alias("id"), F.col("n").alias("within"))
            phrases = phrases.join(longer.groupBy("id").agg(F.max("within").alias("within")), "id", "left").where("within is null or within < n")
        cut = phrases.join(totals, "lang").withColumn("cut", _weakest_cut(F.col("total"), length))
        scored.append(cut.select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))
    if not scored:
        raise ValueError("phrases have two words at least")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = reduce(DataFrame.union, scored).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= listed)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in every language of the documents."""
    return collocations(table(spark, source_dir, "documents"))
