"""The languages of a text, as a mixture with proportions.

A language is a distribution over character trigrams, learned from labelled
texts.  A text is taken as a mixture of languages: expectation-maximisation
finds the proportions that make its trigrams likeliest.  Languages are then
taken out one by one, the smallest share first, as long as the likelihood,
penalised for every language in the set, does not fall.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.inputs import table

#: Trigrams are hashed to this many buckets, which bounds a model to as many numbers per language.
BUCKETS = 65_536
#: Different labelled texts that each language learns from, about: a hash of the text picks them.
TEXTS_PER_LANGUAGE = 10_000
ROUNDS = 25
#: Likelihood that a language in the set has to earn, in units of half the logarithm of the trigram count.
PENALTY = 4.0
UNKNOWN = "und"

_LETTERS = np.zeros(0x110000, bool)


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's trigrams and how often each occurs; empty without letters.

    Letters are lower-cased; anything else separates words, which are seen with
    one space before and after.
    """
    if not _LETTERS.any():
        _LETTERS[:] = [chr(c).isalpha() for c in range(0x110000)]
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _LETTERS[codes]
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0)
    codes = np.where(letter, codes, 32)
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # of separators in a row, one
    keep[0] = True
    codes = codes[keep].astype(np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    hashed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
    if len(hashed) > BUCKETS // 4:
        counts = np.bincount(hashed, minlength=BUCKETS)
        buckets = np.flatnonzero(counts)
        return buckets, counts[buckets].astype(float)
    buckets, counts = np.unique(hashed, return_counts=True)
    return buckets.astype(np.int64), counts.astype(float)


@dataclass(frozen=True)
class LanguageModel:
    """``likelihood[bucket, i]`` is how likely a trigram of the bucket is in ``names[i]``."""

    names: list[str]
    likelihood: np.ndarray

    def mixture(self, text: str | None) -> dict[str, float]:
        """Language proportions of a text, largest first; empty without letters or model."""
        buckets, counts = trigrams(text or "")
        if not len(buckets) or not self.names:
            return {}
        given, total = self.likelihood[buckets], counts.sum()
        penalty = PENALTY * 0.5 * np.log(total + 1)
        chosen = np.arange(len(self.names))
        share, fit = _proportions(given, counts, np.full(len(chosen), 1 / len(chosen)))
        while len(chosen) > 1:
            if len(chosen) == 2:  # one language needs no proportions; take the likelier
                single = counts @ np.log(given[:, chosen])
                left = np.array([single.argmax()])
                fewer, fewer_fit = np.ones(1), single.max()
            else:
                left = np.delete(np.arange(len(chosen)), share.argmin())
                fewer, fewer_fit = _proportions(given[:, chosen[left]], counts, share[left] / share[left].sum())
            if fewer_fit + penalty < fit:
                break
            chosen, share, fit = chosen[left], fewer, fewer_fit
        order = np.argsort(-share, kind="stable")
        return {self.names[chosen[i]]: float(min(1.0, share[i])) for i in order}


def _proportions(given: np.ndarray, counts: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, float]:
    """Expectation-maximisation of mixture proportions, and the log-likelihood reached."""
    total = counts.sum()
    for _ in range(ROUNDS):
        updated = share * ((counts / (given @ share)) @ given) / total
        moved, share = np.abs(updated - share).max(), updated
        if moved < 1e-3:
            break
    return share, float(counts @ np.log(given @ share))


def learn(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learns every language that ``lang`` names from ``text``; rows lacking either are left out.

    Copies of a text count once.  Languages with more than ``texts_per_language``
    different texts learn from about that many.  Trigrams are counted in the
    cluster; the driver gets the sums.
    """
    labelled = labelled.select("lang", "text", F.xxhash64("text").alias("hash")).where("lang is not null and text is not null")
    different = labelled.select("lang", "hash").distinct().groupBy("lang").count()
    # One number per language, of which the model holds BUCKETS.
    share = {r["lang"]: min(1.0, texts_per_language / r["count"]) for r in different.collect()}
    shares = F.create_map(*(F.lit(x) for pair in share.items() for x in pair)) if share else F.lit(None).cast("map<string,double>")
    picked = labelled.where(F.pmod("hash", F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000).dropDuplicates(["lang", "hash"])

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for b in batches:
            for lang, text in zip(b.column("lang").to_pylist(), b.column("text").to_pylist(), strict=True):
                buckets, counts = trigrams(text)
                sums.setdefault(lang, np.zeros(BUCKETS))[buckets] += counts
        for lang, x in sums.items():
            there = np.flatnonzero(x)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(there), pa.string()), pa.array(there), pa.array(x[there])], ["lang", "bucket", "n"]
            )

    sums = picked.select("lang", "text").mapInArrow(count, "lang string, bucket long, n double")
    found = sums.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(found["lang"].to_pylist()))
    total = np.full((BUCKETS, len(names)), 0.1)
    places = np.searchsorted(np.array(names, object), np.array(found["lang"].to_pylist(), object)) if names else []
    np.add.at(total, (found["bucket"].to_numpy(), places), found["n"].to_numpy())
    return LanguageModel(names, total / total.sum(0) if names else total)


def predict(docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The languages of every text.

    Reads ``text``; returns one row (the columns in ``keep``, ``lang_pred``,
    ``score``, ``languages`` map<string, double>, ``has_letters``) per input row, repeated rows
    included.  ``lang_pred`` is the language with the largest share and ``score``
    that share.  Texts that are null or have no letter get ``und`` and 0, and so
    do all if the model knows no language; ``has_letters`` tells them apart.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # BUCKETS numbers per language

    def rows(batches):
        for b in batches:
            texts = b.column(len(keep)).to_pylist()
            found = [shared.value.mixture(t) for t in texts]
            best = [next(iter(m.items()), (UNKNOWN, 0.0)) for m in found]
            yield pa.RecordBatch.from_arrays(
                [
                    *(b.column(c) for c in range(len(keep))),
                    pa.array([x[0] for x in best], pa.string()),
                    pa.array([x[1] for x in best], pa.float64()),
                    pa.array([list(m.items()) for m in found], pa.map_(pa.string(), pa.float64())),
                    pa.array([bool(m) or any(map(str.isalpha, t or "")) for m, t in zip(found, texts, strict=True)], pa.bool_()),
                ],
                [*keep, "lang_pred", "score", "languages", "has_letters"],
            )

    kept = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(
        rows, f"{kept}, lang_pred string, score double, languages map<string,double>, has_letters boolean"
    )


def is_held_out(doc_id):
    """A fifth of all documents, by a checksum of their id, from which nothing is learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its main language and share, learned from the documents not held out."""
    docs = table(spark, source_dir, "documents")
    model = learn(docs.where(~is_held_out("doc_id")))
    return predict(docs, model).select("doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score", "languages")
