"""Quality of texts: counts that rules can test, and a calibrated classifier.

The classifier is a logistic regression over hashed n-grams: four bytes in a row,
words, and pairs of words.  It learns from texts labelled good or bad.  A part of
those is kept back to turn its margin into a probability (Platt scaling), which is
compared with a fixed threshold.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow import utf8_rows
from strata.plans.inputs import table

#: N-grams are hashed to 2 ** BITS buckets, which bounds a model to as many weights.
BITS = 16
#: Labelled texts that a model learns from, about, and the share kept back for calibration.
TEXTS_LEARNED, KEPT_BACK = 10_000, 0.2
#: Tasks that learn from them; each sends a number per bucket in every step of the fit.
LEARNING_TASKS = 12
#: Probability of being good from which a text is kept.
THRESHOLD = 0.5
#: Texts with fewer words, or a larger share (in percent) of them in repeated passages, are never kept.
LEAST_WORDS, MOST_REPEATED = 50, 50

SPACES, SYMBOLS = b" \t\n\x0b\x0c\r", b"#*$%&|<>"
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_STEP, _PAIR, _MIX = np.uint32(0x01000193), np.uint32(0x85EBCA6B), np.uint32(0x9E3779B1)
_STEP_BACK = np.uint32(pow(int(_STEP), -1, 2**32))


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint32(15))) * _MIX >> np.uint32(32 - BITS)


def _powers(base: np.uint32, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base), dtype=np.uint32)


def ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a UTF-8 text's byte n-grams, and of its words and word pairs, repeats included."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    space = _IS_SPACE[b]
    starts = np.flatnonzero(~space & np.append(True, space[:-1])) if len(b) else np.zeros(0, np.int64)
    if not len(starts):
        return np.zeros(0, np.uint32), np.zeros(0, np.uint32)
    fours = b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16) | b[3:] << np.uint32(24)
    # A word's bytes are weighted by powers that grow along the text, and moved back to its start.
    weighted = np.where(space, np.uint32(0), b + np.uint32(1)) * _powers(_STEP, len(b))
    words = np.add.reduceat(weighted, starts, dtype=np.uint32) * _powers(_STEP_BACK, len(b))[starts]
    return _bucket(fours), _bucket(np.concatenate([words, words[:-1] * _PAIR + words[1:]]))


@dataclass(frozen=True)
class QualityModel:
    """A weight for every bucket, and how a text's margin gives the probability of being good."""

    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, text: bytes) -> float:
        """The mean weight of the byte n-grams and that of the words, added up."""
        return float(sum(self.weights[g].mean() for g in ngrams(text) if len(g)))

    def probability(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(text) + self.offset, -500, 500))))


def _calibrated(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that make the probabilities of held-back texts likeliest, by Newton's method.

    Targets stay off 0 and 1, as Platt proposed, so that separable texts give finite values.
    """
    centre, width = margins.mean(), margins.std() or 1.0
    x = np.stack([(margins - centre) / width, np.ones(len(margins))], 1)
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    a = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ a, -30, 30)))
        curve = (x.T * (p * (1 - p))) @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (target - p) - 1e-6 * a)
        a += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-9:
            break
    return float(a[0] / width), float(a[1] - a[0] * centre / width)


def learn(labelled: DataFrame) -> QualityModel | None:
    """A model from ``text`` and ``good`` (true or false); rows lacking either are left out.

    None if not both kinds are there to learn from.  Pass a bounded sample: the
    margins of the texts kept back go to the driver, two numbers each.
    """
    labelled = labelled.select("text", "good", F.xxhash64("text").alias("hash")).where("text is not null and good is not null")
    labelled = labelled.repartition(LEARNING_TASKS)

    def count_grams(batches):
        for b in batches:
            found = []
            for text in utf8_rows(b.column("text")):
                both = [np.bincount(g, minlength=1 << BITS) / max(1, len(g)) for g in ngrams(text)]
                total = both[0] + both[1]
                there = np.flatnonzero(total)
                found.append((there.astype(np.int32), total[there]))
            yield pa.RecordBatch.from_arrays(
                [b.column("good"), b.column("hash"), pa.array([f[0] for f in found], pa.list_(pa.int32())), pa.array([f[1] for f in found], pa.list_(pa.float64()))],
                ["good", "hash", "buckets", "shares"],
            )

    vector = F.udf(lambda buckets, shares: Vectors.sparse(1 << BITS, buckets, shares), VectorUDT())
    counted = labelled.mapInArrow(count_grams, "good boolean, hash long, buckets array<int>, shares array<double>")
    rows = counted.select(F.col("good").cast("double").alias("label"), vector("buckets", "shares").alias("features"), "hash").persist()
    back = F.pmod("hash", F.lit(1_000)) < 1_000 * KEPT_BACK  # by text, so that copies are on one side
    try:
        kinds = {(r["back"], r["label"]) for r in rows.select(back.alias("back"), "label").distinct().collect()}
        if len(kinds) < 4:
            return None
        fitted = LogisticRegression(regParam=0.01, maxIter=50).fit(rows.where(~back))
        held = fitted.transform(rows.where(back)).select(vector_to_array("rawPrediction")[1].alias("margin"), "label").collect()
    finally:
        rows.unpersist()
    margins, good = np.array([r["margin"] for r in held]) - fitted.intercept, np.array([r["label"] == 1 for r in held])
    return QualityModel(fitted.coefficients.toArray(), *_calibrated(margins, good))


def _repeated_words(words: list[bytes]) -> int:
    """Words that stand in a window of three which the text holds twice or more."""
    if len(words) < 4:
        return 0
    codes = defaultdict(count().__next__)
    c = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
    pairs = c[:-1] * len(codes) + c[1:]
    if len(codes) >= 1 << 20:  # keeps the product below 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, own, n = np.unique(pairs[:-1] * len(codes) + c[2:], return_inverse=True, return_counts=True)
    again = n[own] > 1
    inside = np.zeros(len(words), bool)
    for place in range(3):
        inside[place : place + len(again)] |= again
    return int(inside.sum())


def counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in them, symbols, repeated lines, and words in repeated passages of a UTF-8 text."""
    words, visible = text.split(), text.translate(None, SPACES)
    following = len(visible) - len(visible.translate(None, bytes(range(0x80, 0xC0))))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(visible) - following,
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
    )


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def rate(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Counts and the verdict for every text.

    Reads ``doc_id`` and ``text``; returns one row (``doc_id``, the ``COUNTS``,
    ``base_failed``, ``kept``, ``probability``) per input row, repeated rows included.
    ``base_failed`` marks texts that are too short or repeat themselves; they are
    never kept.  Others are kept if their probability of being good reaches
    ``THRESHOLD``; without a model all are, and ``probability`` is null.  Null and
    empty texts have no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2 ** BITS weights

    def rows(batches):
        for b in batches:
            texts = [t or b"" for t in utf8_rows(b.column("text"))]
            found = np.array([counts(t) for t in texts], np.int64).reshape(-1, len(COUNTS))
            failed = (found[:, 0] < LEAST_WORDS) | (100 * found[:, 4] > MOST_REPEATED * found[:, 0])
            if shared.value is None:
                probability, good = pa.nulls(len(texts), pa.float64()), np.ones(len(texts), bool)
            else:
                p = np.array([shared.value.probability(t) for t in texts], float)
                probability, good = pa.array(p), p >= THRESHOLD
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), *(pa.array(c) for c in found.T), pa.array(failed), pa.array(good & ~failed), probability],
                ["doc_id", *COUNTS, "base_failed", "kept", "probability"],
            )

    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    numbers = ", ".join(f"{c} long" for c in COUNTS)
    return docs.mapInArrow(rows, f"doc_id {id_type}, {numbers}, base_failed boolean, kept boolean, probability double")


def sampled_labels(labels: DataFrame, docs: DataFrame, texts: int = TEXTS_LEARNED) -> DataFrame:
    """About ``texts`` of the labelled documents, picked by a hash of their id: ``text`` and ``good``."""
    labels = labels.select("doc_id", (F.col("quality") == 1).alias("good")).where("doc_id is not null and good is not null")
    share = min(1.0, texts / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select("doc_id", "text").join(picked, "doc_id").select("text", "good")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and verdict for every document, learned from those with a quality label."""
    docs = table(spark, source_dir, "documents")
    return rate(docs, learn(sampled_labels(table(spark, source_dir, "labels"), docs)))
