"""Quality counts against plain loops, and the classifier on texts it has not seen."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.llm import quality


def brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = text.split("\n")
    again = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def test_word_hashes_do_not_depend_on_the_place():
    fours, words = quality.ngrams(b"one  two one\n")
    assert words[0] == words[2] != words[1]
    assert len(fours) == 10
    assert [len(g) for g in quality.ngrams(b" \n")] == [len(g) for g in quality.ngrams(b"")] == [0, 0]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made up: prose, and the same words with marks that low-quality pages have."""
    rng = random.Random(8)
    said = lambda mark: " ".join(rng.choice("the of and river market house green early walks sings".split()) + mark * (rng.random() < 0.3) for _ in range(120))
    rows = [(i, said("" if i % 3 else " |"), i % 3 > 0) for i in range(900)]
    return spark.createDataFrame([*rows, (900, None, True), (901, "x", None)], "doc_id long, text string, good boolean").repartition(3)


def test_unseen_texts_are_told_apart(labelled):
    model = quality.learn(labelled.where("doc_id < 600 or doc_id >= 900"))
    rated = quality.rate(labelled, model).join(labelled, "doc_id").where("doc_id between 600 and 899").select("kept", "good", "probability").collect()
    assert sum(r["kept"] == r["good"] for r in rated) >= 0.98 * len(rated)
    assert sum(r["probability"] for r in rated) == pytest.approx(sum(r["good"] for r in rated), rel=0.1)


def test_one_kind_of_label_teaches_nothing(labelled):
    assert quality.learn(labelled.where("good")) is None
    assert quality.learn(labelled.where("false")) is None
    assert quality.rate(labelled.where("false"), None).isEmpty()


def test_sampled_labels(spark, labelled):
    labels = labelled.select("doc_id", F.when(F.col("good"), 1).when(~F.col("good"), 0).alias("quality"), F.lit("x").alias("text"))
    everything = quality.sampled_labels(labels, labelled)
    assert everything.count() == 901
    assert 60 < quality.sampled_labels(labels, labelled, 100).count() < 140
