"""Each pipeline stage on rows of its own, and the whole run."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SECRET = "password = 'abcdefghijkl'"  # made up


@pytest.fixture(scope="module")
def documents(spark):
    """Made up: prose, a near copy, rows repeated with their ids, secrets, and texts without words."""
    rng = random.Random(3)
    prose = lambda: " ".join(rng.choice("the market of river house was green and early walks sings".split()) for _ in range(300))
    first, other = prose(), prose()
    texts = [(1, first), (2, first + " indeed"), (3, other), (3, other), (3, other), (4, f"{prose()} {SECRET} {prose()}"), (5, None), (6, "123"), (7, "")]
    rows = [(i, t, "en", "x", len(t or ""), 0) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _found int").drop("_found").repartition(3)


def ids(rows):
    return sorted(r["doc_id"] for r in rows.collect())


def test_stages(spark, documents):
    assert ids(corpus_pipeline.with_language(spark, documents, "")) == [1, 2, 3, 3, 3, 4]
    assert ids(corpus_pipeline.without_copies(spark, documents, "")) == [1, 3, 4, 5, 6]
    clean = {r["doc_id"]: r for r in corpus_pipeline.without_secrets(spark, documents, "").collect()}
    before = {r["doc_id"]: r for r in documents.collect()}
    assert set(clean) == set(before)
    assert clean.pop(4)["text"] == before.pop(4)["text"].replace(SECRET, "[REMOVED]'")
    assert clean == before


def test_whole_run(spark, documents, scratch):
    documents.write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert ids(packed.select("doc_id").distinct()) == [1, 3, 4]
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").isEmpty()
