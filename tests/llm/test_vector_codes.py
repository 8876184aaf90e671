"""Codebooks and codes against the same method in plain loops."""

from __future__ import annotations

import numpy as np
import pytest

from strata.llm import vector_codes


def brute(x, parts, entries, rounds):
    """Codebooks, and every vector's entries and error."""
    cut = x.reshape(len(x), parts, -1)
    books = cut[:entries].copy()
    near = lambda: np.array([[min((int(((v - b) ** 2).sum()), e) for e, b in enumerate(books[:, p])) for p, v in enumerate(row)] for row in cut])
    for _ in range(rounds):
        own = near()[:, :, 1]
        for p in range(parts):
            for e in range(len(books)):
                members = cut[own[:, p] == e, p]
                if len(members):
                    books[e, p] = np.floor_divide(members.sum(0), len(members))
    found = near()
    return books.swapaxes(0, 1), found[:, :, 1], found[:, :, 0].sum(1)


@pytest.mark.parametrize(("parts", "entries", "rounds", "owned"), [(4, 8, 3, 50), (2, 64, 2, 1_000_000), (8, 3, 1, 7), (4, 500, 2, 100)])
def test_codes(spark, monkeypatch, parts, entries, rounds, owned):
    monkeypatch.setattr(vector_codes, "OWNED", owned)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 16))
    x[50:200] = x[50]  # a popular entry
    odd = [None, [], [None, *[1.0] * 15], [float("nan")] * 16, [float("-inf")] * 16, [1.0] * 7, [1.0] * 32]
    rows = [(i, v.tolist(), "ab"[i % 2] if i % 3 else None, 0) for i, v in enumerate(x)] + [(900 + i, v, "a", 0) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string, entry int").repartition(5)

    whole = vector_codes.whole_vectors(frame, "label", parts=parts)
    books = vector_codes.learn(whole, parts, entries, rounds)
    expected, codes, errors = brute(np.floor(256 * x).astype(np.int64), parts, entries, rounds)
    assert (books == expected).all()
    if entries > 256:
        return
    found = vector_codes.with_group_error(vector_codes.encode(whole, books, ["vec_id", "label"]), "label").orderBy("vec_id").collect()
    assert [r["code"] for r in found] == ["".join(f"{e:02x}" for e in row) for row in codes]
    assert [r["error"] for r in found] == errors.tolist()
    by_label: dict = {}
    for (_, _, label, _), e in zip(rows, errors.tolist(), strict=False):
        by_label[label] = by_label.get(label, 0) + e
    assert [r["label_error"] for r in found] == [by_label[label] for _, _, label, _ in rows[:400]]


def test_no_vectors(spark):
    frame = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    whole = vector_codes.whole_vectors(frame)
    assert vector_codes.encode(whole, vector_codes.learn(whole)).isEmpty()
