"""The text operators against plain Python on odd and ordinary texts."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest
import tiktoken
import xxhash

from strata.llm import languages, notices, packing, pii, secrets_ledger, simhash


def by_id(frame, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in frame.collect()}


def _personal_base(text: str) -> list[tuple[str, int, int]]:
    """The certain kinds, by the plain patterns."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m[0].split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and pii.luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(k, *m.span()) for k, (p, ok) in kinds.items() for m in re.finditer(p, text) if ok(m)]


def test_checksums_and_context_decide():
    # Made-up numbers with valid check digits.
    assert [x[0] for x in pii.find("iban GB82 WEST 1234 5698 7654 32 AND MORE")] == ["iban"]
    assert pii.find("GB83 WEST 1234 5698 7654 32") == []
    assert [x[0] for x in pii.find("call 555-0199-22")] == ["local_phone"]
    assert pii.find("part 555-0199-22") == []
    assert not pii.luhn("4111111111111112") and pii.luhn("4111111111111111")


def _secret_base(text: str) -> list[tuple[str, int, int]]:
    letters = "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in "password|passwd|secret|token|api_?key")
    rules = [
        ("assign", rf"""({letters})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
        ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
    ]
    spans = [(m.start(), n, k, m.end()) for n, (k, p, ok) in enumerate(rules) for m in re.finditer(p, text) if ok(m)]
    return [(k, s, e) for s, _, k, e in sorted(spans)]


def test_private_keys_are_removed_whole(spark, scratch):
    # Made-up keys: no real key material.
    body = ["MIIBmadeupkey+/" + c * 49 for c in "abc"]
    head = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF", ""]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    forms = ["\n".join([begin, *lines, end]) for lines in (body, head + body)]
    forms += [f.replace("\n", "\\n") for f in forms] + ['\\n" +\n  "'.join([begin, *body, end]), "\n".join([begin, *(body * 3_000), end])]
    cut_off = [f.removesuffix(end) for f in forms[:4]]
    texts = [f'{{"key": "{f}", "next": 1}}' for f in forms + cut_off]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert set(by_id(secrets_ledger.redact(docs), "text").values()) == {'{"key": "[REMOVED]", "next": 1}'}
    found = {r["path"]: r["findings"] for r in secrets_ledger.scan(docs.withColumnRenamed("doc_id", "path"), f"{scratch}/ledger").collect()}
    for i, form in enumerate(forms + cut_off):
        assert [(f.start, f.end) for f in found[i] if f.kind == "private_key"] == [(9, 9 + len(form))]


def _fingerprint(text: str) -> int:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _smallest_reachable(prints: list[int], max_bits: int = 2) -> list[int]:
    root = list(range(len(prints)))
    changed = True
    while changed:
        new = [min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= max_bits) for p in prints]
        changed, root = new != root, new
    return root


def test_links_across_cells_and_dense_groups(spark):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**64, 40, np.uint64)
    flips = np.array([1 << a for a in range(64)], np.uint64)
    chain = centres[0] ^ np.bitwise_xor.accumulate(flips[::2])  # each two bits or less from the next
    dense = [c ^ a ^ b for c in centres[:4] for a in flips[:12] for b in flips[:12]]
    prints = np.unique(np.concatenate([centres, chain, dense]).astype(np.uint64))
    rows = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "x long")
    links = simhash.near_links(rows, cell_size=50)
    from strata.llm.components import components

    roots = {r["node"]: r["root"] for r in components(links).collect()}
    expected = _smallest_reachable(prints.tolist())
    groups = lambda keys: {frozenset(i for i, k in enumerate(keys) if k == x) for x in set(keys)}
    assert groups([roots.get(int(x), int(x)) for x in prints.view(np.int64)]) == groups(expected)


def test_languages_are_told_apart_on_held_out_texts(spark):
    from tests.conftest import data_dir

    found = languages.document_languages(spark, data_dir("sf0.01"))
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    held = found.join(docs, "doc_id").where("held_out and lang is not null")
    assert held.where("lang = lang_pred").count() >= 0.97 * held.count() > 100


def test_copies_do_not_crowd_out_other_texts(spark):
    # Made-up texts: one has thousands of copies, the others occur once.
    texts = ["baba bibi"] * 5_000 + [f"zuzu {a}{b}" for a in "aeiou" for b in "aeiou"]
    labelled = spark.createDataFrame([("aa", t) for t in texts], "lang string, text string").repartition(4)
    once = languages.learn(labelled.distinct(), 100)
    model = languages.learn(labelled, 100)
    assert model.names == ["aa"] and np.array_equal(model.likelihood, once.likelihood)


def test_notices_in_longer_words_and_other_spellings():
    labels = lambda text: {(n.label, e) for n in notices.NOTICES for *_, e in notices.search(b" ".join(notices.words(text)), n)}
    assert labels(b"Redistribution and use in source and binary forms, with or without modifications, are") == {("bsd", 1)}
    for version in (b"2", b"3"):
        assert labels(b"the GNU General Public Licence version " + version) == {("gpl-" + version.decode(), 1)}
    assert labels(b"GNU General Public License version 3. 2. Terms") == {("gpl-3", 0)}
    assert labels(b"GNU General Public License version 22") == labels(b"cc by ncx") == set()


def _check_sequences(rows, capacity: int) -> int:
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


@pytest.mark.parametrize("seed", range(6))
def test_plan_places_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    lengths = np.clip(rng.lognormal(4 + seed / 2, 1.2, 4_000).astype(int), 1, 1_024)
    counts = {int(a): int(n) for a, n in zip(*np.unique(lengths, return_counts=True), strict=True)}
    rows, numbers = [], {}
    for length, first, n, sequence, offset in packing.plan(counts):
        assert numbers.get(length, 0) == first
        numbers[length] = first + n
        rows += [{"sequence_id": sequence + i, "offset": offset, "length": length} for i in range(n)]
    assert numbers == counts
    least = max(-(-lengths.sum() // 1_024), (lengths > 512).sum())
    assert _check_sequences(rows, 1_024) <= 1.02 * least + 1


def test_last_large_piece_of_a_length_finds_a_shorter_partner():
    for counts, least in (({450: 1, 400: 1}, 1), ({500: 3, 450: 1, 400: 3, 350: 1}, 4)):
        assert len({s + i for _, _, n, s, _ in packing.plan(counts) for i in range(n)}) == least


def test_long_numbers_are_no_obstacle():
    assert [x[:3] for x in pii.find("0" * 5_000 + ".1.1.255 and " + "9" * 5_000 + ".1.1.1")] == [("ip", 0, 5_008)]


def test_every_misspelt_notice_is_found_once():
    # Made up: misspelt notices between exact ones.
    notice = notices.PHRASES[0]
    joined = b" ".join([b"under the mit license so under the mit licence so"] * 3_000)
    found = notices.search(joined, notice)
    assert [edits for _, _, edits in found] == [0, 1] * 3_000
    assert all(a[1] <= b[0] for a, b in zip(found, found[1:], strict=False))
