"""Personal data in texts: patterns propose spans, checksums confirm, context scores.

Every kind has a pattern.  Card numbers must pass the Luhn test and bank account
numbers the mod-97 test.  Words near a span that name its kind raise its score.
E-mail, IP address, card and international phone spans are always kept; the
kinds that also match harmless numbers need a score of ``THRESHOLD``.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.spans import listed
from strata.plans.inputs import table

#: Kinds in the order in which spans are listed.  The first four are always kept.
KINDS = ("email", "ip", "card", "phone", "iban", "short_card", "local_phone")
CERTAIN = KINDS[:4]
THRESHOLD = 0.5
#: Characters before and after a span in which context words count.
CONTEXT_CHARS = 40

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, so no run is read from each of its digits.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")

#: Score before context, and the words nearby that add 0.3.
_PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.7, "short_card": 0.3, "local_phone": 0.2}
_WORDS = {
    "email": r"e-?mail|contact|mailto",
    "ip": r"ip|address|host|server",
    "card": r"card|visa|mastercard|credit|debit|payment",
    "phone": r"phone|tel|call|mobile|fax",
    "iban": r"iban|account|bank|konto|compte|cuenta",
    "short_card": r"card|amex|credit|debit|payment",
    "local_phone": r"phone|tel|call|mobile|fax",
}
_CONTEXT = {k: re.compile(rf"\b(?:{w})\b", re.IGNORECASE) for k, w in _WORDS.items()}


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number's check digits are right."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str):
    """Leftmost e-mail addresses, found from each @ so that long words cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            yield start, m.end()
            free = m.end()
        else:
            free = at + 1
        at = text.find("@", max(free, at + 1))


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _proposed(text: str):
    """(kind, start, end) of every span that its validator confirms."""
    for s, e in _emails(text):
        yield "email", s, e
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        d = _digits(m[0]) if m.end() - m.start() < 40 else ""
        if 16 <= len(d) <= 19 and luhn(d):
            yield "card", m.start(), m.end()
        elif 13 <= len(d) <= 15 and luhn(d):
            yield "short_card", m.start(), m.end()
        elif 7 <= len(d) <= 12:
            yield "local_phone", m.start(), m.end()
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            yield "phone", m.start(), m.end()
    for m in _IBAN.finditer(text):
        account = m[0]
        while len(account) > 15 and not mod97(account.replace(" ", "")):
            account = account.rpartition(" ")[0]  # a capitalised word may follow the number
        if len(account) >= 15:
            yield "iban", m.start(), m.start() + len(account)


def find(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of a text's personal data, by kind, then start.

    Positions count characters, the end exclusive.  A less certain span that
    overlaps a certain one is left out.
    """
    spans, taken = [], []
    for kind, s, e in _proposed(text):
        near = f"{text[max(0, s - CONTEXT_CHARS) : s]} {text[e : e + CONTEXT_CHARS]}"
        score = _PRIOR[kind] + 0.3 * bool(_CONTEXT[kind].search(near))
        if kind in CERTAIN:
            taken.append((s, e))
        elif score < THRESHOLD:
            continue
        spans.append((kind, s, e, min(1.0, score)))
    taken.sort()
    reach = [0, *accumulate((e for _, e in taken), max)]  # how far the first n spans go
    free = lambda s, e: reach[bisect_left(taken, (e,))] <= s
    spans = [x for x in spans if x[0] in CERTAIN or free(x[1], x[2])]
    return sorted(spans, key=lambda x: (KINDS.index(x[0]), x[1]))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text.

    Reads ``doc_id`` and ``text``; returns one row (``doc_id``, ``spans``
    array<struct<kind, start, end, score>>) per input row, repeated rows
    included.  A null or empty text has no spans.
    """

    def rows(batches):
        for b in batches:
            spans = [
                [dict(zip(("kind", "start", "end", "score"), x, strict=True)) for x in find(t)] if t else []
                for t in b.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(spans, _SPANS)], ["doc_id", "spans"])

    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        rows, f"doc_id {id_type}, spans array<struct<kind:string,start:long,end:long,score:double>>"
    )


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how much personal data it holds, by kind, and where.

    ``base_sha256`` digests the certain kinds' spans, so that two runs can be
    compared without spreading the positions.
    """
    found = personal_data(table(spark, source_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    certain = F.filter("spans", lambda s: s["kind"].isin(*CERTAIN))
    return found.select(
        "doc_id",
        *(count(k) for k in CERTAIN),
        F.sha2(listed(certain), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
