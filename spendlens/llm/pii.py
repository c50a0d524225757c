"""Find personal data: patterns propose, checksums confirm, nearby words adjust the score.

The plain patterns (e-mail, IP address, payment card, international phone
number) always count once their own check holds.  Further candidates -- bank
account numbers with a valid mod-97 remainder, cards inside longer runs of
numbers, phone numbers without a country code -- count if the words around them
raise their score to the threshold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.text import portions

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban")
#: Score of a confirmed match before its context is read.
PRIOR = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "number": 0.3}
#: Words that speak for a kind, and words that speak against all kinds, within ``REACH`` characters.
FOR = {
    "email": ("mail", "contact", "@"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "credit", "payment", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "fax", "telefon", "llam", "appel"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
}
AGAINST = ("isbn", "order no", "invoice", "serial", "version", "issn", "doi")
REACH, RAISE, LOWER = 40, 0.3, 0.3

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match can only begin where a run of digits does, so later digits aren't tried.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NATIONAL = re.compile(r"(?<![\w+.(-])\(?0?[0-9]{2,4}\)?[\x20/-][0-9]{3,4}[\x20-]?[0-9]{3,4}(?![\w-])")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b")
NOT_DIGIT = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    start: int
    kind: str
    end: int
    base: bool
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod_97(code: str) -> bool:
    """Whether an account number's check digits hold: rearranged, it leaves 1 modulo 97."""
    code = code.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from each @ outwards so that long words cost no more than their length."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def proposals(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """(kind, start, end, plain pattern) of every match whose own check holds."""
    for start, end in emails(text):
        yield "email", start, end, True
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            yield "ip", m.start(), m.end(), True
    for m in CARD.finditer(text):
        if m.end() - m.start() < 12:
            continue
        digits = NOT_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield "card", m.start(), m.end(), True
        elif len(digits) > 19:
            for part in re.finditer(r"[0-9]{12,19}(?![0-9])", m[0]):
                if (part.start() == 0 or not m[0][part.start() - 1].isdigit()) and luhn(part[0]):
                    yield "card", m.start() + part.start(), m.start() + part.end(), False
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            yield "phone", m.start(), m.end(), True
    for m in NATIONAL.finditer(text):
        yield "number", m.start(), m.end(), False
    for m in IBAN.finditer(text):
        if mod_97(m[0]):
            yield "iban", m.start(), m.end(), False


def find_spans(text: str | None, threshold: float = 0.5) -> list[Span]:
    """All personal data in a text, by start, then kind; offsets count characters."""
    if not text or not re.search("[0-9@]", text):
        return []
    found = []
    for kind, start, end, base in proposals(text):
        near = text[max(0, start - REACH) : start].lower() + " " + text[end : end + REACH].lower()
        named = "phone" if kind == "number" else kind
        score = PRIOR[kind] + RAISE * any(w in near for w in FOR[named]) - LOWER * any(w in near for w in AGAINST)
        if base or score >= threshold:
            found.append(Span(start, named, end, base, round(min(1.0, max(0.0, score)), 2)))
    plain = [s for s in found if s.base]
    clear = [s for s in found if s.base or not any(s.start < p.end and p.start < s.end for p in plain)]
    return sorted(clear, key=lambda s: (s.start, KINDS.index(s.kind)))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_()), ("score", pa.float64())])
    )
    for batch in portions(batches):
        spans = [[s._asdict() for s in find_spans(t)] for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id`` and ``spans``: an array of kind, start, end (in characters, end
    exclusive), base (found by a plain pattern) and score, in order of start.  A null
    or empty text has none; repeated rows each get their own result.
    """
    spec = "doc_id long, spans array<struct<kind:string,start:long,end:long,base:boolean,score:double>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scan, spec)
