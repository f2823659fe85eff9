"""Secrets in documents: fixed patterns plus assignments of sensitive names.

Besides three patterns, texts are read as source or configuration code:
``name = "literal"``, ``name: literal``, ``"name": "literal"``,
``name: type = "literal"``.  A literal that
reaches a sensitive name through another constant, or as a part of a
concatenation, counts like one assigned directly.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flowguard.llm.common import map_batches, read_table, with_text_bytes


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of a text."""

    kind: str
    start: int
    end: int


KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
HEX_BYTES = re.compile(rb"[0-9a-f]{16}")
ASSIGN_HINTS = (b"passw", b"secret", b"token", b"api_key", b"apikey")

# How far a part of a target name marks its value as secret.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0,
    "credential": 0.9, "private_key": 1.0, "access_key": 1.0, "api_key": 1.0, "apikey": 1.0,
    "auth": 0.7, "token": 0.9, "signing_key": 1.0, "encryption_key": 1.0,
}
NAME_HINTS = tuple(part.replace("_key", "").encode() for part in NAME_WEIGHTS)
PLACEHOLDER = re.compile(r"example|changeme|placeholder|redacted|your[_-]|^[x*.]+$|^\$|^%|^<",
                         re.IGNORECASE)
SECRET_SCORE = 0.5  # a literal's score from which it is reported

ATOM = r"""(?:"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'|\w[\w.+/=-]*)"""
# A type like ``str | None``, ``&'static str``, ``String?`` or ``Final[str]``.  What
# follows its equals sign is quoted or set off by a space, unlike in ``key: c2VjcmV0=``.
ONE_TYPE = r"""(?:&(?:'\w+[ \t]+)?)?[A-Za-z_](?:[\w.]|::)*(?:[\[<](?:[^"'\n=:]|::)*[\]>])?(?:\[\])*\??"""
TYPED = rf""":[ \t]*{ONE_TYPE}(?:[ \t]*\|[ \t]*{ONE_TYPE})*(?:[ \t]*=[ \t]*(?=["'])|[ \t]+=[ \t]+)"""
# A name without a value matches too, so that no long word is tried again from each of its letters.
STATEMENT = re.compile(rf"""["']?([A-Za-z_][\w.-]*+)(?:["']?[ \t]*(?:{TYPED}|=>|:=|=|:)[ \t]*"""
                       rf"""({ATOM}(?:[ \t]*\+[ \t]*{ATOM})*))?""", re.ASCII)
ATOMS = re.compile(ATOM, re.ASCII)


def pattern_spans(raw: bytes, text: str) -> list[Span]:
    """Spans of the fixed patterns, by start and then by kind."""
    lower, found = raw.lower(), []
    if any(hint in lower for hint in ASSIGN_HINTS):
        found += [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if b"AKIA" in raw:
        found += [Span("access", *m.span()) for m in ACCESS.finditer(text)]
    if HEX_BYTES.search(raw):
        found += [Span("hex", *m.span()) for m in HEX.finditer(text)]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def literal_spans(text: str) -> list[Span]:
    """Literals whose score as the value of a sensitive name is high enough."""
    # The literals of each constant, in order; a repeated one counts once.
    constants: dict[str, dict[tuple[int, int], None]] = {}
    found = set()

    def judge(name: str) -> None:
        weight = name_weight(name)
        if weight and weight * literal_strength("".join(text[a:b] for a, b in constants[name])) >= SECRET_SCORE:
            found.update(constants[name])

    for statement in STATEMENT.finditer(text):
        name, start = statement[1], statement.start(2)
        if start < 0:
            continue
        atoms = list(ATOMS.finditer(statement[2]))
        if name in constants and atoms[0][0] == name:
            parts = constants[name]  # a constant that only grows is judged once
            atoms = atoms[1:]
        else:
            if name in constants:
                judge(name)
            parts = {}
        for atom in atoms:
            if atom[0] in constants:
                parts |= constants[atom[0]]
            else:
                quoted = atom[0][0] in "\"'"
                parts[start + atom.start() + quoted, start + atom.end() - quoted] = None
        constants[name] = parts
    for name in constants:
        judge(name)
    return in_order([Span("literal", a, b) for a, b in found if b > a])


def name_weight(name: str) -> float:
    plain = re.sub(r"[.-]", "_", re.sub(r"(?<=[a-z])(?=[A-Z])", "_", name)).lower()
    return max((w for part, w in NAME_WEIGHTS.items() if part in plain), default=0.0)


def literal_strength(value: str) -> float:
    """0 to 1: how much a literal looks like a chosen or generated secret, from
    its length and the entropy of its characters."""
    if len(value) < 8 or PLACEHOLDER.search(value):
        return 0.0
    n = len(value)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    mixed = 0.2 if re.search(r"\d", value) and re.search(r"[A-Za-z]", value) else 0.0
    return min(1.0, entropy / 5 + mixed) * min(1.0, n / 12)


def scan(raw: bytes) -> tuple[list[Span], list[Span]]:
    """Pattern spans of a UTF-8 text, and those that the assignments add."""
    lower = raw.lower()
    named = (b"=" in raw or b":" in raw) and any(hint in lower for hint in NAME_HINTS)
    if not (named or b"AKIA" in raw or HEX_BYTES.search(raw)):
        return [], []
    text = raw.decode("utf-8", "replace")
    base = pattern_spans(raw, text)
    added = [s for s in (literal_spans(text) if named else [])
             if not any(b.start <= s.start and s.end <= b.end for b in base)]
    return base, added


def listed(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def find_secrets(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``base`` (spans of the fixed
    patterns) and ``added`` (spans found through assignments), each an array of
    ``kind``, ``start``, ``end``.  A null text has none."""
    span = "array<struct<kind:string,start:long,end:long>>"

    def rows(batch: dict) -> dict:
        found = [scan(text) for text in batch["text"]]
        return {"doc_id": batch["doc_id"],
                "base": [[s._asdict() for s in base] for base, _ in found],
                "added": [[s._asdict() for s in added] for _, added in found]}

    return map_batches(with_text_bytes(documents, "doc_id"), rows,
                       f"doc_id long, base {span}, added {span}")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts per pattern and all secret spans of every stored document."""

    def rows(batch: dict) -> dict:
        out: dict[str, list] = {"doc_id": batch["doc_id"], "n_assign": [], "n_access": [],
                                "n_hex": [], "base_sha256": [], "spans": []}
        for base, added in zip(batch["base"], batch["added"]):
            base, added = [Span(**s) for s in base], [Span(**s) for s in added]
            for kind in ("assign", "access", "hex"):
                out[f"n_{kind}"].append(sum(s.kind == kind for s in base))
            out["base_sha256"].append(hashlib.sha256(listed(base).encode()).hexdigest())
            out["spans"].append(listed(in_order(base + added)))
        return out

    return map_batches(find_secrets(read_table(spark, folder, "documents")), rows,
                       "doc_id long, n_assign long, n_access long, n_hex long, "
                       "base_sha256 string, spans string")
