"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from flowguard.llm import phrases

DOCUMENTS = "doc_id long, text string, lang string"
CAPITALS = {c: c + 32 for c in range(65, 91)}


def plain_collocations(docs, min_count, top, max_words=4):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(CAPITALS)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        covered = Counter()
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    covered[p[i:i + n]] = max(covered[p[i:i + n]], a)
        scored = []
        for p, a in frequent.items():
            if 100 * covered[p] >= 80 * a:
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return out


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.mark.parametrize("shard_bytes", [4_000_000, 20_000])
def test_stored_documents(spark, odd, monkeypatch, shard_bytes):
    """With few shards, each holds back what is rare in it; with many, none does."""
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    expected = plain_collocations([(r["lang"], r["text"]) for r in docs.collect()], 30, 2000)
    assert len(expected) > 100
    assert found(phrases.collocations(docs)) == expected


def test_odd_texts(spark):
    # Invented rows: nulls, repeated rows, a language named like the missing one, odd spaces and signs.
    rows = [("Big Cat sat, big cat\tsat big  cat", None), ("big cat", "und"), (None, "en"), ("", "en"),
            ("a a a a a a", "en"), ("a a a a a a", "en"), ("É b É b.É b\x1cx É b\x1cx", "fr"), (" \n.;", None),
            ("x y z w v x y z w v x y z w", "en"), ("b c\rb c\x0bb c", "en")]
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(rows)], DOCUMENTS)
    for least, top in ((1, 100), (2, 3), (3, 100)):
        assert found(phrases.collocations(docs, least, top=top)) == \
            plain_collocations([(lang, t) for t, lang in rows], least, top)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCUMENTS)).collect() == []


def test_keys_are_those_of_spark(spark):
    got = spark.sql("SELECT xxhash64('fr', 'déjà')").first()[0]
    assert phrases.word_keys("fr", ["déjà".encode()]).view("int64")[0] == got
