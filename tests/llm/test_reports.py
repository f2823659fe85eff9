"""The reports over stored documents, with their checksums, against plain Python."""

from __future__ import annotations

import os

import pytest

from flowguard.llm import (byte_bpe, exact_dedup, mixing, quality_rules, secret_scan, simhash,
                           substring_dedup, token_store)
from tests.llm import plain


@pytest.fixture(scope="module")
def docs(spark, odd):
    return [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]


def rows(df, *columns):
    found = [tuple(r) for r in df.select(*columns).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_exact_and_near_duplicates(spark, odd, docs):
    assert rows(exact_dedup.exact_duplicate_report(spark, odd), "*") == plain.exact_duplicates(docs)
    assert rows(simhash.near_duplicate_report(spark, odd), "*") == plain.simhash(docs)


def test_secrets(spark, odd, docs):
    found = secret_scan.secret_report(spark, odd)
    assert rows(found, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == plain.secrets(docs)
    for r in found.collect():
        spans = r["spans"].split(",") if r["spans"] else []
        base = [s for s in spans if not s.startswith("literal:")]
        assert plain.sha(",".join(base)) == r["base_sha256"]


def test_quality_rules(spark, odd, docs):
    found = quality_rules.quality_rule_report(spark, odd)
    assert rows(found, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed") == plain.quality(docs)
    assert found.where("base_failed AND kept").count() == 0 < found.where("kept").count()


def test_repeated_passages(spark, odd, docs):
    expected = {(d, n, gone, plain.sha(kept)) for d, n, gone, kept in plain.repeated_passages(docs, 35)}
    assert rows(substring_dedup.repeated_passage_report(spark, odd), "doc_id", "n_words", "n_removed",
                "kept_sha256") == expected


def test_token_ids(spark, odd, docs):
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    assert rows(token_store.token_store_report(spark, odd), "*") == plain.stored_ids(docs, tokenizer)
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks())
    encoding = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = set()
    for doc_id, text in docs:
        ids = encoding.encode_ordinary(text or "")
        expected.add((doc_id, len(ids), plain.sha(" ".join(map(str, ids))), plain.sha(text or "")))
    assert rows(byte_bpe.byte_bpe_report(spark, odd), "*") == expected


def test_mix(spark, odd, docs):
    found = mixing.mixing_report(spark, odd)
    assert rows(found, "doc_id", "size") == {(d, len(plain.WORD.findall(t or ""))) for d, t in docs}
    source = {r["doc_id"]: r["source"] for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    taken: dict = {}
    for r in found.collect():
        total = taken.setdefault(source[r["doc_id"]], [0, r["target"]])
        total[0] += r["taken"]
    for name, (words, target) in taken.items():
        assert words == pytest.approx(target, rel=0.02), name
