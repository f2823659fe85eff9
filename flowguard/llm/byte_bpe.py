"""Byte-level BPE: texts to token ids and back.

A text is split into words with their leading space.  The bytes of each distinct
word are merged pair by pair, the pair of lowest rank first, until no pair has a
rank; what remains are its tokens.  Each worker remembers words it has merged.
Decoding joins the byte strings of the ids.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.llm.common import map_batches, read_table

# How the vocabulary's texts are split before merging.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")
# Words with their leading space, and white space.  No match of the pattern above
# crosses from one to the next, so each can be encoded alone.
BLANK = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
CHUNKS = re.compile(f" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
KNOWN_CHUNKS = 100_000  # encoded words each worker remembers


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Rank, which is also the id, of each token in a rank file (lines of a
    base64 token and its rank)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def text_encoder(path: str):
    """Function from a text to its token ids."""
    merges = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    known: dict[str, bytes] = {}

    def encode(text: str | None) -> np.ndarray:
        chunks = CHUNKS.findall(text or "")
        for chunk in set(chunks).difference(known):
            known[chunk] = array("i", merges.encode_ordinary(chunk)).tobytes()
        ids = np.frombuffer(b"".join(map(known.__getitem__, chunks)), np.int32)
        if len(known) > KNOWN_CHUNKS:
            known.clear()
        return ids

    return encode


@lru_cache(maxsize=2)
def token_bytes(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def encode_texts(documents: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``documents``, by the rank file
    ``ranks``.  A null text is empty and has no ids."""
    name = shipped(documents.sparkSession, ranks)

    def rows(batch: dict) -> dict:
        return {"doc_id": batch["doc_id"],
                "ids": list(map(text_encoder(SparkFiles.get(name)), batch["text"]))}

    return map_batches(documents.select("doc_id", "text"), rows, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the bytes that the ids stand for."""
    name = shipped(encoded.sparkSession, ranks)

    def rows(batch: dict) -> dict:
        table = token_bytes(SparkFiles.get(name))
        return {**batch, "decoded": [b"".join(map(table.__getitem__, ids.tolist())) for ids in batch["ids"]]}

    return map_batches(encoded.select("doc_id", "ids"), rows, "doc_id long, ids array<int>, decoded binary")


def code_texts(documents: DataFrame, ranks: str) -> DataFrame:
    """What :func:`decode_ids` makes of :func:`encode_texts`, by the same workers."""
    name = shipped(documents.sparkSession, ranks)

    def rows(batch: dict) -> dict:
        path = SparkFiles.get(name)
        ids, table = list(map(text_encoder(path), batch["text"])), token_bytes(path)
        return {"doc_id": batch["doc_id"], "ids": ids,
                "decoded": [b"".join(map(table.__getitem__, i.tolist())) for i in ids]}

    return map_batches(documents.select("doc_id", "text"), rows, "doc_id long, ids array<int>, decoded binary", at_once=250)


def shipped(spark: SparkSession, path: str) -> str:
    """Send a small file of the driver to all executors; its name there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def digests(coded: DataFrame) -> DataFrame:
    """Token count and checksums of the ids and of the decoded bytes."""
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_bpe_report(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Encode all stored documents, decode the ids and return checksums."""
    path = ranks or default_ranks()
    return digests(decode_ids(encode_texts(read_table(spark, folder, "documents"), path), path))
