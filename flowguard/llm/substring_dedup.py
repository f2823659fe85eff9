"""Passages that occur more than once anywhere in the corpus.

Documents are cut into factors by anchors: of each window of words, the eight
neighbouring words with the smallest hash, so equal windows always share an
anchor.  A factor is the whole stretch of text that an anchor governs.  Factors
with the same anchor are compared by hash, first as a whole.  Where a factor has
no copy as a whole, as at the ends of a repeated passage, its windows are looked
up one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.llm.common import map_batches, read_table, stored

WINDOW = 35  # words a repeated passage has at least
ANCHOR_WORDS = 8
PIECE_WORDS = 1 << 19  # words hashed at once; longer texts are cut with overlap
POSITION_BITS = np.uint64(24)


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two 64-bit hashes in order."""
    x = (a * np.uint64(0x9E3779B97F4A7C15)) ^ ((b + np.uint64(0x632BE59BD9B4E019))
                                              * np.uint64(0xC2B2AE3D27D4EB4F))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def spread(values: np.ndarray, size: int, combine) -> np.ndarray:
    """``combine`` over each run of ``size`` neighbours, by doubling.  The last
    two runs overlap, which suits a minimum and a hash alike."""
    span = 1
    while 2 * span <= size:
        values, span = combine(values[:-span], values[span:]), 2 * span
    rest = size - span
    return combine(values[:-rest], values[rest:]) if rest else values


def pieces(texts: list[bytes], window: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of the texts in pieces of bounded size, each with a row per
    part of a text: index of the text, first word in the text, words."""
    hashes, parts, size = [], [], 0
    for i, text in enumerate(texts):
        words = text.split()
        for at in range(0, max(1, len(words) - window + 1), PIECE_WORDS):
            part = words[at:at + PIECE_WORDS + window - 1]
            if len(part) < window:
                continue
            hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, part), np.uint64, len(part)))
            parts.append((i, at, len(part)))
            size += len(part)
            if size >= PIECE_WORDS:
                yield np.concatenate(hashes), np.array(parts)
                hashes, parts, size = [], [], 0
    if parts:
        yield np.concatenate(hashes), np.array(parts)


def windows(hashes: np.ndarray, parts: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """For each window of one piece that lies within one text: index of the
    text, first word in the text, position and hash of its anchor, and its own
    hash."""
    ends = np.cumsum(parts[:, 2])
    part = np.repeat(np.arange(len(parts)), parts[:, 2])[:len(hashes) - window + 1]
    at = np.arange(len(part))
    inside = at + window <= ends[part]
    size = min(ANCHOR_WORDS, window)
    grams = spread(hashes, size, mix)
    ranked = (grams >> POSITION_BITS << POSITION_BITS) | np.arange(len(grams), dtype=np.uint64)
    anchor = (spread(ranked, window - size + 1, np.minimum)
              & np.uint64((1 << int(POSITION_BITS)) - 1)).astype(np.int64)[inside]
    at, part = at[inside], part[inside]
    first = at - (ends - parts[:, 2])[part] + parts[part, 1]
    return parts[part, 0], first, anchor, grams[anchor], spread(hashes, window, mix)[inside]


def factors(texts: list[bytes], window: int) -> dict[str, np.ndarray]:
    """The stretches of windows that share an anchor: index of the text
    (``text``), first window (``start``), windows (``size``), ``anchor`` hash
    and hash of the whole ``content``."""
    found = [[np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2]
    for hashes, parts in pieces(texts, window):
        text, first, anchor, gram, own = windows(hashes, parts, window)
        new = np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]
        begin = np.flatnonzero(new)
        size = np.diff(np.r_[begin, len(text)])
        content = mix(own[begin], own[begin + size - 1] + size.astype(np.uint64))
        found.append([text[begin], first[begin], size, gram[begin], content])
    return dict(zip(("text", "start", "size", "anchor", "content"),
                    map(np.concatenate, zip(*found))))


def keyed(documents: DataFrame) -> DataFrame:
    """``doc_id``, the text's bytes and ``key``, which is ``doc_id`` or, where
    that is null, a hash of the text."""
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text)).alias("key"),
                            text.cast("binary").alias("text"))


def repeated_spans(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``key`` and ``spans`` (array of first word and end, exclusive) of every
    document that has a window of words found at another place too."""
    texts = keyed(documents)

    def factor_rows(batch: dict) -> dict:
        found = factors(batch["text"], window)
        keys = np.array(batch["key"], np.int64)
        return {"key": keys[found["text"]], "start": found["start"].astype(np.int32),
                "size": found["size"].astype(np.int32), "anchor": found["anchor"].view(np.int64),
                "content": found["content"].view(np.int64)}

    occurrences = map_batches(texts.select("key", "text"), factor_rows,
                              "key long, start int, size int, anchor long, content long")
    shared = stored(occurrences.groupBy("anchor")
                    .agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
                    .where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("mixed")),
                    "shared-anchors")
    touching = stored(occurrences.join(shared, "anchor"), "factors")

    # A factor whose whole content has a copy; all its words are repeated.
    contents = stored(touching.where("mixed").groupBy("anchor", "content")
                      .agg(F.count("*").alias("n"), F.min(F.struct("key", "start", "size")).alias("one")),
                      "factor-contents")
    whole = (touching.where("not mixed").select("key", "start", "size")
             .union(touching.where("mixed")
                    .join(contents.where("n > 1").select("anchor", "content"),
                          ["anchor", "content"], "left_semi").select("key", "start", "size")))

    # Windows of the other factors, against one copy of each content.
    wanted = contents.groupBy("one.key").agg(
        F.collect_list(F.struct("one.start", "one.size", (F.col("n") == 1).alias("open"))).alias("parts"))

    def window_rows(batch: dict) -> dict:
        out = {"key": [], "start": [], "open": [], "anchor": [], "content": []}
        texts, parts = batch["text"], batch["parts"]
        for hashes, bounds in pieces(texts, window):
            text, first, _, gram, own = windows(hashes, bounds, window)
            for i in bounds[:, 0]:
                low, high = np.searchsorted(text, [i, i + 1])
                for part in parts[i]:
                    a, b = np.searchsorted(first[low:high], [part["start"], part["start"] + part["size"]])
                    chosen = slice(low + a, low + b)
                    out["key"].append(np.full(b - a, batch["key"][i], np.int64))
                    out["start"].append(first[chosen].astype(np.int32))
                    out["open"].append(np.full(b - a, part["open"]))
                    out["anchor"].append(gram[chosen].view(np.int64))
                    out["content"].append(own[chosen].view(np.int64))
        return {k: np.concatenate(v) if v else [] for k, v in out.items()}

    looked_up = stored(map_batches(texts.select("key", "text").join(wanted, "key"),
                                   window_rows, "key long, start int, open boolean, anchor long, content long"),
                       "boundary-windows")
    place = F.xxhash64("key", "start")
    # Stored, so that Spark can split the join where a window is very common.
    common = stored(looked_up.groupBy("anchor", "content").agg(F.min(place).alias("low"), F.max(place).alias("high"))
                    .where("low != high").select("anchor", "content"), "common-windows")
    single = (looked_up.where("open").join(common, ["anchor", "content"], "left_semi")
              .select("key", "start", F.lit(1).alias("size")))
    return (whole.union(single).distinct().groupBy("key")
            .agg(F.collect_list(F.struct("start", (F.col("start") + F.col("size") + (window - 1)).alias("end")))
                 .alias("spans")))


def split_repeats(text: bytes, spans: list[dict]) -> tuple[int, list[bytes]]:
    """Number of words of ``text``, and those outside all ``spans``."""
    words = text.split()
    kept, at = [], 0
    for span in sorted(spans or [], key=lambda s: s["start"]):
        kept += words[at:span["start"]]
        at = max(at, span["end"])
    return len(words), kept + words[at:]


def drop_repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the words left, joined by one space.

    Every copy of a repeated window of ``window`` words goes, the first one
    too.  A null text has no words.  A ``doc_id`` names one text; rows that
    repeat it with the same text count as copies.
    """
    spans = repeated_spans(documents, window)

    def rows(batch: dict) -> dict:
        split = [split_repeats(*row) for row in zip(batch["text"], batch["spans"])]
        return {"doc_id": batch["doc_id"], "n_words": [n for n, _ in split],
                "n_removed": [n - len(kept) for n, kept in split],
                "kept_text": [b" ".join(kept).decode("utf-8", "replace") for _, kept in split]}

    return map_batches(keyed(documents).join(spans, "key", "left").select("doc_id", "text", "spans"),
                       rows, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed as repeated passages from every stored document."""
    return (drop_repeated_passages(read_table(spark, folder, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))
