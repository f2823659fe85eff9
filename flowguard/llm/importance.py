"""Keeping the documents that look most like good ones, by importance
resampling.

Two generative models over hashed n-grams, one of the target text and one of
the raw corpus, give each document an importance weight: how much likelier its
n-grams are as target text.  Documents are then drawn without replacement in
proportion to these weights, by taking the largest sums of log weight and Gumbel
noise.  The n-grams are single words, and runs of one to three word shapes
(capitals, digits and signs of a word, and whether it repeats the one before).
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.llm.common import map_batches, read_table, stored, with_text_bytes

BUCKETS = 1 << 14
TRAINING_ROWS = 20_000  # labelled documents the target model is fitted on, at most
PRIOR = 50.0  # n-grams per bucket that the target model borrows from the raw one
SEED = 7

BREAKS_TO_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r", b" " * 5)
CAPITALS_TO_A = bytes.maketrans(bytes(range(65, 91)), b"A" * 26)
PLAIN_LETTERS = bytes(range(97, 123)) + bytes(range(128, 256))


def hashed_ngrams(text: bytes) -> np.ndarray:
    """Buckets of the n-grams of ``text``."""
    line = text.translate(BREAKS_TO_SPACE)
    words = line.split(b" ")
    shapes = line.translate(CAPITALS_TO_A, PLAIN_LETTERS).split(b" ")
    word = np.fromiter(map(crc32, words), np.uint64, len(words))
    shape = np.fromiter(map(crc32, shapes), np.uint64, len(words))
    shape[1:] += (word[1:] == word[:-1]) & (word[1:] != 0)
    runs = [word, shape * np.uint64(3)]
    for _ in range(2):
        before = runs[-1]
        runs.append(before[:-1] * np.uint64(0x9E3779B97F4A7C15) + shape[len(shape) - len(before) + 1:])
    mixed = np.concatenate(runs) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


def ngram_counts(documents: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts of ``documents``."""

    def rows(batch: dict) -> dict:
        total = np.zeros(BUCKETS, np.int64)
        for text in batch["text"]:
            total += np.bincount(hashed_ngrams(text), minlength=BUCKETS)
        used = np.flatnonzero(total)
        return {"bucket": used, "n": total[used]}

    counts = np.zeros(BUCKETS)
    found = map_batches(with_text_bytes(documents), rows, "bucket long, n long", at_once=10_000)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of target over raw probability per bucket.  The target model leans on
    the raw one where it has seen little."""
    model = (raw + 1) / (raw + 1).sum()
    prior = PRIOR * BUCKETS
    return np.log((target + prior * model) / (target.sum() + prior)) - np.log(model)


def labelled_sample(labels: DataFrame, column: str, size: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id`` and ``column`` of at most ``size`` rows of ``labels``, the same
    ones on every run."""
    return (labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull())
            .select("doc_id", column).orderBy(F.xxhash64("doc_id"), "doc_id", column).limit(size))


def importance_weights(documents: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id`` and ``log_weight`` of every row of ``documents``; ``target``
    holds texts of the kind wanted.  A null text is empty."""
    ratio = log_ratio(ngram_counts(target), ngram_counts(documents))

    def rows(batch: dict) -> dict:
        return {"doc_id": batch["doc_id"],
                "log_weight": [float(ratio[hashed_ngrams(text)].sum()) for text in batch["text"]]}

    return map_batches(with_text_bytes(documents, "doc_id"), rows, "doc_id long, log_weight double")


def gumbel_noise(seed: int = SEED):
    """Standard Gumbel noise fixed by ``doc_id`` and ``seed``."""
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5) / float(1 << 52)
    return -F.log(-F.log(unit))


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value of ``column``, narrowed down by histograms."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    while low < high:
        at = F.floor((F.col(column) - F.lit(low)) / F.lit((high - low) / 1024))
        counts = {r["at"]: r for r in df.where(F.col(column).between(low, high))
                  .groupBy(F.least(at, F.lit(1023)).alias("at"))
                  .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                  .collect()}
        for at in sorted(counts, reverse=True):
            if counts[at]["n"] >= k:
                break
            k -= counts[at]["n"]
        low, high = counts[at]["low"], counts[at]["high"]
        if k == counts[at]["n"]:
            return low
    return low


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The weight from which on documents count as good with the fewest errors."""
    order = np.argsort(weights)
    weights, good = weights[order], good[order].astype(bool)
    errors = np.r_[0, np.cumsum(good)] + np.r_[np.cumsum(~good[::-1])[::-1], 0]
    at = int(np.argmin(errors))
    if at == 0 or at == len(weights):
        return -np.inf if at == 0 else np.inf
    return float(weights[at - 1] + weights[at]) / 2


def resample(documents: DataFrame, labels: DataFrame, seed: int = SEED,
             training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``log_weight``, ``sampling_key`` and ``kept`` of every row of
    ``documents``.

    ``labels`` (``doc_id``, ``quality``) names good documents, quality 1, which
    are the target.  As many documents are drawn as have a weight that is
    typical of good ones.  Rows with equal keys, such as repeated rows, stay or
    go together.  Without labels everything stays.
    """
    sample = labelled_sample(labels, "quality", training_rows)
    target = documents.join(F.broadcast(sample.where("quality = 1")), "doc_id", "left_semi")
    keys = stored(importance_weights(documents, target)
                  .withColumn("sampling_key", F.col("log_weight") + gumbel_noise(seed)), "importance")
    known = keys.join(F.broadcast(sample), "doc_id").select("log_weight", "quality").toPandas()
    cut = best_cut(known["log_weight"].to_numpy(), known["quality"].to_numpy())
    size = keys.where(F.col("log_weight") >= F.lit(cut)).count()
    if size == 0:
        return keys.withColumn("kept", F.lit(False))
    return keys.withColumn("kept", F.col("sampling_key") >= F.lit(kth_largest(keys, "sampling_key", size)))


def keep_important(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that :func:`resample` rejects."""
    rejected = stored(resample(documents, labels).where("not kept").select("doc_id").distinct(), "rejected")
    return documents.join(rejected, documents["doc_id"].eqNullSafe(rejected["doc_id"]), "left_anti")


def importance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight and verdict of every stored document."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
