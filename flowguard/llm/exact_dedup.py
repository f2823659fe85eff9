"""Exact duplicates: texts that are equal once runs of white space count as one
space.

Every partition of the corpus counts its text fingerprints in a quotient
filter: the high bits of a fingerprint (the quotient) name a run, and the run
keeps the low bits (remainders) in ascending order, each with its count.  Runs
of the same quotient merge without loss by their sorted remainders.  Only
fingerprints counted more than once lead to a comparison of whole texts, so
unique texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.llm.common import read_table, stored

RUN_LENGTH = 1024  # fingerprints a merged run holds on average


def normalized(text: Column) -> Column:
    """``text`` with each run of ASCII white space replaced by one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t-\\r]+", " ")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``keep_id`` (smallest
    ``doc_id`` with an equal text), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalized text.

    A null text is an empty one.  A null ``doc_id`` is never the one to keep
    unless the whole group lacks ids.  Rows that repeat the kept ``doc_id``
    are all marked as kept; :func:`drop_exact_duplicates` leaves one of them.
    """
    text = normalized(F.col("text"))
    keys = stored(documents.select("doc_id", F.xxhash64(text).alias("fingerprint"),
                                   F.unhex(F.sha2(text, 256)).alias("digest")), "text-keys")
    repeated = stored(repeated_fingerprints(keys.select("fingerprint"), keys.count()),
                      "repeated-fingerprints")
    groups = (documents.select("doc_id", text.alias("body"))
              .withColumn("fingerprint", F.xxhash64("body"))
              .join(repeated, "fingerprint", "left_semi")
              .groupBy("fingerprint", "body")
              .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select(F.unhex(F.sha2("body", 256)).alias("digest"), "keep_id", "group_size"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (keys.join(stored(groups, "equal-texts"), "digest", "left")
            .select("doc_id", keep_id.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of equal texts, that of the smallest
    ``doc_id``; a row without one stays only if the whole group lacks ids.  All columns
    stay as they are.  Only texts whose fingerprint is repeated are shuffled."""
    text = normalized(F.col("text"))
    prints = documents.select(F.xxhash64(text).alias("fingerprint"))
    repeated = stored(repeated_fingerprints(prints, documents.count()).select(F.col("fingerprint").alias("__print")),
                      "repeated-fingerprints")
    found = F.xxhash64(text) == F.col("__print")
    first = F.min_by(F.struct(*documents.columns), F.struct(F.isnull("doc_id"), "doc_id"))
    kept = documents.join(repeated, found, "left_semi").groupBy(text.alias("__body")).agg(first.alias("__row"))
    return documents.join(repeated, found, "left_anti").unionByName(kept.select("__row.*"))


def repeated_fingerprints(fingerprints: DataFrame, total: int) -> DataFrame:
    """The 64-bit values of the single column of ``fingerprints`` that occur
    more than once among its ``total`` rows."""
    bits = max(1, math.ceil(math.log2(max(2, total / RUN_LENGTH))))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = [b.column(0).to_numpy(zero_copy_only=False) for b in batches]
        if values:
            runs = build_filter(np.concatenate(values).view(np.uint64), bits)
            yield pa.RecordBatch.from_pydict(
                dict(zip(("quotient", "remainders", "counts"), runs)),
                schema=pa.schema([("quotient", pa.int64()),
                                  ("remainders", pa.list_(pa.int64())),
                                  ("counts", pa.list_(pa.int64()))]))

    def merge(runs: pd.DataFrame) -> pd.DataFrame:
        remainders, counts = merge_runs(runs["remainders"], runs["counts"])
        quotient = np.uint64(runs["quotient"].iloc[0]) << np.uint64(64 - bits)
        return pd.DataFrame({"fingerprint": (quotient | remainders[counts > 1]).view(np.int64)})

    filters = fingerprints.mapInArrow(
        build, "quotient long, remainders array<long>, counts array<long>")
    return filters.groupBy("quotient").applyInPandas(merge, "fingerprint long")


def build_filter(fingerprints: np.ndarray, bits: int) -> tuple[np.ndarray, list, list]:
    """Counting quotient filter of unsigned 64-bit ``fingerprints``: the
    quotients of ``bits`` bits in use, and for each its remainders in ascending
    order with their counts."""
    values, counts = np.unique(fingerprints, return_counts=True)
    quotients, starts = np.unique(values >> np.uint64(64 - bits), return_index=True)
    remainders = (values & np.uint64((1 << (64 - bits)) - 1)).view(np.int64)
    return quotients.view(np.int64), np.split(remainders, starts[1:]), np.split(counts, starts[1:])


def merge_runs(remainders, counts) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs of one quotient; counts of equal remainders add up."""
    values = np.concatenate([np.asarray(r, np.int64) for r in remainders])
    added = np.concatenate([np.asarray(c, np.int64) for c in counts])
    order = np.argsort(values, kind="stable")
    values, starts = np.unique(values[order], return_index=True)
    return values.view(np.uint64), np.add.reduceat(added[order], starts)


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all stored documents."""
    return exact_duplicates(read_table(spark, folder, "documents"))
