"""From raw documents to token ids: the stages of corpus preparation.

Each stage takes the session, the documents that the stage before it kept and
the folder of stored tables.  It returns documents again, with the same columns;
the last one returns token ids.  Between stages the documents are written to the
shared checkpoint folder and read again, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowguard.llm.byte_bpe import code_texts, default_ranks
from flowguard.llm.common import read_table, stored
from flowguard.llm.exact_dedup import drop_exact_duplicates
from flowguard.llm.importance import keep_important
from flowguard.llm.mixing import draw_mix
from flowguard.llm.simhash import drop_near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that look unlike those labelled as good."""
    return keep_important(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of nearly equal texts."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take sources by weight; a text may come twice."""
    return draw_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, with the bytes they decode to."""
    return code_texts(docs, default_ranks())


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
