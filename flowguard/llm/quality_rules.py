"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements
and one bit per failed rule, so a policy (a set of rules that reject) can be
applied, changed or compared later without reading any text again.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.llm.common import SPACES, map_batches, read_table, with_text_bytes

SYMBOLS = b"#*$%&|<>"
WINDOW = 5  # words of a passage that counts as repeated within a text

# Each rule is a SQL condition over the measurements that is true on failure.
# The position in this list is the rule's bit; add new rules at the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "n_symbols > 0.3 * n_words",
    "repeated_lines": "n_lines > 1 and n_dup_lines > 0.3 * n_lines",
    "long_words": "word_chars > 20 * n_words",
    "short_words": "word_chars < 2 * n_words",
}

# Policies by version: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "v1": ("few_words", "repeated_passages", "many_symbols", "repeated_lines",
           "long_words", "short_words"),
}

MEASURES = ("n_words long, word_chars long, n_symbols long, n_lines long, "
            "n_dup_lines long, n_repeat_words long")


def measure(text: bytes) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""
    words = text.split()
    solid = text.translate(None, SPACES)
    chars = len(solid.decode("utf-8", "replace"))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), chars, len(text) - len(text.translate(None, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated_words(words))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of ``WINDOW`` words found twice or more."""
    joined, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0, *(end + 1 for end in ends)]
    windows = [joined[a:b] for a, b in zip(starts, ends[WINDOW - 1:])]
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, upto = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + WINDOW - max(i, upto)
            upto = i + WINDOW
    return covered


def rule_ledger(documents: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failures``, the bit mask of failed
    rules, of every row.  A null text has no words."""
    names = [part.split()[0] for part in MEASURES.split(", ")]

    def rows(batch: dict) -> dict:
        columns = zip(*map(measure, batch["text"])) if batch["text"] else [[]] * len(names)
        return {"doc_id": batch["doc_id"], **dict(zip(names, columns))}

    measured = map_batches(with_text_bytes(documents, "doc_id"), rows, f"doc_id long, {MEASURES}")
    failures = F.lit(0).cast("long")
    for bit, condition in enumerate(RULES.values()):
        failures = failures.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit)).otherwise(0))
    return measured.withColumn("failures", failures)


def policy_mask(policy: str) -> int:
    """The bits of the rules that reject under ``policy``."""
    bits = {name: 1 << i for i, name in enumerate(RULES)}
    return sum(bits[name] for name in POLICIES[policy])


def apply_policy(ledger: DataFrame, policy: str, column: str = "kept") -> DataFrame:
    """Add ``column``: whether the document passes every rule of ``policy``."""
    return ledger.withColumn(column, F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0)


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and documents that only
    this rule rejects, which the policy would keep without it."""
    mask = policy_mask(policy)
    failed = F.col("failures").bitwiseAND(F.lit(mask))
    per_mask = ledger.groupBy(failed.alias("failed")).count()
    bits = [F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
            for i, name in enumerate(RULES) if name in POLICIES[policy]]
    return (per_mask.select("failed", "count", F.explode(F.array(*bits)).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))
                       .otherwise(0)).alias("failing"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count"))
                       .otherwise(0)).alias("rejected_by_it_alone")))


def quality_rule_report(spark: SparkSession, folder: str, policy: str = "v1") -> DataFrame:
    """Measurements and verdict of ``policy`` for all stored documents."""
    ledger = rule_ledger(read_table(spark, folder, "documents"))
    judged = apply_policy(apply_policy(ledger, policy), "base", "base_passed")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", (~F.col("base_passed")).alias("base_failed"),
                         (F.col("kept") & F.col("base_passed")).alias("kept"), "failures")
