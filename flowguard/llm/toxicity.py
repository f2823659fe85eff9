"""Toxicity scores from a weighted lexicon.

Texts are folded first: accents, look-alike letters of other scripts and digits
that stand for letters become plain letters.  An Aho-Corasick automaton then
finds all lexicon entries in one pass; entries are beginnings of words, so they
cover inflected forms.  Matches inside an exception phrase do not count.  The sum
of weights, taken relative to the text's length, is turned into a probability.

Entries, weights, exception phrases and the final curve are learned from labelled
documents, of which near copies count once.
"""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple
from zlib import crc32

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.llm.common import map_batches, read_table, stored
from flowguard.llm.importance import TRAINING_ROWS, labelled_sample

STEM_LENGTHS = range(4, 13)
LEAST_EVIDENCE = 25.0  # log-likelihood ratio from which an entry is no accident
LEAST_WEIGHT = math.log(10)  # log of how much more frequent it is in toxic documents
LEXICON_SIZE = 5000
TOXIC_FROM = 0.7  # score from which a document counts as toxic

LEAST_HARMLESS = 5  # harmless documents, and no toxic one, that a learned exception is in

# Harmless phrases that hold a harsh word, known beforehand.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "circus clown", "pond scum",
              "soap scum", "sore loser")

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = dict(zip("аесіјорѕухһԁԛԝвкмнтαεικνορτυχ", "aecijopsyxhdqwbkmhtaeiknoptux"))
# Digits written for letters; 1 stands for i or l, which are folded into one.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "l": "i"}


def folding() -> dict[int, str]:
    """Translation table: capitals, accented and full-width letters by their
    Unicode decomposition, then look-alikes and digits."""
    table = {}
    for code in (*range(0x41, 0x5B), *range(0xC0, 0x250), *range(0x370, 0x530), *range(0x1E00, 0x1F00),
                 *range(0xFF10, 0xFF5B)):
        plain = unicodedata.normalize("NFKD", chr(code).lower())[0]
        table[code] = LOOK_ALIKES.get(plain, plain)
    table |= {ord(k): v for k, v in LOOK_ALIKES.items()}
    return {**{k: DIGITS.get(v, v) for k, v in table.items()}, **{ord(k): v for k, v in DIGITS.items()}}


FOLDING = folding()
WORDS = re.compile(r"[^\W\d_]+")
WORD_RUNS = re.compile(r"[^\W\d_]+(?: [^\W\d_]+)+")


def fold(text: str) -> str:
    return text.translate(FOLDING)


class Model(NamedTuple):
    """Lexicon entries with weights, and intercept and slope of the score."""

    lexicon: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...]
    intercept: float = 0.0
    slope: float = 0.0


@lru_cache(maxsize=4)
def automaton(lexicon: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]):
    """Matcher over folded texts.  An entry carries its length and weight, an
    exception phrase the weight zero."""
    matcher = ahocorasick.Automaton()
    for phrase in exceptions:
        matcher.add_word(fold(phrase), (len(phrase), 0.0))
    for stem, weight in lexicon:
        matcher.add_word(stem, (len(stem), weight))
    matcher.make_automaton()
    return matcher


def density(text: str | None, model: Model) -> float:
    """Logarithm of the matched weight per thousand words."""
    if not text or not model.lexicon:
        return 0.0
    folded, found, excused = fold(text), [], []
    for end, (size, weight) in automaton(model.lexicon, model.exceptions).iter(folded):
        start = end - size + 1
        if start and folded[start - 1].isalpha():
            continue
        (found if weight else excused).append((start, end, weight))
    excused.sort()
    starts = [start for start, _, _ in excused]
    # How far the exceptions that begin up to here reach.
    reach = [-1, *accumulate((end for _, end, _ in excused), max)]
    total = sum(w for a, b, w in found if reach[bisect_right(starts, a)] < b)
    return math.log1p(1000 * total / len(text.split())) if total else 0.0


def distinct_rows(training: DataFrame) -> DataFrame:
    """``doc_id`` and ``toxic`` of the rows of ``training`` that stay when near
    copies go: rows whose smallest hash of three words, under any of four hash
    functions, an earlier row has too.  ``training`` is a bounded sample."""

    def rows(batch: dict) -> dict:
        smallest = []
        for text in batch["text"]:
            words = np.fromiter(map(crc32, (text or "").encode().split()), np.uint64)
            if len(words) > 3:
                words = words[:-2] + words[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) ^ words[2:] << np.uint64(20)
            smallest.append([int((((words + np.uint64(i)) * np.uint64(0x9E3779B97F4A7C15))
                                  >> np.uint64(8)).min(initial=1 << 60)) for i in range(4)])
        return {"doc_id": batch["doc_id"], "toxic": batch["toxic"],
                **{f"h{i}": [s[i] for s in smallest] for i in range(4)}}

    found = map_batches(training, rows, "doc_id long, toxic int, h0 long, h1 long, h2 long, h3 long")
    table = found.toPandas().sort_values("doc_id")
    for i in range(4):
        table = table.drop_duplicates(["toxic", f"h{i}"])
    return training.sparkSession.createDataFrame(
        [(int(d), int(t)) for d, t in zip(table["doc_id"], table["toxic"])], "doc_id long, toxic int")


def stem_counts(training: DataFrame) -> DataFrame:
    """``stem``, and how many toxic and other documents of ``training`` (``text``,
    ``toxic``) have a word that begins with it."""

    def rows(batch: dict) -> dict:
        counts: tuple[dict, dict] = ({}, {})
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = set(WORDS.findall(fold(text or "")))
            into = counts[toxic == 1]
            for stem in {w[:n] for w in words for n in STEM_LENGTHS if n <= len(w)}:
                into[stem] = into.get(stem, 0) + 1
        stems = list(counts[0].keys() | counts[1].keys())
        return {"stem": stems, "toxic": [counts[1].get(s, 0) for s in stems],
                "other": [counts[0].get(s, 0) for s in stems]}

    found = map_batches(training.select("text", "toxic"), rows, "stem string, toxic long, other long",
                        at_once=10_000)
    return found.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def learn_lexicon(training: DataFrame) -> tuple[tuple[str, float], ...]:
    """Word beginnings that are clearly more frequent in toxic documents."""
    sizes = {r["toxic"]: r["count"] for r in training.groupBy("toxic").count().collect()}
    n_toxic, n_other = sizes.get(1, 0), sum(n for k, n in sizes.items() if k != 1)
    if not n_toxic or not n_other:
        return ()
    toxic, other = F.col("toxic"), F.col("other")
    both = toxic + other

    def gain(seen: Column, documents: int) -> Column:
        expected = both * documents / (n_toxic + n_other)
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    weight = F.log((toxic + 0.5) / (n_toxic + 1)) - F.log((other + 0.5) / (n_other + 1))
    terms = (stem_counts(training)
             .withColumn("weight", weight)
             .withColumn("evidence", 2 * (gain(toxic, n_toxic) + gain(other, n_other)))
             .where((F.col("weight") >= LEAST_WEIGHT) & (F.col("evidence") >= LEAST_EVIDENCE))
             .orderBy(F.desc("evidence"), "stem").limit(LEXICON_SIZE).collect())
    return tuple(without_nested({r["stem"]: (r["toxic"], r["weight"]) for r in terms}))


def without_nested(terms: dict[str, tuple[int, float]]) -> list[tuple[str, float]]:
    """Of stems that begin with one another keep one: the shortest, made longer
    while nearly all its documents have the same next letter."""
    chosen = []
    for stem in sorted(terms):
        if any(stem[:n] in terms for n in range(1, len(stem))):
            continue
        while longer := [s for s in terms if len(s) == len(stem) + 1 and s.startswith(stem)
                         and terms[s][0] >= 0.95 * terms[stem][0]]:
            stem = longer[0]
        chosen.append((stem, terms[stem][1]))
    return chosen


def learn_exceptions(training: DataFrame, lexicon: tuple[tuple[str, float], ...]) -> tuple[str, ...]:
    """Pairs of neighbouring words that hold a lexicon entry, yet occur in harmless
    documents of ``training`` only."""
    stems = {stem for stem, _ in lexicon}
    sizes = {len(stem) for stem in stems}

    def rows(batch: dict) -> dict:
        counts: dict[str, list[int]] = {}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            pairs = set()
            for run in WORD_RUNS.findall(fold(text or "")):
                words = run.split(" ")
                harsh = [any(w[:n] in stems for n in sizes) for w in words]
                pairs |= {f"{words[i]} {words[i + 1]}" for i in range(len(words) - 1) if harsh[i] or harsh[i + 1]}
            for pair in pairs:
                counts.setdefault(pair, [0, 0])[toxic == 1] += 1
        return {"pair": list(counts), "other": [n[0] for n in counts.values()],
                "toxic": [n[1] for n in counts.values()]}

    found = map_batches(training.select("text", "toxic"), rows, "pair string, other long, toxic long", at_once=10_000)
    harmless = (found.groupBy("pair").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
                .where((F.col("toxic") == 0) & (F.col("other") >= LEAST_HARMLESS)))
    return tuple(sorted(r["pair"] for r in harmless.collect()))


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a lightly ridged logistic regression."""
    design, beta = np.c_[np.ones(len(x)), x], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (p - y) + 0.01 * beta
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        beta -= np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return float(beta[0]), float(beta[1])


def learn(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS,
          exceptions: tuple[str, ...] = EXCEPTIONS) -> Model:
    """Fit a model on the texts of at most ``training_rows`` rows of ``labels``
    (``doc_id``, ``toxic``).  Without toxic or other examples the lexicon is
    empty and every text gets the same score."""
    sample = labelled_sample(labels, "toxic", training_rows)
    texts = stored(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "training")
    training = texts.drop("toxic").join(F.broadcast(distinct_rows(texts)), "doc_id")
    lexicon = learn_lexicon(training)
    model = Model(lexicon, (*exceptions, *learn_exceptions(training, lexicon)))

    def rows(batch: dict) -> dict:
        return {"x": [density(t, model) for t in batch["text"]], "y": [int(t == 1) for t in batch["toxic"]]}

    points = map_batches(training, rows, "x double, y long").toPandas()
    intercept, slope = fit_curve(points["x"].to_numpy(float), points["y"].to_numpy(float))
    return model._replace(intercept=intercept, slope=slope)


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``documents``.  A null
    text scores like an empty one."""

    def rows(batch: dict) -> dict:
        z = [model.intercept + model.slope * density(t, model) for t in batch["text"]]
        return {"doc_id": batch["doc_id"], "score": [1 / (1 + math.exp(-max(-30.0, min(30.0, v)))) for v in z]}

    return map_batches(documents.select("doc_id", "text"), rows, "doc_id long, score double")


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all stored documents.  A third of them, picked by a checksum of
    ``doc_id``, is held out: their labels are never used."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    documents, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    scores = score(documents, learn(documents, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
