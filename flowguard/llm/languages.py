"""Languages of texts, also of texts that mix several.

Each word gets a score per language from its runs of three bytes.  The script it is
written in narrows the choice to languages that use it.  The Viterbi algorithm then
labels the words of a text, where every switch of language costs a penalty, so stray
words don't break up a span.  The language of most words is that of the text.
"""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.llm.common import map_batches, read_table

NO_LANGUAGE = "und"
TEXTS_PER_LANGUAGE = 4000  # about how many texts of a language the model is fitted on
SWITCH_PENALTY = 12.0
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS  # hashed runs of three bytes
UNSEEN = 1e-6  # added to each relative frequency
NO_CHOICE = -1e6  # score of a language that does not use a word's script
AT_ONCE = 8_000_000  # scores held at once

# First and last code point of the blocks that hold a script's letters.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)], "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)], "Armenian": [(0x530, 0x58F)], "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x77F)], "Devanagari": [(0x900, 0x97F)], "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)], "Thai": [(0xE00, 0xE7F)], "Georgian": [(0x10A0, 0x10FF)],
    "Kana": [(0x3040, 0x30FF)], "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)], "Hangul": [(0xAC00, 0xD7AF)],
}
RANGES = [(first, last, i) for i, ranges in enumerate(SCRIPTS.values()) for first, last in ranges]
OTHER = len(SCRIPTS)

# ASCII characters other than letters separate words.
SEPARATED = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


class Model(NamedTuple):
    """``weights`` has a row per bucket and ``uses`` one per script, with a column
    for each language."""

    languages: tuple[str, ...]
    weights: np.ndarray
    uses: np.ndarray


def split_words(text: str) -> list[bytes]:
    return text.lower().encode().translate(SEPARATED).split()


def script(word: bytes) -> int:
    if word[0] < 128:
        return 0
    code = ord(word[:4].decode("utf-8", "ignore")[0])
    return next((i for first, last, i in RANGES if first <= code <= last), OTHER)


def buckets(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all runs of three bytes in ``words``, edges included, and
    where those of each word begin."""
    data = np.frombuffer(b"  ".join([b"", *words, b""]), np.uint8).astype(np.uint32)
    runs = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    starts = np.array([0, *accumulate(len(w) + 2 for w in words)], np.int64)[:-1]
    return (runs * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS), starts


def feature_counts(documents: DataFrame) -> DataFrame:
    """``lang``, ``feature`` and ``n``: how often each bucket occurs in texts of a
    language, and after the buckets, how many words each script has."""

    def rows(batch: dict) -> dict:
        out: dict[str, list] = {"lang": [], "feature": [], "n": []}
        words: dict[str, Counter] = {}
        for lang, text in zip(batch["lang"], batch["text"]):
            words.setdefault(lang, Counter()).update(split_words(text))
        for lang, seen in words.items():
            if not seen:
                continue
            times = np.fromiter(seen.values(), np.int64)
            found, starts = buckets(list(seen))
            sizes = np.diff(np.r_[starts, len(found)])
            n = np.r_[np.bincount(found, np.repeat(times, sizes), BUCKETS),
                      np.bincount([script(w) for w in seen], times, OTHER + 1)]
            used = np.flatnonzero(n)
            out["lang"] += [lang] * len(used)
            out["feature"] += used.tolist()
            out["n"] += n[used].astype(np.int64).tolist()
        return out

    return (map_batches(documents, rows, "lang string, feature int, n long")
            .groupBy("lang", "feature").agg(F.sum("n").alias("n")))


def learn(documents: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> Model:
    """Fit a model on about ``per_language`` texts of every language in ``documents``
    (``doc_id``, ``text``, ``lang``), chosen by a hash of ``doc_id``."""
    labelled = documents.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = labelled.groupBy("lang").agg((per_language / F.count("*")).alias("rate"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    # One row per language, so the texts stay where they are.
    sample = labelled.join(F.broadcast(sizes), "lang").where(chance < F.col("rate")).select("lang", "text")
    # At most one row per language and feature.
    found = feature_counts(sample).toPandas()
    languages = tuple(sorted(found["lang"].unique()))
    n = np.zeros((BUCKETS + OTHER + 1, len(languages)))
    n[found["feature"].to_numpy(np.int64), np.searchsorted(languages, found["lang"].to_numpy(str))] = found["n"]
    seen, scripts = n[:BUCKETS], n[BUCKETS:]
    weights = np.log(seen / np.maximum(seen.sum(0), 1) + UNSEEN)
    weights -= weights.mean(1, keepdims=True) if languages else 0
    uses = scripts >= 0.01 * np.maximum(scripts.sum(0), 1)
    return Model(languages, weights.astype(np.float32), uses)


def word_scores(words: list[bytes], model: Model) -> np.ndarray:
    """Score of each language for each word.  If no language uses a word's script,
    the word speaks for none."""
    found, starts = buckets(words)
    step = max(1, AT_ONCE // len(model.languages))
    cuts = np.unique(np.r_[0, np.searchsorted(starts, np.arange(step, len(found), step)), len(words)])
    out = np.zeros((len(words), len(model.languages)), np.float32)
    for a, b in pairwise(cuts.tolist()):
        runs = found[starts[a]:starts[b] if b < len(words) else None]
        out[a:b] = np.add.reduceat(model.weights[runs], starts[a:b] - starts[a], axis=0)
    scripts = np.fromiter(map(script, words), np.int64, len(words))
    uses = model.uses[scripts]
    uses[scripts == OTHER] = True
    out[~uses] = NO_CHOICE
    out[~uses.any(1)] = 0
    return out


def best_labels(scores: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """The label of each item that gives its sequence the highest sum of ``scores``
    less ``penalty`` for each change of label.  ``sizes`` are the lengths of the
    sequences, which lie one after another; all advance together."""
    order = np.argsort(-sizes, kind="stable")
    at = (np.cumsum(sizes) - sizes)[order]
    # Sequences that still have an item at each step come first.
    running = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), side="left")
    came_from = np.zeros(scores.shape, np.int16)
    every = np.arange(scores.shape[1], dtype=np.int16)
    total = np.zeros((len(sizes), scores.shape[1]))
    for step, n in enumerate(running):
        before = total[:n]
        best = before.argmax(1)
        changed = before[np.arange(n), best][:, None] - penalty
        stays = before >= changed
        came_from[at[:n] + step] = np.where(stays, every, best[:, None])
        total[:n] = np.where(stays, before, changed) + scores[at[:n] + step]
    labels = np.zeros(len(scores), np.int64)
    label = total.argmax(1)
    for step in range(len(running) - 1, -1, -1):
        n = running[step]
        labels[at[:n] + step] = label[:n]
        label[:n] = came_from[at[:n] + step, label[:n]]
    return labels


def label_texts(texts: list[str | None], model: Model, penalty: float) -> list[list[tuple[int, int]]]:
    """Spans of each text: label and number of words."""
    codes: dict[bytes, int] = {}
    found = [[codes.setdefault(w, len(codes)) for w in split_words(t or "")] for t in texts]
    if not codes or not model.languages:
        return [[] for _ in texts]
    text = np.repeat(np.arange(len(texts)), list(map(len, found)))
    scores = word_scores(list(codes), model)
    each = np.concatenate([np.array(f, np.int64) for f in found])
    # Between words that rank all languages alike, no switch is better than one before or after them.
    ranks = np.unique(scores.argsort(1), axis=0, return_inverse=True)[1].reshape(-1)[each]
    starts = np.flatnonzero(np.r_[True, (ranks[1:] != ranks[:-1]) | (text[1:] != text[:-1])])
    runs = np.add.reduceat(scores[each].astype(float), starts, axis=0)
    labels = best_labels(runs, np.bincount(text[starts], minlength=len(texts)), penalty)
    out: list[list[tuple[int, int]]] = [[] for _ in texts]
    for t, label, n in zip(text[starts].tolist(), labels.tolist(), np.diff(np.r_[starts, len(each)]).tolist()):
        if out[t] and out[t][-1][0] == label:
            n += out[t].pop()[1]
        out[t].append((label, n))
    return out


def identify(documents: DataFrame, model: Model, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``lang_pred``, ``score`` (share of the
    words in that language; of two with as many, the first by name) and ``spans``
    (``lang``, ``words``), in the order of the text.

    A text without a letter, or a null one, is ``und`` with the score zero.  So is
    every text if the model knows no language.
    """

    def rows(batch: dict) -> dict:
        out: dict[str, list] = {"doc_id": batch["doc_id"], "lang_pred": [], "score": [], "spans": []}
        for text, spans in zip(batch["text"], label_texts(batch["text"], model, penalty)):
            words = Counter()
            for label, n in spans if any(map(str.isalpha, text or "")) else ():
                words[label] += n
            most = min(words, key=lambda label: (-words[label], label), default=None)
            out["lang_pred"].append(NO_LANGUAGE if most is None else model.languages[most])
            out["score"].append(0.0 if most is None else words[most] / words.total())
            out["spans"].append([{"lang": model.languages[label], "words": n} for label, n in spans] if words else [])
        return out

    return map_batches(documents.select("doc_id", "text"), rows,
                       "doc_id long, lang_pred string, score double, spans array<struct<lang:string,words:long>>",
                       at_once=5000)


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all stored documents.  A fifth of them, picked by a checksum of
    ``doc_id``, is held out: the model never sees them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = read_table(spark, folder, "documents")
    model = learn(documents.where(~held_out))
    return identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
