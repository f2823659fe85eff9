"""Collocations: frequent phrases whose words belong together.

Texts are mined in shards (SON partitioning).  A phrase that is frequent as a
whole reaches its proportional share of the support in at least one shard, so each
shard reports the runs of words that reach that share, and the union of these misses
none.  Pairs are mined first, then runs of three made of such pairs, and so on.  In
the end all phrases that can still be frequent are counted exactly over all texts.

What a task must know about frequent words and runs reaches it as a bit filter of
fixed size.  A false hit there costs some counting and changes no result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowguard.llm.common import arrow_schema, read_table, stored, with_text_bytes

MIN_COUNT = 30
MAX_WORDS = 4
TOP_PHRASES = 2000  # per language
COVERED_PERCENT = 80  # share of a phrase's occurrences within a longer one that makes it redundant
SHARD_BYTES = 2_000_000  # text of one shard
FILTER_BITS = 1 << 26
KEY_BITS = 40  # of a run's hash; runs that share them are taken for one until they are counted exactly
NO_LANGUAGE = "und"

BREAK, EMPTY = 0, 1  # codes that stand for no word
# Capitals become small letters, and signs that end a piece become line feeds.
PLAIN = bytes.maketrans(bytes(range(65, 91)) + b".,;:!?\x0b\x0c\r\t", bytes(range(97, 123)) + b"\n" * 9 + b" ")


def word_codes(texts: list[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """The words of ``texts`` as numbers, with ``BREAK`` between pieces, and the
    word that each number stands for."""
    codes: dict[bytes, int] = defaultdict(count().__next__)
    codes[b"\n"], codes[b""]  # the first two numbers
    words = b"\n".join(texts).translate(PLAIN).replace(b"\n", b" \n ").split(b" ")
    found = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
    return found[found != EMPTY], list(codes)


def map_shards(documents: DataFrame, rows: Callable[[str, np.ndarray, list[bytes]], dict],
               schema: str) -> DataFrame:
    """Apply ``rows`` to the language, codes and words of every shard."""
    arrow = arrow_schema(documents.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = defaultdict(list)
        size = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                held[lang].append(text.as_py())
                size += len(held[lang][-1])
                if size >= SHARD_BYTES:
                    yield from map(mined, held.items())
                    held.clear()
                    size = 0
        yield from map(mined, held.items())

    def mined(shard: tuple[str, list[bytes]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(rows(shard[0], *word_codes(shard[1])), schema=arrow)

    lang = F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang")
    return with_text_bytes(documents.select(lang, "text"), "lang").mapInArrow(run, schema)


def word_counts(documents: DataFrame) -> DataFrame:
    """``lang``, ``word``, ``n`` (its occurrences) and ``largest`` (the most in one
    shard).  The row of a language without a word is about all its words."""

    def rows(lang: str, codes: np.ndarray, words: list[bytes]) -> dict:
        n = np.bincount(codes, minlength=2)[2:]
        return {"lang": [lang] * (len(n) + 1), "word": [None, *(w.decode() for w in words[2:])],
                "n": [int(n.sum()), *n.tolist()]}

    return (map_shards(documents, rows, "lang string, word string, n long").groupBy("lang", "word")
            .agg(F.sum("n").alias("n"), F.max("n").alias("largest")))


def word_keys(lang: str, words: list[bytes]) -> np.ndarray:
    """What Spark's ``xxhash64(lang, word)`` gives for each word."""
    seed = xxhash.xxh64_intdigest(lang.encode(), 42)
    return np.array([xxhash.xxh64_intdigest(w, seed) for w in words], np.uint64)


def known_runs(lang: str, codes: np.ndarray, words: list[bytes],
               filters: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of one word, two words and so on: the key of the run that begins at
    each place, and whether it may be frequent.  ``filters`` has one filter for each
    length but the last, where a run needs both its parts."""
    single = run = word_keys(lang, words)[codes]
    known = codes != BREAK
    for size, bits in enumerate([*filters, None], 1):
        if size > 1:
            run = (run[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ single[size - 1:]) * np.uint64(0xC2B2AE3D27D4EB4F)
            run ^= run >> np.uint64(29)
            known = known[:-1] & known[1:]
        if bits is not None:
            known &= passes(bits, run)
        yield run, known


def bit_filter(keys: DataFrame) -> np.ndarray:
    """A filter that :func:`passes` all values of the column ``key``.  However many
    there are, it has ``FILTER_BITS`` bits."""
    place = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))
    slots = (keys.select(place.alias("place")).groupBy(F.expr("place div 64").alias("slot"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).toPandas())
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[slots["slot"].to_numpy(np.int64)] = slots["bits"].to_numpy(np.int64)
    return bits.view(np.uint64)


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - KEY_BITS) & np.uint64(FILTER_BITS - 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def candidates(documents: DataFrame, filters: list[np.ndarray], sizes: dict[str, tuple[int, int]],
               min_count: int) -> DataFrame:
    """``key`` of every run of words, one longer than those of the last filter, that
    may occur ``min_count`` times: the union of those that are frequent within a
    shard, by its share of all words.

    ``sizes`` has the words of each language, in all and in its largest shard.  If
    even that one is too small to hold anything back, the shards' counts add up to
    the real ones, and runs that stay below ``min_count`` go."""

    def rows(lang: str, codes: np.ndarray, words: list[bytes]) -> dict:
        *_, (run, known) = known_runs(lang, codes, words, filters)
        keys, n = np.unique(run[known] >> np.uint64(64 - KEY_BITS), return_counts=True)
        total, largest = sizes[lang]
        # If a run had fewer in every shard, all of them would add up to less than min_count.
        local = 1 + (min_count - 1) * int((codes != BREAK).sum()) // max(total, 1)
        complete = (min_count - 1) * largest < total
        seen = n if complete else np.full(len(n), min_count)
        return {"key": keys[n >= local].view(np.int64), "n": seen[n >= local]}

    return (map_shards(documents, rows, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count).select("key"))


def phrase_counts(documents: DataFrame, filters: list[np.ndarray]) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of two words and more that pass
    the filters of their length, the longest by both their parts."""

    def rows(lang: str, codes: np.ndarray, words: list[bytes]) -> dict:
        group, phrases, counts = codes, [], []
        at = np.arange(len(codes))
        for size, (_, known) in enumerate(known_runs(lang, codes, words, filters), 1):
            # Longer phrases begin where shorter ones do.
            stays = np.r_[known, np.zeros(size - 1, bool)][at]
            at, group = at[stays], group[stays]
            if size == 1:
                continue
            # Phrases are equal if their beginnings and their last words are.
            _, first, group, n = np.unique(group * len(words) + codes[at + size - 1], return_index=True,
                                           return_inverse=True, return_counts=True)
            phrases += [b" ".join([words[c] for c in codes[i:i + size]]).decode() for i in at[first]]
            counts += n.tolist()
        return {"lang": [lang] * len(phrases), "phrase": phrases, "n": counts}

    return (map_shards(documents, rows, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def frequent_phrases(documents: DataFrame, min_count: int = MIN_COUNT,
                     max_words: int = MAX_WORDS) -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to ``max_words`` words that occur ``min_count`` times in
    texts of their language (``lang``, ``phrase``, ``n``), and the words of each
    language (``lang``, ``n``)."""
    words = stored(word_counts(documents), "word-counts")
    totals = words.where("word IS NULL")
    sizes = {r["lang"]: (r["n"], r["largest"]) for r in totals.collect()}  # one row per language
    frequent = words.where((F.col("n") >= min_count) & F.col("word").isNotNull())
    filters = [bit_filter(frequent.select(F.expr(f"shiftrightunsigned(xxhash64(lang, word), {64 - KEY_BITS})").alias("key")))]
    while len(filters) < max_words - 1:
        filters.append(bit_filter(candidates(documents, filters, sizes, min_count)))
    phrases = phrase_counts(documents, filters).where(F.col("n") >= min_count)
    return (stored(phrases.unionByName(frequent.select("lang", F.col("word").alias("phrase"), "n")), "phrases"),
            totals.select("lang", "n"))


def part(words: str, start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                 top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language in ``documents`` (``lang``, ``text``).

    A phrase scores by how seldom its two parts occur without each other, at the
    cut where that is worst: ``a`` occurrences of the phrase against ``l`` of the
    first part and ``r`` of the rest.  Phrases that mostly occur within a longer
    one are left out.  Case of ASCII letters is ignored, and no phrase reaches over
    a punctuation mark or a line's end.  A null text has no words; texts without a
    language count as ``und``.  Repeated rows count again.
    """
    phrases, totals = frequent_phrases(documents, min_count, max_words)
    longer = (phrases.withColumnRenamed("n", "a").withColumn("words", F.split("phrase", " "))
              .withColumn("size", F.size("words")).where("size > 1"))

    inner = (longer.where("size > 2")
             .withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
             .groupBy("lang", part("words", F.col("start"), F.col("length")).alias("phrase"))
             .agg(F.max("a").alias("within")))
    own = longer.join(inner, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("within") < COVERED_PERCENT * F.col("a"), F.lit(True)))

    cuts = (own.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", "a", "k", part("words", 1, F.col("k")).alias("first"),
                    part("words", F.col("k") + 1, F.col("size") - F.col("k")).alias("rest")))
    sides = (cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
             .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]))
    score = F.expr("(2000000 * cast(a AS decimal(20, 0))) div (cast(l AS decimal(20, 0)) + r)")
    worst = (sides.groupBy("lang", "phrase", "a")
             .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (worst.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(F.broadcast(totals), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n",
                    "cut.score"))


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language in the stored documents."""
    return collocations(read_table(spark, folder, "documents"))
