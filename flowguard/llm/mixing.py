"""Mixing sources to target weights.

Each source gets a target of words from its weight, limited by how often its
text may repeat.  The mix is made of blocks of equally many words, few enough
that small sources get their share in a corpus of any size.  Blocks go to
the sources one after another by the highest quotient of target over 1, 3, 5, ...
(Sainte-Lague), so every source gets a whole number of them, and at least one if
it has words.  A source is cut into shards of bounded size, much larger than a
block, each with its own quota of blocks.  The documents of
a shard form a ring in an order fixed by a seed, and the shard's blocks are laid
along that ring from its start; the documents they cover are taken.  The mix has whole
documents only: what the blocks cover of the next one is made up for by the document
of the shard that is closest to it in size.

Everything is done with DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowguard.llm.common import read_table, stored

WEIGHTS = (3, 1, 2)  # of the sources in order of name, repeating; no name comes last
SHARE = 1.5  # words of the mix, relative to those of all sources
MOST_REPEATS = 2  # how often a text may be taken
BLOCK_WORDS = 32  # words of a block
SHARD_SIZE = 1_000_000  # words and documents of a shard together, on average
SEED = 11
WORD = "[^ \\t-\\r]+"


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Shares are by weight; what a source cannot take goes to the others by
    weight again.  With the sources ordered by how soon they are full, the level
    at which the rest is shared follows from sums over those before and after.
    """
    weight = F.get(F.array(*map(F.lit, WEIGHTS)),
                   (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(WEIGHTS))
    by_room = Window.orderBy("room", F.asc_nulls_last("source"))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    most = F.col("source_size") * MOST_REPEATS
    rest = SHARE * F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0))
    return (sources.withColumn("weight", weight).withColumn("most", most)
            .withColumn("room", F.col("most") / F.col("weight"))
            .withColumn("level", rest / F.sum("weight").over(onward))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(every))
            .withColumn("target", F.least(F.col("most").cast("double"),
                                          F.coalesce(F.col("weight") * F.col("level"), F.col("most"))))
            .select("source", "source_size", "documents", "target"))


def block_quotas(targets: DataFrame, blocks: int | None = None) -> DataFrame:
    """``source``, ``quota`` and ``block`` of each source that has words: how many
    of ``blocks`` blocks it gets by the highest quotients, one at least, and the
    words of a block.  Without ``blocks`` there is one per ``BLOCK_WORDS`` words.

    Rounding the shares of n sources moves their sum by n / 2 at most.  So what a
    source gets of n / 2 blocks fewer is its own in any case, it never gets more
    than of n / 2 blocks more, and only the few blocks between are compared.
    """
    every = Window.partitionBy()
    share = lambda of: F.floor(F.col("target") / F.col("total") * of + 0.5)
    wanted = F.ceil(F.col("total") / BLOCK_WORDS) if blocks is None else F.lit(blocks)
    bounds = (targets.where("target > 0")
              .withColumn("total", F.sum("target").over(every))
              .withColumn("blocks", wanted.cast("long"))
              .withColumn("margin", F.count("*").over(every) / 2)
              .withColumn("sure", share(F.greatest(F.col("blocks") - F.col("margin"), F.lit(0))))
              .withColumn("most", share(F.col("blocks") + F.col("margin")))
              .withColumn("open", F.col("blocks") - F.sum("sure").over(every)))
    quotient = F.col("target") / (2 * F.col("seat") + 1)
    return (bounds.withColumn("seat", F.explode(F.sequence("sure", "most")))
            .withColumn("place", F.row_number().over(Window.orderBy(quotient.desc(), F.asc_nulls_last("source"))))
            .groupBy("source", "sure", (F.col("total") / F.col("blocks")).alias("block"))
            .agg(F.count_if(F.col("place") <= F.col("open")).alias("won"))
            .select("source", F.greatest(F.col("sure") + F.col("won"), F.lit(1)).alias("quota"), "block"))


def identity(documents: DataFrame) -> DataFrame:
    """``documents`` with their ``__size`` in words and ``__key``: the ``doc_id``, or a
    hash of the text where there is none."""
    return documents.withColumns({"__key": F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")),
                                  "__size": count_words(F.col("text"))})


def place(seed: int) -> Column:
    """Where a row lies on the ring of its shard."""
    return F.struct(F.xxhash64(F.lit(seed), "__key").alias("at"), F.col("__key").alias("key"),
                    F.col("__size").alias("size"))


def lay_blocks(sized: DataFrame, blocks: int | None, seed: int) -> tuple[DataFrame, DataFrame]:
    """What each source and each of its shards takes of the mix, from rows with
    ``source``, ``__key`` and ``__size``.

    The blocks of a shard go round its ring ``rounds`` times and end after the row
    ``last``; one more row, the ``filler``, brings the words taken closest to those
    of the blocks.  The first shard of a source takes one row at least, so no source
    is lost to rounding.
    """
    # Rows that are alike are counted before they meet.
    rows = sized.groupBy("source", "__key", "__size").agg((F.count("*") * F.col("__size")).alias("words"),
                                                          F.count("*").alias("n"))
    rows = stored(rows, "sizes")
    targets = source_targets(rows.groupBy("source").agg(F.sum("words").alias("source_size"),
                                                        F.sum("n").alias("documents")))
    quotas = block_quotas(targets, blocks)
    shards = F.greatest(F.ceil((F.col("source_size") + F.col("documents")) / SHARD_SIZE), F.lit(1))
    plans = stored(targets.alias("t").join(quotas.alias("q"), F.col("t.source").eqNullSafe(F.col("q.source")), "left")
                   .select(F.col("t.source").alias("__source"), "t.source_size", "t.target",
                           F.coalesce("q.quota", F.lit(0)).alias("quota"),
                           F.coalesce("q.block", F.lit(0.0)).alias("block"), shards.alias("shards")), "source-plans")
    dealt = in_shards(rows, plans, seed).withColumn("place", place(seed))

    # Blocks of the source, in the order of shards: each shard gets those that
    # begin within its part of the source.
    per_shard = dealt.groupBy("source", "shard").agg(
        F.sum("words").alias("shard_size"), *(F.first(c).alias(c) for c in ("source_size", "quota", "block")))
    upto = F.sum("shard_size").over(Window.partitionBy("source").orderBy("shard"))
    part = lambda words: F.round(F.col("quota").cast("double") * words / F.greatest("source_size", F.lit(1)))
    before = part(upto - F.col("shard_size"))
    laid = F.least((part(upto) - before) * F.col("block"), F.col("shard_size") * MOST_REPEATS).cast("long")
    shard_plans = (per_shard.withColumn("laid", laid)
                   .withColumn("rounds", F.floor(F.col("laid") / F.greatest("shard_size", F.lit(1))))
                   .select(F.col("source").alias("__source"), F.col("shard").alias("__shard"), "rounds",
                           (F.col("laid") - F.col("rounds") * F.col("shard_size")).alias("rest"),
                           ((before == 0) & (F.col("laid") > 0) & (F.col("rounds") == 0)).alias("leads")))

    ring = Window.partitionBy("source", "shard")
    on_ring = (dealt.join(shard_plans, F.col("source").eqNullSafe(F.col("__source")) & (F.col("shard") == F.col("__shard")))
               .where("__size > 0")
               .withColumn("end", F.sum("words").over(ring.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("open", F.col("rest") - F.coalesce(F.max(F.when(F.col("end") <= F.col("rest"), F.col("end")))
                                                              .over(ring), F.lit(0))))
    inside = F.col("end") <= F.col("rest")
    misses = F.abs(F.col("words") - F.col("open"))
    alone = F.col("leads") & (F.col("open") == F.col("rest"))
    fills = ~inside & ((misses < F.col("open")) | alone)
    bounds = on_ring.groupBy("source", "shard").agg(
        F.first("rounds").alias("rounds"), F.max(F.when(inside, F.col("place"))).alias("last"),
        F.min(F.when(fills, F.struct(misses.alias("misses"), "place")))["place"].alias("filler"))
    return plans, stored(bounds.withColumnsRenamed({"source": "__source", "shard": "__shard"}), "shard-bounds")


def in_shards(rows: DataFrame, plans: DataFrame, seed: int) -> DataFrame:
    """``rows`` with the plan of their source and their ``shard`` in it."""
    return (rows.join(plans, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
            .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "__key"), F.col("shards"))))


def with_copies(rows: DataFrame, plans: DataFrame, bounds: DataFrame, seed: int) -> DataFrame:
    """``rows`` with the struct ``__mix``: how many ``copies`` of each the mix takes, and
    the ``source_size`` and ``target`` of its source.  Only the few bounds are moved."""
    packed = plans.select("__source", F.struct("source_size", "target", "shards").alias("__plan"))
    shard = F.pmod(F.xxhash64(F.lit(seed + 1), "__key"), F.col("__plan.shards"))
    joined = (rows.join(packed, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
              .withColumn("__in", shard)
              .join(bounds.select("__source", "__shard", F.struct("rounds", "last", "filler").alias("__bound")),
                    F.col("source").eqNullSafe(F.col("__source")) & (F.col("__in") == F.col("__shard")), "left"))
    more = lambda test: F.coalesce(test, F.lit(False)).cast("int")
    copies = (F.coalesce("__bound.rounds", F.lit(0)) + more(place(seed) <= F.col("__bound.last"))
              + more(place(seed) == F.col("__bound.filler")))
    return joined.withColumn("__mix", F.struct(F.when(F.col("__size") > 0, copies).otherwise(0).cast("int").alias("copies"),
                                               "__plan.source_size", "__plan.target"))


def mix_sources(documents: DataFrame, blocks: int | None = None, seed: int = SEED) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` of its source, ``copies``, how often the mix has the
    document, and ``taken``, the words of these copies.

    A null text has no words; rows without a source form one of their own.  Reruns
    agree.  Rows that are alike in source, ``doc_id`` and size come equally often.
    """
    sized = stored(identity(documents).select("doc_id", "source", "__key", "__size"), "sized-rows")
    return (with_copies(sized, *lay_blocks(sized, blocks, seed), seed)
            .select("doc_id", "source", F.col("__size").alias("size"), "__mix.source_size", "__mix.target",
                    "__mix.copies", (F.col("__mix.copies") * F.col("__size")).alias("taken")))


def draw_mix(documents: DataFrame, blocks: int | None = None, seed: int = SEED) -> DataFrame:
    """The mix itself, with the columns of ``documents``: whole documents, each as
    often as :func:`mix_sources` says."""
    rows = identity(documents)
    plans = lay_blocks(rows.select("source", "__key", "__size"), blocks, seed)
    return (with_copies(rows, *plans, seed).where("__mix.copies > 0")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__mix.copies")))).select(documents.columns))


def mixing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes, targets and words taken of all stored documents."""
    return mix_sources(read_table(spark, folder, "documents")).drop("source")
