"""Near duplicates by SimHash fingerprints a few bits apart.

Distinct fingerprints are linked through a hierarchical index.  Its top nodes
gather fingerprints that share the bits under a mask; the masks are chosen so
that any two close fingerprints meet in some top node.  Below, fingerprints lie
in Gray order, where neighbours differ in few bits.  Each node keeps the bits
all its members share, so two whole groups are skipped as soon as their shared
bits alone differ too much.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.llm.common import map_batches, read_table, stored, with_text_bytes
from flowguard.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
FANOUT = 4  # children of an index node
GROUP_ROWS = 8192  # fingerprints that one index task gets on average
CROWDED = 65_536  # fingerprints from which a top node is dealt out over several tasks
FRONTIER = 1 << 16  # pairs of nodes compared at once
LANES = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 of each run of ``size`` words of ``text`` in lower case (ASCII
    letters only); of the whole sequence if it is shorter."""
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(joined, SEED)]
    ends = list(itertools.accumulate(map(len, words), lambda a, b: a + b + 1))
    starts = [0, *(end + 1 for end in ends)]
    return [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1:])]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per document, the 64-bit value whose bits are set in more than half of
    its hashes; ``counts`` says how many of ``hashes`` each document has."""
    out = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(counts)
    if not len(filled):
        return out
    sizes = counts[filled]
    # Blocks of at most 255 hashes: eight byte-wide counters fit into one word.
    blocks = -(-sizes // 255)
    first = np.cumsum(blocks) - blocks
    offset = np.arange(blocks.sum()) - np.repeat(first, blocks)
    starts = np.repeat(np.cumsum(sizes) - sizes, blocks) + 255 * offset
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & LANES, starts)
        ones = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8), first, axis=0, dtype=np.int64)
        for lane in range(8):
            bit = (2 * ones[:, lane] > sizes).astype(np.uint64)
            out[filled] |= bit << np.uint64(8 * lane + shift)
    return out


def digest() -> Column:
    """Tells rows of the same ``doc_id``, or without one, apart by their text."""
    return F.unhex(F.md5(F.coalesce(F.col("text").cast("binary"), F.lit(b""))))


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``digest`` and ``fingerprint`` (a signed long) of every row.  A
    text without words, or a null one, has the fingerprint zero."""

    def rows(batch: dict) -> dict:
        found, hashes, counts = [], [], []
        for text in batch["text"]:
            new = shingle_hashes(text, shingle_words)
            hashes.append(np.array(new, np.uint64))
            counts.append(len(new))
            if sum(counts) > 1_000_000:
                found.append(majority_bits(np.concatenate(hashes), np.array(counts)))
                hashes, counts = [], []
        if counts:
            found.append(majority_bits(np.concatenate(hashes), np.array(counts)))
        values = np.concatenate(found) if found else np.zeros(0, np.uint64)
        return {"doc_id": batch["doc_id"], "digest": batch["digest"], "fingerprint": values.view(np.int64)}

    return map_batches(with_text_bytes(documents, "doc_id", digest().alias("digest")), rows,
                       "doc_id long, digest binary, fingerprint long")


def shared_masks(distance: int, blocks: int) -> list[int]:
    """Masks over 64 bits cut into ``blocks`` blocks: two values that differ in
    at most ``distance`` bits agree under at least one of them."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [((1 << (b - a)) - 1) << a for a, b in itertools.pairwise(edges)]
    return [sum(chosen) for chosen in itertools.combinations(parts, blocks - distance)]


def top_nodes(distinct: DataFrame, total: int, distance: int, crowded: int) -> DataFrame:
    """Deal the fingerprints out to the top nodes of the index.

    A node with more than ``crowded`` members is cut into chunks, and every
    pair of chunks becomes a node of its own, so no task gets an unbounded
    group and no pair is missed.
    """
    blocks = distance + 1
    while total >> (64 * (blocks - distance) // blocks) > 1024 and blocks < 2 * distance + 2:
        blocks += 1
    masks = [m - (1 << 64) if m >> 63 else m for m in shared_masks(distance, blocks)]
    nodes = F.array(*(F.struct(F.lit(i).alias("mask"),
                               F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("pattern"))
                      for i, m in enumerate(masks)))
    dealt = distinct.select("fingerprint", "node", F.explode(nodes).alias("top")) \
                    .select("fingerprint", "node", "top.*")
    large = stored(dealt.groupBy("mask", "pattern").count().where(F.col("count") > crowded)
                   .withColumn("chunks", F.ceil(F.col("count") / crowded).cast("int")).drop("count"),
                   "crowded-nodes")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                        lambda other: F.struct(F.least(own, other).alias("low"),
                                               F.greatest(own, other).alias("high")))
    alone = F.array(F.struct(F.lit(0).alias("low"), F.lit(0).alias("high")))
    groups = max(1, math.ceil(total * len(masks) / GROUP_ROWS))
    return (dealt.join(large, ["mask", "pattern"], "left")
            .select("fingerprint", "node", "mask", "pattern",
                    F.explode(F.when(F.col("chunks").isNull(), alone).otherwise(pairs)).alias("part"))
            .select("fingerprint", "node", F.xxhash64("mask", "pattern", "part").alias("top"))
            .withColumn("task", F.pmod("top", F.lit(groups))))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


def index_levels(values: np.ndarray, top: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Levels of the index from the leaves up, each as ``pattern``, ``mask``
    (bits that all leaves below share) and ``start`` and ``end`` of the children
    on the level below.  ``values`` are sorted by top node and Gray rank."""
    none = np.zeros(len(values), np.int64)
    levels = [(values, np.full(len(values), ~np.uint64(0)), none, none)]
    while True:
        pattern, mask = levels[-1][:2]
        begins = np.flatnonzero(np.r_[True, top[1:] != top[:-1]])
        if len(begins) == len(top):
            return levels
        sizes = np.diff(np.r_[begins, len(top)])
        start = np.flatnonzero((np.arange(len(top)) - np.repeat(begins, sizes)) % FANOUT == 0)
        every = np.bitwise_and.reduceat(pattern, start)
        some = np.bitwise_or.reduceat(pattern, start)
        shared = np.bitwise_and.reduceat(mask, start) & ~(every ^ some)
        levels.append((every & shared, shared, start, np.r_[start[1:], len(top)]))
        top = top[start]


def close_pairs(levels: list[tuple[np.ndarray, ...]], distance: int):
    """Pairs of leaves at most ``distance`` bits apart, in arrays of bounded
    size, found by descending from the top nodes."""
    roots = np.arange(len(levels[-1][0]))
    stack = [(len(levels) - 1, roots, roots)]
    while stack:
        level, a, b = stack.pop()
        if len(a) > FRONTIER:
            half = len(a) // 2
            stack += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
            continue
        if level == 0:
            apart = a != b
            yield a[apart], b[apart]
            continue
        start, end = levels[level][2:]
        wide = end[b] - start[b]
        pairs = (end[a] - start[a]) * wide
        which = np.repeat(np.arange(len(a)), pairs)
        at = np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        left, right = start[a][which] + at // wide[which], start[b][which] + at % wide[which]
        pattern, mask = levels[level - 1][:2]
        differing = np.bitwise_count((pattern[left] ^ pattern[right]) & mask[left] & mask[right])
        near = (left <= right) & (differing <= distance)
        if near.any():
            stack.append((level - 1, left[near], right[near]))


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked items ``a`` and ``b`` the smallest label among them."""
    while True:
        x, y = labels[a], labels[b]
        if (x == y).all():
            return labels
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def near_links(distinct: DataFrame, total: int, distance: int = MAX_DISTANCE,
               crowded: int = CROWDED) -> DataFrame:
    """Links ``a``, ``b`` between the ``node`` ids of fingerprints at most
    ``distance`` bits apart.  Each index task returns a spanning forest of the
    links it finds, which joins the same documents as all of them would."""

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fingerprint"].to_numpy().view(np.uint64)
        top = rows["top"].to_numpy()
        order = np.lexsort((gray_rank(values), top))
        node = rows["node"].to_numpy()[order]
        labels = np.arange(len(order))
        for a, b in close_pairs(index_levels(values[order], top[order]), distance):
            labels = join_labels(labels, a, b)
        linked = np.flatnonzero(labels != np.arange(len(order)))
        return pd.DataFrame({"a": node[labels[linked]], "b": node[linked]})

    return (top_nodes(distinct, total, distance, crowded)
            .select("task", "top", "fingerprint", "node")
            .groupBy("task").applyInPandas(link, "a long, b long"))


def with_first(prints: DataFrame, distance: int, crowded: int = CROWDED) -> DataFrame:
    """``prints`` (see :func:`fingerprints`) with ``first``: ``doc_id`` and ``digest`` of
    the first row of the group.  Rows without ``doc_id`` come last."""
    row = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(row).alias("first")), "distinct-fingerprints")
    # Fingerprints are the nodes, so that rows without doc_id are linked like any other.
    links = near_links(distinct.select("fingerprint", F.col("fingerprint").alias("node")), distinct.count(),
                       distance, crowded)
    groups = stored(distinct.join(connected_components(links), F.col("fingerprint") == F.col("node"), "left")
                    .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")),
                    "fingerprint-groups")
    firsts = stored(groups.groupBy("group").agg(F.min("first").alias("first")), "first-rows")
    named = stored(groups.drop("first").join(firsts, "group").drop("group"), "fingerprint-firsts")
    return prints.join(named, "fingerprint")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE, crowded: int = CROWDED) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest ``doc_id`` reachable over links
    between fingerprints at most ``distance`` bits apart.

    Rows of equal fingerprint belong together.  Rows without ``doc_id`` are linked
    too; ``component_id`` is null only if the whole group lacks ids.
    """
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    return (with_first(prints, distance, crowded)
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.col("first.doc_id").alias("component_id")))


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         distance: int = MAX_DISTANCE) -> DataFrame:
    """``documents`` with only the row of the smallest ``doc_id`` of each group
    of near duplicates, or one without ``doc_id`` if the whole group lacks ids.
    Rows that are alike in both ``doc_id`` and text stay or go together."""
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    later = ~F.col("doc_id").eqNullSafe(F.col("first.doc_id")) | (F.col("digest") != F.col("first.digest"))
    dropped = stored(with_first(prints, distance).where(later)
                     .select(F.col("doc_id").alias("__id"), F.col("digest").alias("__digest")).distinct(), "near-copies")
    return documents.join(dropped, F.col("doc_id").eqNullSafe(F.col("__id")) & (digest() == F.col("__digest")), "left_anti")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints and groups of all stored documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
