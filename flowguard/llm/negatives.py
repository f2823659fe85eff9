"""Hard negatives: rows of another label that are nearly as close to an anchor as its
positives.

Anchors are gathered in clusters.  For each cluster and each block of the table, the
block's rows are sorted once by an upper bound of their score, which follows from
their angle to the cluster's centre and from how far its anchors lie apart.  Every
anchor walks that list from the top, and stops as soon as the bound proves that
nothing further down can matter.  A block and a cluster are bounded in size, and
only the few best rows of each leave the task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowguard.llm.common import arrow_schema, map_batches, stored

POSITIVES = 5  # per anchor
NEGATIVES = 5  # per positive
LEAST_PERCENT = 80  # of a positive's score, from which a negative is hard
SCALE = 256  # vectors are compared as whole numbers of this fraction
BLOCK_ROWS = 4096
GROUP_ANCHORS = 64
MOST_CLUSTERS = 64
CENTRE_SAMPLE = 4096  # anchors from which the clusters' centres are found
STEP = 512  # rows of a list that anchors look at together

NO_LIMIT = (1 << 63) - 1
PACKED = "ids array<long>, labels array<int>, ceilings array<array<long>>, width int, vectors binary"
FOUND = "anchor_id long, ceiling long, found_id long, score long"


def usable_rows(embeddings: DataFrame) -> DataFrame:
    """One row per ``vec_id`` with a label and a finite ``embedding``.  Of several
    with the same id, the one with the lowest label and components counts."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
            .groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
            .select("vec_id", "row.*"))


def matrix(vectors, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return np.floor(scale * out)


def pack(rows: pd.DataFrame, scale: int) -> pd.DataFrame:
    """All ``rows`` in one."""
    vectors = matrix(rows["embedding"], scale)
    ceilings = rows["ceilings"] if "ceilings" in rows else [[]] * len(rows)
    return pd.DataFrame([{"ids": rows["vec_id"].to_numpy(), "labels": rows["label"].to_numpy(),
                          "ceilings": list(ceilings), "width": vectors.shape[1], "vectors": vectors.tobytes()}])


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of the rows of ``a`` and ``b``, which hold whole numbers;
    those beyond 64 bits become the nearest such number."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if width * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 1 << 53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, -NO_LIMIT, NO_LIMIT).astype(np.int64)


def upper_bounds(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each of ``rows``, what its product with an anchor of length one cannot exceed."""
    width = max(anchors.shape[1], rows.shape[1])
    anchors, rows = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (anchors, rows))
    sizes = np.linalg.norm(anchors, axis=1, keepdims=True)
    units = anchors / np.where(sizes > 0, sizes, 1)
    centre = units.sum(0) / max(np.linalg.norm(units.sum(0)), 1e-300)
    lengths = np.linalg.norm(rows, axis=1)
    apart = np.arccos(np.clip(units @ centre, -1, 1)).max()
    angles = np.arccos(np.clip(rows @ centre / np.where(lengths > 0, lengths, 1), -1, 1))
    return lengths * np.cos(np.maximum(0, angles - apart))


def best_of(found: np.ndarray, most: int) -> np.ndarray:
    """Of the rows (query, score, id) the ``most`` with the highest scores for each
    query, lower ids first, in this order."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    starts = np.flatnonzero(np.r_[True, found[1:, 0] != found[:-1, 0]]) if len(found) else np.zeros(0, int)
    rank = np.arange(len(found)) - np.repeat(starts, np.diff(np.r_[starts, len(found)]))
    return found[rank < most]


def walk(group: dict, block: dict, same_label: bool, least_percent: int | None, most: int) -> dict:
    """The best rows of ``block`` for each anchor and ceiling of ``group``: those with
    the anchor's label or those without, that score no more than the ceiling and at
    least ``least_percent`` of it."""
    anchors, rows = group["vectors"], block["vectors"]
    owner = np.repeat(np.arange(len(anchors)), list(map(len, group["ceilings"])))
    ceiling = np.array([c for some in group["ceilings"] for c in some], np.int64)
    needed = (np.full(len(owner), -NO_LIMIT) if least_percent is None else
              np.array([-(-least_percent * c // 100) for c in ceiling.tolist()], np.int64))
    bounds = upper_bounds(anchors, rows)
    order = np.argsort(-bounds, kind="stable")
    lengths = np.linalg.norm(anchors, axis=1)
    # Far more than rounding can add to a bound.
    slack = 0.5 + 1e-6 * lengths * np.abs(bounds).max(initial=0)
    found = np.zeros((0, 3), np.int64)
    for at in range(0, len(order), STEP):
        open_ = np.flatnonzero((lengths * bounds[order[at]] + slack)[owner] >= needed)
        if not len(open_):
            break
        some = order[at:at + STEP]
        walking, which = np.unique(owner[open_], return_inverse=True)
        scores = inner_products(anchors[walking], rows[some])[which]
        fits = (scores <= ceiling[open_, None]) & (scores >= needed[open_, None])
        fits &= (group["labels"][owner[open_], None] == block["labels"][some]) == same_label
        fits &= group["ids"][owner[open_], None] != block["ids"][some]
        query, row = np.nonzero(fits)
        found = best_of(np.r_[found, np.c_[open_[query], scores[query, row], block["ids"][some[row]]]], most)
        full = np.flatnonzero(found[most - 1:, 0] == found[:max(0, len(found) - most + 1), 0]) + most - 1
        needed[found[full, 0]] = found[full, 1]
    return {"anchor_id": group["ids"][owner[found[:, 0]]], "ceiling": ceiling[found[:, 0]],
            "found_id": found[:, 2], "score": found[:, 1]}


def unpacked(row: dict) -> dict:
    vectors = np.frombuffer(row["vectors"]).reshape(len(row["ids"]), row["width"])
    return {"ids": np.array(row["ids"], np.int64), "labels": np.array(row["labels"]),
            "ceilings": row["ceilings"], "vectors": vectors}


def best_matches(groups: DataFrame, blocks: DataFrame, n_blocks: int, same_label: bool,
                 least_percent: int | None, most: int) -> DataFrame:
    """Every group of anchors against every block of the table, then the ``most``
    best rows for each anchor and ceiling over all blocks.

    The groups are copied for every block, which Spark does not foresee: left to
    itself, it takes them for small and broadcasts all copies.
    """
    schema = arrow_schema(groups.sparkSession, FOUND)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                found = walk(unpacked(row["anchors"]), unpacked(row["rows"]), same_label, least_percent, most)
                yield pa.RecordBatch.from_pydict(found, schema=schema)

    columns = [c.split()[0] for c in PACKED.split(", ")]
    meeting = (groups.select(F.struct(*columns).alias("anchors"))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(n_blocks - 1, 0)))))
               .repartition(max(n_blocks, 1), "block")
               .join(blocks.select("block", F.struct(*columns).alias("rows")).hint("shuffle_hash"), "block"))
    order = Window.partitionBy("anchor_id", "ceiling").orderBy(F.desc("score"), "found_id")
    return (meeting.select("anchors", "rows").mapInArrow(run, FOUND)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most))


def find_centres(sample: np.ndarray, clusters: int) -> np.ndarray:
    """Centres of ``clusters`` groups of similar direction, by a few rounds of k-means."""
    units = sample / np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1e-300)
    centres = units[:clusters]
    for _ in range(10):
        nearest = (units @ centres.T).argmax(1)
        sums = np.array([units[nearest == i].sum(0) for i in range(len(centres))])
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(sizes > 0, sums / np.where(sizes > 0, sizes, 1), centres)
    return centres


def clustered(anchors: DataFrame) -> DataFrame:
    """``anchors`` with ``cluster`` and ``part``: a cluster has as many parts as it
    takes for each to hold about ``GROUP_ANCHORS``."""
    sample = anchors.orderBy(F.xxhash64("vec_id")).limit(CENTRE_SAMPLE).select("embedding").collect()
    if not sample:
        return anchors.withColumns({"cluster": F.lit(0), "part": F.lit(0)})
    vectors = matrix([r["embedding"] for r in sample], SCALE)
    centres = find_centres(vectors, min(MOST_CLUSTERS, math.ceil(len(vectors) / GROUP_ANCHORS)))

    def rows(batch: dict) -> dict:
        own = matrix(batch["embedding"], SCALE)
        width = min(own.shape[1], centres.shape[1])
        return {**batch, "cluster": (own[:, :width] @ centres[:, :width].T).argmax(1)}

    kind = anchors.schema["embedding"].dataType.simpleString()
    found = stored(map_batches(anchors.select("vec_id", "label", "embedding"), rows,
                               f"vec_id long, label int, embedding {kind}, cluster int"), "anchors")
    parts = found.groupBy("cluster").agg(F.ceil(F.count("*") / GROUP_ANCHORS).alias("parts"))
    return (found.join(parts, "cluster")
            .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts"))).drop("parts"))


def mine_negatives(embeddings: DataFrame, anchors: DataFrame, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Hard negatives for ``anchors`` (a column ``vec_id``) among ``embeddings``
    (``vec_id``, ``label``, ``embedding``).

    Scores are products of the vectors in whole numbers; of equal scores the lower
    ``vec_id`` comes first.  An anchor's positives are its best ``positives`` other
    rows with the same label.  For each of them, the best ``negatives`` rows with
    another label are returned that score no more than it, and at least
    ``least_percent`` of it, as ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without id, label or vector, or with a component that is null or not
    finite, take no part; see :func:`usable_rows` for repeated ids.  Anchors without
    positives or hard negatives have no rows.
    """
    rows = stored(usable_rows(embeddings), "vectors")
    n_blocks = math.ceil(rows.count() / BLOCK_ROWS)
    packed = lambda some: pack(some, SCALE)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(n_blocks, 1))).cast("int")

    def in_block(key: tuple, some: pd.DataFrame) -> pd.DataFrame:
        return packed(some).assign(block=key[0])

    blocks = stored(rows.withColumn("block", block).groupBy("block").applyInPandas(in_block, f"{PACKED}, block int"),
                    "vector-blocks")
    chosen = stored(clustered(rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")), "clusters")

    def groups(ceilings: DataFrame) -> DataFrame:
        return ceilings.groupBy("cluster", "part").applyInPandas(packed, PACKED)

    near = stored(best_matches(groups(chosen.withColumn("ceilings", F.array(F.lit(NO_LIMIT)))), blocks, n_blocks,
                               True, None, positives), "positives")
    limits = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("ceilings"))
    hard = best_matches(groups(chosen.join(limits, "vec_id")), blocks, n_blocks, False, least_percent, negatives)
    return (near.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("ceiling"))
            .join(hard, ["anchor_id", "ceiling"])
            .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
                    F.col("found_id").alias("negative_id"), F.col("ceiling").alias("positive_score"),
                    F.col("score").alias("negative_score")))
