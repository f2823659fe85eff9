"""Epoch tables: replacing an epoch is idempotent, and reads of the latest
value per key give the same rows with and without snapshots."""

from __future__ import annotations

import random

from pyspark.sql import types as T

from flowguard.session import fresh_location
from flowguard.streaming import epochs as E

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType()),
                       T.StructField("note", T.StringType())])


def _write(spark, location, epochs, every):
    E.ensure_table(spark, location, SCHEMA)
    for e, rows in enumerate(epochs):
        E.write_epoch(spark.createDataFrame(rows, SCHEMA), location, e)
        E.snapshot_if_due(spark, location, SCHEMA, ["k"], ["v"], e, every)


def _expected(epochs, before):
    latest = {}
    for rows in epochs[:before]:
        for k, v, _ in rows:
            latest[k] = v
    return latest


def test_latest_before_with_snapshots_matches_replay(spark):
    rng = random.Random(3)
    # Keys change in some epochs only, at most once per epoch; one epoch is
    # empty and one key is NULL.
    epochs = [[(k, i * 10 + j, "x")
               for j, k in enumerate(rng.sample(["a", "b", "c", None], rng.randint(0, 3)))]
              for i in range(9)]
    epochs[4] = []
    with_snaps, without = fresh_location(spark, "epochs"), fresh_location(spark, "epochs")
    _write(spark, with_snaps, epochs, every=2)
    _write(spark, without, epochs, every=1000)
    for before in range(len(epochs) + 1):
        want = _expected(epochs, before)
        for location, every in ((with_snaps, 2), (without, 1000)):
            got = {r.k: r.v for r in E.latest_before(spark, location, SCHEMA, ["k"], ["v"],
                                                     before, every).collect()}
            assert got == want, (before, every)


def test_write_epoch_replaces_only_its_partition(spark):
    location = fresh_location(spark, "epochs")
    E.ensure_table(spark, location, SCHEMA)
    E.write_epoch(spark.createDataFrame([("a", 1, None)], SCHEMA), location, 0)
    E.write_epoch(spark.createDataFrame([("a", 2, None)], SCHEMA), location, 1)
    E.write_epoch(spark.createDataFrame([("a", 3, None)], SCHEMA), location, 1)
    rows = sorted((r.v, r.epoch_id) for r in E.read_epochs(spark, location, SCHEMA).collect())
    assert rows == [(1, 0), (3, 1)]
    assert E.committed(spark, location, SCHEMA, 1)
    assert not E.committed(spark, location, SCHEMA, 2)
