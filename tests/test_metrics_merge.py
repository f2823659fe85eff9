"""Merging fresh counts into stored metrics, run after run."""

from __future__ import annotations

from flowguard.plans.history import upsert_metrics
from flowguard.session import fresh_location
from flowguard.sinks.tables import read_table

STORED = ("filename string, epoch_id long, compliant_count long, non_compliant_count long, "
          "timestamp timestamp")
COUNTS = "filename string, compliant_count long, non_compliant_count long"


def test_a_repeated_merge_changes_nothing(spark):
    stored = spark.createDataFrame([("old", 3, 1, 1, None), ("both", 2, 5, None, None)], STORED)
    counts = spark.createDataFrame([("both", 6, 1), ("new", 0, 2)], COUNTS)
    first = read_table(spark, upsert_metrics(stored, counts, fresh_location(spark, "first"), 7))
    again = read_table(spark, upsert_metrics(first, counts, fresh_location(spark, "again"), 7))
    rows = {tuple(r) for r in first.collect()}
    assert {r[:4] for r in rows} == {("old", 3, 1, 1), ("both", 7, 6, 1), ("new", 7, 0, 2)}
    assert {tuple(r) for r in again.collect()} == rows

    later = read_table(spark, upsert_metrics(again, counts, fresh_location(spark, "later")))
    assert {r.filename: r.epoch_id for r in later.collect()} == {"old": 3, "both": 8, "new": 8}


def test_merging_into_an_empty_table_starts_at_epoch_zero(spark):
    counts = spark.createDataFrame([("new", 0, 2)], COUNTS)
    at = upsert_metrics(spark.createDataFrame([], STORED), counts, fresh_location(spark, "empty"))
    assert [tuple(r)[:4] for r in read_table(spark, at).collect()] == [("new", 0, 0, 2)]
