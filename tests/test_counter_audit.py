"""Counters in a checkpoint against the flows they count, and frequent violators."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest

from flowguard.session import fresh_location
from flowguard.streaming import epochs, frequent
from flowguard.streaming.frequent import FrequentViolators

WAVES = [[("a", "subnet-a"), ("b", "x"), (None, "subnet-b")], [("a", "x"), (None, None), ("c", "subnet-a")]]


@pytest.mark.parametrize("every", [2, 32])
def test_frequent_violators_equal_exact_counts_while_few(spark, monkeypatch, every):
    monkeypatch.setattr(epochs, "SNAPSHOT_EVERY", every)
    sink, days = FrequentViolators(fresh_location(spark, "frequent")), [datetime(2024, 3, d) for d in (1, 2, 3)]
    sink.prepare(spark)
    assert sink.top(spark).count() == 0
    waves = [[(days[0], "s1", "x")] * 3 + [(days[0], "s2", None), (days[1], "s3", "subnet-a"), (None, "s4", "x")],
             [(days[1], "s2", "x")] * 4 + [(days[0], "s3", "x"), (days[0], None, "x")],
             [(days[2], "s5", "subnet-b")], [(days[2], "s3", "x")]]
    for epoch, rows in enumerate(waves):
        batch = spark.createDataFrame(rows, "start_time timestamp, src_ip string, subnet string")
        sink(batch, epoch)
        sink(batch, epoch)  # a replay changes nothing
    got = [tuple(r)[:3] for r in sink.top(spark).collect()]
    assert got == [(1, "s2", 5), (2, "s1", 3), (3, "s3", 2), (4, "s4", 1)]
    assert [tuple(r)[:3] for r in sink.top(spark, 1, date(2024, 3, 2)).collect()] == [(1, "s2", 4)]


def test_frequent_violators_among_many_sources(spark, monkeypatch):
    monkeypatch.setattr(frequent, "TRACKED", 500)
    sink = FrequentViolators(fresh_location(spark, "frequent"))
    sink.prepare(spark)
    exact = Counter()
    for epoch in range(3):
        # Source s<i> has about 20,000 / (i + 1) flows; thousands have one or two.
        batch = spark.range(60_000).selectExpr(
            "timestamp'2024-03-01' AS start_time", "'x' AS subnet",
            f"concat('s', int(exp(11 * (xxhash64(id, {epoch}) & 1048575) / 1048576)) - 1) AS src_ip")
        exact.update({r["src_ip"]: r["count"] for r in batch.groupBy("src_ip").count().collect()})
        sink(batch, epoch)
    found = sink.top(spark, 20).collect()
    best = {source for source, _ in exact.most_common(20)}
    assert len(exact) > 10_000 and len(best & {r["src_ip"] for r in found}) >= 18
    assert all(abs(r["flows"] - exact[r["src_ip"]]) <= r["max_error"] for r in found)
