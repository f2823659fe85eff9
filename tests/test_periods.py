"""Idle periods, values as of a time, and repeated runs of the resending job."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from flowguard import tables
from flowguard.operators.periods import with_latest_reading
from flowguard.plans import forwarding
from flowguard.session import fresh_location
from flowguard.streaming import epochs
from flowguard.streaming.periods import PERIODS, PeriodCounts

START = datetime(2024, 3, 1, 12)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def test_latest_reading_takes_equal_times_and_the_largest_id(spark):
    readings = spark.createDataFrame(
        [(1, 10, at(0), 5), (1, 12, at(3), 7), (1, 11, at(3), 6), (2, 13, at(1), 9), (2, 14, None, 1)],
        "endpoint long, id long, seen timestamp, ms long")
    asked = spark.createDataFrame(
        [("before", 1, at(-1)), ("same", 1, at(3)), ("same slot", 1, at(0.5)), ("later", 1, at(9000)),
         ("other", 2, at(2)), ("no time", 1, None), ("unknown", 3, at(2)), ("later", 1, at(9000))],
        "name string, endpoint long, time timestamp")
    got = with_latest_reading(asked, readings, "endpoint", "time", "seen", "id", "ms")
    assert sorted((r["name"], r["ms"]) for r in got.collect()) == [
        ("before", None), ("later", 7), ("later", 7), ("no time", None), ("other", 9), ("same", 7),
        ("same slot", 5), ("unknown", None)]


@pytest.mark.parametrize("every", [1, 2, 32])
@pytest.mark.parametrize("limit, periods, written", [
    ("1 hour", [("a", at(0), at(100), 3, 1), ("a", at(500), at(500), 1, 0), ("b", at(5), at(5), 0, 1)],
     [{("a", at(0)), ("b", at(5))}, {("a", at(0)), ("b", None)}, {("a", at(500))}]),
    (None, [("a", at(0), at(500), 4, 1), ("b", at(5), at(5), 0, 1)],
     [{("a", at(0)), ("b", at(5))}, {("a", at(0))}, {("a", at(0))}])])
def test_only_changed_counters_are_written_and_idle_ones_leave(spark, monkeypatch, every, limit, periods, written):
    monkeypatch.setattr(epochs, "SNAPSHOT_EVERY", every)
    sink = PeriodCounts(fresh_location(spark, "periods"), limit)
    sink.prepare(spark)
    waves = [[("a", at(0), True), ("a", at(0), True), ("b", at(5), False), ("a", at(40), False)],
             [("a", at(100), True)], [("a", at(500), True)]]
    for epoch, rows in enumerate(waves):
        batch = spark.createDataFrame(rows, "filename string, landed_at timestamp, compliant boolean")
        sink(batch, epoch)
        sink(batch, epoch)  # a replay changes nothing
    assert sorted(map(tuple, sink.periods(spark).collect())) == periods
    rows = epochs.read_epochs(spark, sink.open, PERIODS).collect()
    assert [{(r["filename"], r["first_landed_at"]) for r in rows if r["epoch_id"] == epoch}
            for epoch in range(len(waves))] == written


def test_a_delivered_letter_is_not_sent_again(spark, odd):
    health = tables.load(spark, odd, "collector_health")
    endpoints = tables.load(spark, odd, "collectors").where("pool = 'failover'").select("endpoint_id", "url")
    letters = spark.createDataFrame([("r", 1, at(0), "one"), ("r", 2, at(0), "two"),
                                     ("r", 3, datetime(2030, 1, 1), "after the log ends")],
                                    "relay string, batch_no long, batch_time timestamp, payload string")
    location = fresh_location(spark, "resent")
    first = forwarding.resend_dead_letters(letters.where("batch_no <> 2"), endpoints, health, location)
    before = [tuple(r) for r in first.collect()]
    assert [(r[1], r[2], r[3]) for r in before] == [(1, "r:1", "one")]
    again = forwarding.resend_dead_letters(letters, endpoints, health, location, run_id=1)
    after = {r["batch_no"]: tuple(r) for r in again.collect()}
    assert sorted(after) == [1, 2] and after[1] == before[0]
