"""Buffering events into batches, one micro-batch after another."""

from __future__ import annotations

import datetime as dt

from flowguard.session import fresh_location
from flowguard.streaming.batching import StreamBatches, emitted_batches

ROW = "relay string, request_id long, received_at timestamp"


def _emitted(spark, waves, bounds):
    """What has been emitted after each wave, run with its ``flush_after``."""
    output, cursor = fresh_location(spark, "batches"), fresh_location(spark, "cursor")
    frames = [spark.createDataFrame(rows, ROW) for rows in waves]
    seen = []
    for epoch, (frame, bound) in enumerate(zip(frames, bounds, strict=True)):
        sink = StreamBatches(frame.schema, output, cursor, time_col="received_at",
                             flush_after=bound)
        sink.prepare(spark)
        sink(frame, epoch)
        rows = emitted_batches(spark, output, frames[0].schema).collect()
        seen.append({(r.relay, r.batch_no): r.request_ids for r in rows})
    return seen


def test_only_old_tails_are_released_also_those_of_idle_relays(spark):
    now = dt.datetime.now(dt.timezone.utc)
    old = now - dt.timedelta(hours=2)
    soon = now + dt.timedelta(hours=2)
    waves = [[("busy", 1, old), ("busy", 2, old), ("busy", 3, old), ("busy", 4, soon),
              ("idle", 5, soon), ("late", 6, old)],
             [("busy", 7, soon), ("late", 8, soon)]]
    first, second = _emitted(spark, waves, ["1 hour", "1 hour"])
    assert first == {("busy", 0): [1, 2, 3], ("late", 0): [6]}
    assert second == first

    waves = [[("idle", 1, old), ("busy", 2, soon)], [("busy", 3, soon)]]
    assert _emitted(spark, waves, [None, "1 hour"]) == [{}, {("idle", 0): [1]}]


def test_tails_wait_without_a_bound(spark):
    old = dt.datetime(2020, 1, 1)
    waves = [[("a", 1, old), ("a", 2, old)], [("b", 3, old)], [("a", 4, old), ("a", 5, old)]]
    assert _emitted(spark, waves, [None] * 3) == [{}, {}, {("a", 0): [1, 2, 4]}]
