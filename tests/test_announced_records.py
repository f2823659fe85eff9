"""Records are released by the announcement of their file, in either order of arrival,
across restarts and repeated micro-batches."""

from __future__ import annotations

import pytest

from flowguard.streaming import epochs
from flowguard.streaming.announced import (MESSAGE, AnnouncedRecords, announced_records,
                                           announced_records_job)
from flowguard.streaming.runner import run_to_completion

RECORD, TOPIC = "seq long, filename string", "value binary"


@pytest.mark.parametrize("snapshot_every", [2, 32])
def test_records_follow_announcements_without_state_in_memory(spark, tmp_path, monkeypatch, snapshot_every):
    monkeypatch.setattr(epochs, "SNAPSHOT_EVERY", snapshot_every)
    flows, topic, location, checkpoint = (str(tmp_path / n) for n in ("flows", "topic", "out", "checkpoint"))

    def after(records, names):
        values = [(None if n is None else bytearray(n.encode()),) for n in names]
        spark.createDataFrame(records, RECORD).write.mode("append").parquet(flows)
        spark.createDataFrame(values, TOPIC).write.mode("append").parquet(topic)
        streams = [spark.readStream.schema(s).parquet(p) for s, p in ((RECORD, flows), (TOPIC, topic))]
        query = run_to_completion(announced_records_job(*streams, location, checkpoint))
        assert all(not progress["stateOperators"] for progress in query.recentProgress)
        return sorted(r["seq"] for r in announced_records(spark, location, streams[0].schema).collect())

    assert after([(1, "a"), (2, "b"), (3, None), (4, "c")], ["a", "a", None]) == [1]
    assert after([(5, "b"), (6, "a"), (7, "A")], ["a", "other"]) == [1, 6]
    assert after([(8, "b")], ["b", "b"]) == [1, 2, 5, 6, 8]
    assert after([(9, "other"), (10, "b")], ["b", "a"]) == [1, 2, 5, 6, 8, 9, 10]
    assert after([], ["c"]) == [1, 2, 4, 5, 6, 8, 9, 10]


def test_a_repeated_micro_batch_changes_nothing(spark, tmp_path):
    record = spark.createDataFrame([], RECORD).schema
    sink = AnnouncedRecords(str(tmp_path), record)
    sink.prepare(spark)
    batches = [[(1, "a", False), (2, "b", False)], [(None, "a", True), (3, "a", False), (3, "a", False)]]
    for epoch, rows in enumerate(batches):
        for _ in range(2):
            sink(spark.createDataFrame(rows, f"{RECORD}, {MESSAGE} boolean"), epoch)
    assert sorted(r["seq"] for r in announced_records(spark, str(tmp_path), record).collect()) == [1, 3, 3]
