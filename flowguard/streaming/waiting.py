"""Landed lines that wait for their file's announcement, for a limited time.

A line is released once its file is announced, and expires if that takes longer than
the limit; both leave the state.  What counts are the times in the data, whichever of
the two streams is read first: a line is decided only when no message can come any
more that would decide it otherwise.  For that, time must move on in both streams.  A
row without a path, or a message without a name, is a tick that only tells the time.

The lines of one file are dealt out over several keys, each of which gets its
announcements, so a very large file is no single task's work.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from flowguard.functions.names import base_name
from flowguard.streaming import epochs as E
from flowguard.streaming.runner import configure, state_with_timers

WAIT_LIMIT_S = 7 * 24 * 3600
FILE_PARTS = 8
LATENESS = "1 second"  # how far rows of one stream may be out of order between micro-batches

DECIDED = "object_path string, line_no int, landed long, released long, body string"
LINES = T.StructType([
    T.StructField("object_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("released_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


class WaitingLines(StatefulProcessor):
    """Decides about the lines of one part of a file.  Times are in microseconds.  Only the
    earliest announcement matters: if it is too late for a line, so are all others."""

    def __init__(self, limit: int):
        self.limit = limit

    def init(self, handle) -> None:
        self.handle = handle
        self.announced = handle.getValueState("announced", "at long")
        self.lines = handle.getListState("lines", "landed long, object_path string, line_no int, body string")

    def settle(self, lines: list[tuple], announced: int | None, seen: int) -> Iterator[Row | tuple]:
        """A row for each line that is decided, and the others as they are.  All messages
        from before ``seen`` have been read."""
        for line in lines:
            landed, path, number, body = line
            limit = landed + self.limit
            known = announced is not None and (announced <= landed or announced < seen)
            if not known and seen <= limit:
                yield line
                continue
            released = max(landed, announced) if known and announced <= limit else None
            yield Row(object_path=path, line_no=number, landed=landed, released=released, body=body)

    def decide(self, lines: list[tuple], announced: int | None, timer_values) -> tuple[list[Row], list[tuple]]:
        settled = list(self.settle(lines, announced, 1000 * timer_values.getCurrentWatermarkInMs()))
        waiting = [x for x in settled if not isinstance(x, Row)]
        if waiting:
            due = min(line[0] for line in waiting) + self.limit
            self.handle.registerTimer((due if announced is None else min(due, announced)) // 1000 + 1)
        return [x for x in settled if isinstance(x, Row)], waiting

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        before = self.announced.get()[0] if self.announced.exists() else None
        announced, lines = before, []
        for r in rows:
            if r.message:
                announced = r.at if announced is None else min(announced, r.at)
            elif r.object_path is not None:
                lines.append((r.at, r.object_path, r.line_no, r.body))
        if announced != before:
            self.announced.update((announced,))
            yield from self.review(announced, timerValues)
        decided, waiting = self.decide(lines, announced, timerValues)
        if waiting:
            self.lines.appendList(waiting)
        yield from decided

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        yield from self.review(self.announced.get()[0] if self.announced.exists() else None, timerValues)

    def review(self, announced: int | None, timer_values) -> list[Row]:
        """Decide about the lines that wait already."""
        if not self.lines.exists():
            return []
        held = [tuple(line) for line in self.lines.get()]
        decided, waiting = self.decide(held, announced, timer_values)
        if decided:
            self.lines.clear()
            if waiting:
                self.lines.put(waiting)
        return decided

    def close(self) -> None:
        pass


def bounded_wait_job(lines: DataFrame, messages: DataFrame, location: str, checkpoint: str,
                     limit_s: int = WAIT_LIMIT_S, parts: int = FILE_PARTS, name: str = "bounded_wait",
                     backfill: bool = True) -> StreamingQuery:
    """Release the stream ``lines`` (``object_path``, ``line_no``, ``landed_at``, ``body``) as
    their files are announced by ``messages``, within ``limit_s`` seconds of landing.

    Released lines are appended to the table ``released`` below ``location``, with the
    time of landing or of the announcement, whichever is later; lines that nobody
    announced in time go to ``expired``.  Each line comes once, repeated ones too.
    """
    spark = lines.sparkSession
    tables = {"released": F.col("released_at").isNotNull(), "expired": F.col("released_at").isNull()}
    for table in tables:
        E.ensure_table(spark, f"{location}/{table}", LINES)

    def append(batch: DataFrame, epoch_id: int) -> None:
        decided = batch.select("object_path", "line_no", F.timestamp_micros("landed").alias("landed_at"),
                               F.timestamp_micros("released").alias("released_at"), "body").persist()
        try:
            for table, belongs in tables.items():
                E.write_epoch(decided.where(belongs), f"{location}/{table}", epoch_id)
        finally:
            decided.unpersist()

    landed = lines.withWatermark("landed_at", LATENESS).select(
        base_name("object_path").alias("file"), F.pmod(F.xxhash64("object_path", "line_no"), F.lit(parts)).alias("part"),
        F.lit(False).alias("message"), F.unix_micros("landed_at").alias("at"), "object_path", "line_no", "body")
    announced = messages.withWatermark("timestamp", LATENESS).select(
        F.col("value").cast("string").alias("file"), F.expr(f"explode(sequence(0L, {parts - 1}L))").alias("part"),
        F.lit(True).alias("message"), F.unix_micros("timestamp").alias("at"), F.lit(None).cast("string").alias("object_path"),
        F.lit(None).cast("int").alias("line_no"), F.lit(None).cast("string").alias("body"))
    decided = landed.union(announced).groupBy("file", "part").transformWithState(
        WaitingLines(1_000_000 * limit_s), DECIDED, "Append", "EventTime")
    with state_with_timers(spark):
        return configure(decided.writeStream.outputMode("append").foreachBatch(append), name, checkpoint, backfill).start()
