"""Relay batches that wait for a limited time only.

A batch is released when it is full, or when its first event has waited for the time
limit, whichever comes first.  Time is that of the events, so a replay and a backfill
release the same batches.  It moves on with the events of all relays, so a quiet
relay's batch needs no new event of its own.  A row without ``request_id`` is a tick:
it only tells the time, for when all relays are quiet.

The open batch and its deadline are in Spark's state store, at most ``size - 1``
events per relay.  Which event opens a batch depends on all events before it, so one
task follows each relay; micro-batches bound what it gets at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from flowguard.operators import forwarding as W
from flowguard.sources.events import decode_events
from flowguard.streaming import epochs as E
from flowguard.streaming.relay import RECEIPTS, BatchDelivery
from flowguard.streaming.runner import configure, state_with_timers

TIME_LIMIT_S = 600
LATENESS = "1 second"  # how far events may be out of order between micro-batches

EMITTED = "relay string, request_id long, text string, batch_no long, slot int, released long"
SLOTS = T.StructType([
    T.StructField("relay", T.StringType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("batch_no", T.LongType()),
    T.StructField("slot", T.IntegerType()),
    T.StructField("released_at", T.TimestampType()),
])


class TimedBatches(StatefulProcessor):
    """Cuts the events of one relay into batches.  Times are in microseconds."""

    def __init__(self, size: int, limit: int | None):
        self.size, self.limit = size, limit

    def init(self, handle) -> None:
        self.handle = handle
        self.number = handle.getValueState("next_batch", "batch_no long")
        self.waiting = handle.getListState("waiting", "at long, request_id long, text string")

    def held(self) -> tuple[int, list[tuple]]:
        number = self.number.get()[0] if self.number.exists() else 0
        return number, [tuple(w) for w in self.waiting.get()] if self.waiting.exists() else []

    def keep(self, number: int, waiting: list[tuple]) -> None:
        self.number.update((number,))
        self.waiting.clear()
        if waiting:
            self.waiting.put(waiting)
            if self.limit is not None:
                self.handle.registerTimer(-(-(waiting[0][0] + self.limit) // 1000))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        number, waiting = self.held()
        for event in sorted((r.at, r.request_id, r.text) for r in rows if r.request_id is not None):
            if waiting and self.limit is not None and event[0] >= waiting[0][0] + self.limit:
                yield from released(key[0], number, waiting, waiting[0][0] + self.limit)
                number, waiting = number + 1, []
            waiting.append(event)
            if len(waiting) == self.size:
                yield from released(key[0], number, waiting, event[0])
                number, waiting = number + 1, []
        self.keep(number, waiting)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        number, waiting = self.held()
        # The timer of a batch that was filled in time finds a later one, or none.
        if waiting and waiting[0][0] + self.limit <= 1000 * expiredTimerInfo.getExpiryTimeInMs():
            yield from released(key[0], number, waiting, waiting[0][0] + self.limit)
            self.keep(number + 1, [])

    def close(self) -> None:
        pass


def released(relay: str, number: int, events: list[tuple], at: int) -> Iterator[Row]:
    for slot, (_, request_id, text) in enumerate(events):
        yield Row(relay=relay, request_id=request_id, text=text, batch_no=number, slot=slot, released=at)


def timed_relay_job(bodies: DataFrame, location: str, checkpoint: str,
                    deliver: Callable[[DataFrame], DataFrame], limit_s: int | None = TIME_LIMIT_S,
                    size: int = W.BATCH_SIZE, name: str = "timed_relay", backfill: bool = True) -> StreamingQuery:
    """Relay a stream of request ``bodies``, ascending in ``received_at``, in batches of
    ``size`` that wait for ``limit_s`` seconds at most; without a limit a short batch
    keeps waiting.  ``deliver`` is as for ``flowguard.streaming.relay.relay_job``; batches,
    receipts and dead letters are kept below ``location``."""
    spark = bodies.sparkSession
    table = f"{location}/batches"
    E.ensure_table(spark, table, SLOTS)
    delivery = BatchDelivery(location, W.concat_payload, deliver, time_col="released_at")
    delivery.prepare(spark)

    def send(batch: DataFrame, epoch_id: int) -> None:
        slots = batch.withColumn("released_at", F.timestamp_micros("released"))
        E.write_epoch(slots.select(*SLOTS.names), table, epoch_id)
        delivery(E.read_epochs(spark, table, SLOTS).where(F.col(E.EPOCH) == epoch_id), epoch_id)

    timed = bodies.withWatermark("received_at", LATENESS)
    events = (decode_events(timed, keep=["relay", "request_id", "received_at"])
              .select("relay", "request_id", F.unix_micros("received_at").alias("at"), W.envelope_json().alias("text")))
    batches = events.groupBy("relay").transformWithState(
        TimedBatches(size, None if limit_s is None else 1_000_000 * limit_s), EMITTED, "Append", "EventTime")
    with state_with_timers(spark):
        return configure(batches.writeStream.outputMode("append").foreachBatch(send), name, checkpoint, backfill).start()


def released_batches(spark: SparkSession, location: str) -> DataFrame:
    """One row per batch that the relay at ``location`` released, with its answer."""
    slots = E.read_epochs(spark, f"{location}/batches", SLOTS)
    batches = slots.groupBy("relay", "batch_no").agg(
        F.min_by("request_id", "slot").alias("first_request_id"), F.count(F.lit(1)).cast("int").alias("events"),
        F.max("released_at").alias("released_at"))
    receipts = E.read_epochs(spark, f"{location}/receipts", RECEIPTS)
    return batches.join(receipts.select("relay", "batch_no", "endpoint", "status"), ["relay", "batch_no"])
