"""The event relays as streams: events are buffered into full batches, each
batch is delivered once, and receipts and dead letters are kept.

The batches of a micro-batch are delivered between being stored and being
marked as done.  Receipts are written first and read back, so a restart that
finds them sends nothing again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flowguard.operators import forwarding as W
from flowguard.sinks import http as H
from flowguard.sources.events import decode_events
from flowguard.streaming import epochs as E
from flowguard.streaming.batching import StreamBatches
from flowguard.streaming.runner import configure

BATCH = [T.StructField("relay", T.StringType()), T.StructField("batch_no", T.LongType())]
RECEIPTS = T.StructType([
    *BATCH,
    T.StructField("first_request_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("response_body", T.StringType()),
    T.StructField("delivered", T.BooleanType()),
])
EVENTS = T.StructType([
    T.StructField("relay", T.StringType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])
DEAD_LETTERS = T.StructType([*BATCH, T.StructField("status", T.IntegerType()),
                             T.StructField("payload", T.StringType())])


class BatchDelivery:
    """Delivers the full batches of one micro-batch.

    ``deliver`` takes batches (``relay``, ``batch_no``, ``batch_time``,
    ``payload``) and returns a receipt for each.  ``payload`` joins the texts
    of a batch.  ``time_col`` of its last event is the batch's time.  Tables are
    written below ``location``.
    """

    def __init__(self, location: str, payload: Callable[[Column], Column],
                 deliver: Callable[[DataFrame], DataFrame], time_col: str = "received_at"):
        self.time_col = time_col
        self.receipts, self.dead_letters = f"{location}/receipts", f"{location}/dead_letters"
        self.payload, self.deliver = payload, deliver

    def prepare(self, spark: SparkSession) -> None:
        E.ensure_table(spark, self.receipts, RECEIPTS)
        E.ensure_table(spark, self.dead_letters, DEAD_LETTERS)

    def __call__(self, slots: DataFrame, epoch_id: int) -> None:
        spark = slots.sparkSession
        batches = (W.batch_summaries(slots, {"texts": F.col("text")}, time_col=self.time_col)
                   .withColumn("payload", self.payload(F.col("texts"))))
        if not E.committed(spark, self.receipts, RECEIPTS, epoch_id):
            receipts = self.deliver(batches.select("relay", "batch_no", "batch_time", "payload"))
            first = batches.select("relay", "batch_no", "first_request_id")
            E.write_epoch(receipts.join(first, ["relay", "batch_no"]).select(*RECEIPTS.names),
                          self.receipts, epoch_id)
        stored = E.read_epochs(spark, self.receipts, RECEIPTS).where(F.col(E.EPOCH) == epoch_id)
        E.write_epoch(W.dead_letters(batches, stored), self.dead_letters, epoch_id)


def judged_by_health(endpoints: DataFrame, health: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Delivery judged by what each endpoint answered at the time of a batch."""

    def deliver(batches: DataFrame) -> DataFrame:
        ranked = W.order_endpoints(batches.select("relay", "batch_no", "batch_time"), endpoints)
        return W.receipts_from_attempts(W.judge_attempts(ranked, health))

    return deliver


def posted(endpoints: DataFrame, **options) -> Callable[[DataFrame], DataFrame]:
    """Delivery by posts from the executors to ``endpoints``, in each batch's own order.
    ``options`` are those of ``deliver_with_failover``."""

    def deliver(batches: DataFrame) -> DataFrame:
        ranked = W.order_endpoints(batches.select("relay", "batch_no"), endpoints)
        return H.deliver_with_failover(H.failover_requests(batches, ranked), **options)

    return deliver


def event_batches(location: str, **options) -> StreamBatches:
    """The sink that keeps a relay's batches and pending events below ``location``."""
    return StreamBatches(EVENTS, f"{location}/batches", f"{location}/pending",
                         time_col="received_at", **options)


def relay_job(bodies: DataFrame, location: str, checkpoint: str,
              deliver: Callable[[DataFrame], DataFrame], envelopes: bool = True,
              flush_after: str | None = None, name: str = "relay",
              backfill: bool = True) -> StreamingQuery:
    """Relay a stream of request ``bodies`` in batches of three.

    Events that do not fill a batch yet wait below ``location`` across
    restarts.  With ``envelopes`` a payload is the envelopes of its events
    without separators, else the events as a JSON array.  ``deliver`` sends the
    batches: :func:`posted` to collectors, or :func:`judged_by_health`.
    """
    text = W.envelope_json() if envelopes else F.col("event_json")
    events = (decode_events(bodies, keep=["relay", "request_id", "received_at"])
              .select("relay", "request_id", "received_at", text.alias("text")))
    delivery = BatchDelivery(location, W.concat_payload if envelopes else W.array_payload, deliver)
    sink = event_batches(location, flush_after=flush_after, on_full=delivery)
    sink.prepare(bodies.sparkSession)
    writer = events.writeStream.outputMode("append").foreachBatch(sink)
    return configure(writer, name, checkpoint, backfill).start()


def event_states(spark: SparkSession, location: str) -> DataFrame:
    """What became of each event that the relay at ``location`` took in.

    ``state`` is ``pending`` while its batch is not full, then ``delivered`` or
    ``undelivered``; the events of a batch share its ``endpoint`` and ``status``.
    """
    sink = event_batches(location)
    sent = E.read_epochs(spark, sink.output, sink.emitted_schema)
    receipts = E.read_epochs(spark, f"{location}/receipts", RECEIPTS)
    answered = sent.select("request_id", "relay", "batch_no").join(
        receipts.select("relay", "batch_no", "delivered", "endpoint", "status"),
        ["relay", "batch_no"])
    state = F.when(F.col("delivered"), "delivered").otherwise("undelivered")
    pending = sink.pending_events(spark)
    return answered.select("request_id", "relay", "batch_no", state.alias("state"), "endpoint",
                           "status").unionByName(
        pending.select("request_id", "relay", "batch_no", F.lit("pending").alias("state"),
                       F.lit(None).cast("string").alias("endpoint"),
                       F.lit(None).cast("int").alias("status")))
