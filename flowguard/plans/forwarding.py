"""Reports and jobs of the event relays over the stored request bodies.

Bodies are decoded once into VARIANT events, numbered into batches of three
per relay in ``request_id`` order, and judged against the collector pool.
Delivery outcomes come from ``collector_health``, the log of what each
endpoint answered over time; ``flowguard.sinks.http`` holds the form that
posts to live endpoints from the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowguard import tables
from flowguard.operators import forwarding as W
from flowguard.operators import slowdowns
from flowguard.sinks import http as H
from flowguard.session import fresh_location, use_utc
from flowguard.sinks.tables import read_table, write_table
from flowguard.sources.events import decode_events as decode
from flowguard.streaming import epochs as E

FAILOVER_POOL = "failover"
SIMPLE_POOL = "simple"


def events(spark: SparkSession, folder: str) -> DataFrame:
    """Request bodies with their decoded ``event``; the body text is dropped."""
    use_utc(spark)
    bodies = tables.load(spark, folder, "event_bodies")
    return decode(bodies, keep=["request_id", "relay", "received_at"])


def decode_events(spark: SparkSession, folder: str) -> DataFrame:
    return events(spark, folder).select("request_id", "relay", "event")


def wrap_events(spark: SparkSession, folder: str) -> DataFrame:
    return W.wrap_events(events(spark, folder)).select("request_id", "event", "index",
                                                       "sourcetype")


def envelope_json(spark: SparkSession, folder: str) -> DataFrame:
    return events(spark, folder).select("request_id", W.envelope_json().alias("envelope"))


def _slots(df: DataFrame) -> DataFrame:
    return df.select("request_id", "relay", "batch_no", "slot")


def assign_batches(spark: SparkSession, folder: str) -> DataFrame:
    return _slots(W.assign_batches(events(spark, folder)))


def assign_batches_unsharded(spark: SparkSession, folder: str) -> DataFrame:
    return _slots(W.assign_batches(events(spark, folder), shard_by=()))


def assign_batches_flush(spark: SparkSession, folder: str) -> DataFrame:
    return _slots(W.assign_batches(events(spark, folder), flush=True))


def withheld_events(spark: SparkSession, folder: str) -> DataFrame:
    return W.withheld_events(events(spark, folder)).select("request_id", "relay", "position")


def full_batches(spark: SparkSession, folder: str, **items: Column) -> DataFrame:
    """One row per full batch: first request, batch time and, per entry of
    ``items``, the array of that expression in slot order."""
    return W.batch_summaries(W.assign_batches(events(spark, folder)), items)


def batch_payloads(spark: SparkSession, folder: str, pool: str) -> DataFrame:
    """Full batches with the ``payload`` that the collectors of ``pool`` take:
    envelopes without separators for failover, else a JSON array of events."""
    if pool == FAILOVER_POOL:
        batches, payload = full_batches(spark, folder, texts=W.envelope_json()), W.concat_payload
    else:
        batches, payload = full_batches(spark, folder, texts=F.col("event_json")), W.array_payload
    return batches.withColumn("payload", payload(F.col("texts"))).drop("texts")


def concat_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return batch_payloads(spark, folder, FAILOVER_POOL).select("relay", "batch_no", "payload")


def array_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return batch_payloads(spark, folder, SIMPLE_POOL).select("relay", "batch_no", "payload")


def _pool(spark: SparkSession, folder: str, pool: str) -> DataFrame:
    return W.pool_endpoints(tables.load(spark, folder, "collectors"), pool)


def _ranked(spark: SparkSession, folder: str, batches: DataFrame,
            pool: str = FAILOVER_POOL) -> DataFrame:
    return W.order_endpoints(batches, _pool(spark, folder, pool))


def order_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    batches = W.assign_batches(events(spark, folder)).filter(F.col("slot") == 0)
    ranked = _ranked(spark, folder, batches.select("relay", "batch_no"))
    return ranked.select("relay", "batch_no", F.col("rank").cast("int").alias("rank"),
                         "endpoint_id", "url")


def _attempts(spark: SparkSession, folder: str, batches: DataFrame,
              pool: str = FAILOVER_POOL) -> DataFrame:
    ranked = _ranked(spark, folder, batches.select("relay", "batch_no", "batch_time"), pool)
    health = tables.load(spark, folder, "collector_health")
    return W.judge_attempts(ranked, health)


def delivery_attempt_log(spark: SparkSession, folder: str) -> DataFrame:
    attempts = _attempts(spark, folder, full_batches(spark, folder))
    return attempts.select("relay", "batch_no", "attempt", F.col("url").alias("endpoint"),
                           "outcome", "status", "response_body")


def collector_load(spark: SparkSession, folder: str) -> DataFrame:
    batches = full_batches(spark, folder).select("relay", "batch_no", "batch_time")
    ranked = _ranked(spark, folder, batches)
    health = tables.load(spark, folder, "collector_health")
    receipts = W.receipts_from_attempts(W.judge_attempts(ranked, health))
    return W.collector_load(ranked, receipts, _pool(spark, folder, FAILOVER_POOL))


def failover_wait_times(spark: SparkSession, folder: str) -> DataFrame:
    """Waiting time of each full batch in its failover order, beside the best possible."""
    batches = full_batches(spark, folder).select("relay", "batch_no", "batch_time")
    return W.failover_waits(_ranked(spark, folder, batches),
                            tables.load(spark, folder, "collector_health"),
                            tables.load(spark, folder, "collector_timings"))


def collector_slowdowns(spark: SparkSession, folder: str) -> DataFrame:
    """Since when each collector has been answering more slowly."""
    use_utc(spark)
    return slowdowns.collector_slowdowns(tables.load(spark, folder, "collectors"),
                                         tables.load(spark, folder, "collector_timings"))


def event_decode_report(spark: SparkSession, folder: str) -> DataFrame:
    per_relay = events(spark, folder).groupBy("relay").agg(
        F.count(F.lit(1)).alias("bodies"), F.count_if(F.col("event").isNull()).alias("null_events"))
    size = W.BATCH_SIZE
    return per_relay.select(
        "relay", "bodies", "null_events",
        F.expr(f"bodies div {size}").alias("full_batches"),
        F.expr(f"bodies % {size}").alias("withheld"))


RECEIPT_COLUMNS = ["relay", "batch_no", "first_request_id", "endpoint", "attempts",
                   "status", "response_body", "delivered"]


def _deliver(spark: SparkSession, folder: str, pool: str) -> str:
    """Write every full batch of ``pool`` with its payload, judge it, then write
    the receipts and, from them, the dead letters.  Returns the folder of the
    tables ``batches``, ``receipts`` and ``dead_letters``."""
    run = fresh_location(spark, f"relay-{pool}")
    batches = read_table(spark, write_table(batch_payloads(spark, folder, pool), f"{run}/batches"))
    receipts = W.receipts_from_attempts(_attempts(spark, folder, batches, pool))
    receipts = receipts.join(batches.select("relay", "batch_no", "first_request_id"),
                             ["relay", "batch_no"])
    receipts_at = write_table(receipts.select(*RECEIPT_COLUMNS), f"{run}/receipts")
    write_table(W.dead_letters(batches, read_table(spark, receipts_at)), f"{run}/dead_letters")
    return run


def forward_events_failover_job(spark: SparkSession, folder: str) -> DataFrame:
    """Failover relay: envelopes, batches of three, payload without
    separators, endpoints in per-batch order; receipts and dead letters are
    written as tables and the receipts are returned."""
    return read_table(spark, f"{_deliver(spark, folder, FAILOVER_POOL)}/receipts")


def forward_events_simple_job(spark: SparkSession, folder: str) -> DataFrame:
    """Simple relay: bare events as a JSON array, one collector, one attempt."""
    return read_table(spark, f"{_deliver(spark, folder, SIMPLE_POOL)}/receipts")


def dead_letter_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Undelivered batches of the failover relay, read from its dead-letter
    table."""
    return read_table(spark, f"{_deliver(spark, folder, FAILOVER_POOL)}/dead_letters")


RESENT = T.StructType([
    T.StructField("relay", T.StringType()),
    T.StructField("batch_no", T.LongType()),
    T.StructField("idempotency_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("resends", T.LongType()),
])


def resend_dead_letters(letters: DataFrame, endpoints: DataFrame, health: DataFrame,
                        location: str, run_id: int = 0) -> DataFrame:
    """Send dead letters again until accepted and keep what was delivered at ``location``.

    ``letters`` has ``relay``, ``batch_no``, ``batch_time`` and ``payload``, which is
    sent unchanged under the batch's first idempotency key.  Batches that an
    earlier run delivered are left out; repeating a ``run_id`` repeats its result.
    Returns the deliveries of all runs; other letters stay where they are.
    """
    spark = letters.sparkSession
    E.ensure_table(spark, location, RESENT)
    done = E.read_before(spark, location, RESENT, run_id).select("relay", "batch_no")
    waiting = letters.join(done, ["relay", "batch_no"], "left_anti")
    sent = W.resend_hourly(waiting, endpoints, health).where("delivered_at IS NOT NULL")
    E.write_epoch(sent.withColumn("idempotency_key", W.batch_key()).select(*RESENT.names),
                  location, run_id)
    return E.read_epochs(spark, location, RESENT)


def resend_dead_letters_job(spark: SparkSession, folder: str) -> DataFrame:
    """When and where each undelivered batch of the failover relay arrived in the end."""
    run = _deliver(spark, folder, FAILOVER_POOL)
    dead = read_table(spark, f"{run}/dead_letters")
    times = read_table(spark, f"{run}/batches").select("relay", "batch_no", "batch_time")
    resent = resend_dead_letters(dead.join(times, ["relay", "batch_no"]),
                                 _pool(spark, folder, FAILOVER_POOL),
                                 tables.load(spark, folder, "collector_health"), f"{run}/resent")
    return dead.join(resent, ["relay", "batch_no"], "left").select(
        "relay", "batch_no", F.col("status").alias("first_status"), "delivered_at", "endpoint",
        "resends")

def forward_events_live(spark: SparkSession, folder: str, pool: str = FAILOVER_POOL,
                        transport=H.UrllibTransport, token_env: str | None = "COLLECTOR_TOKEN",
                        scheme: str = "Bearer", timeout: float = H.DEFAULT_TIMEOUT) -> DataFrame:
    """Post every full batch to the collectors of ``pool`` and record what
    they answered.

    The failover pool gets envelope payloads and tries its urls in each
    batch's own order; the simple pool gets JSON-array payloads.  The
    receipts are written once (posting happens in that one write), and the
    dead letters are taken from the stored receipts, so nothing is posted
    twice by a later read.  ``scheme`` is the authorization scheme that this
    relay's collectors expect.  Returns the stored receipts.
    """
    run = fresh_location(spark, f"live-{pool}")
    batches = read_table(spark, write_table(batch_payloads(spark, folder, pool), f"{run}/batches"))
    ranked = _ranked(spark, folder, batches.select("relay", "batch_no"), pool)
    requests = H.failover_requests(batches.select("relay", "batch_no", "payload"), ranked)
    receipts = H.deliver_with_failover(requests, token_env=token_env, scheme=scheme,
                                       timeout=timeout, transport=transport)
    stored = read_table(spark, write_table(receipts, f"{run}/receipts"))
    write_table(W.dead_letters(batches, stored), f"{run}/dead_letters")
    return stored
