"""Event forwarding: envelopes, count-based batches, payloads, endpoint order
and failover judged against what each collector answered.

Batches are numbered per shard (one relay process per shard) in arrival
order.  Positions come from ``sequence_numbers``, which splits a busy shard
into order ranges, so no shard is ever processed by a single task.  Each
later step works on groups of one batch (three rows) or one batch and its
endpoints (five rows).
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowguard.operators.ordering import sequence_numbers
from flowguard.operators.periods import with_latest_reading

# Routing fields the collectors expect in each envelope.
ENVELOPE_INDEX = "main"
ENVELOPE_SOURCETYPE = "generic_single_line"
# Events per outbound request.
BATCH_SIZE = 3
# Status reported for a batch that no collector answered.
NO_ANSWER_STATUS = 500
# How long one attempt may take.
ATTEMPT_TIMEOUT_MS = 10_000


def wrap_events(df: DataFrame, index: str = ENVELOPE_INDEX,
                sourcetype: str = ENVELOPE_SOURCETYPE) -> DataFrame:
    """Add the envelope's constant routing fields beside ``event``."""
    return df.withColumns({"index": F.lit(index), "sourcetype": F.lit(sourcetype)})


def envelope_json(index: str = ENVELOPE_INDEX, sourcetype: str = ENVELOPE_SOURCETYPE,
                  event_json: str = "event_json") -> Column:
    """The envelope of an event, given as JSON text, as JSON text itself.  The
    event is copied as it is, so its numbers keep every digit."""
    routing = json.dumps({"index": index, "sourcetype": sourcetype})[1:]
    return F.concat(F.lit('{"event":'), F.col(event_json), F.lit(f", {routing}"))


def assign_batches(df: DataFrame, shard_by: Sequence[str] = ("relay",),
                   order_col: str = "request_id", size: int = BATCH_SIZE,
                   flush: bool = False) -> DataFrame:
    """Add ``batch_no`` and ``slot``: the k-th row of a shard (from 0, in
    ``order_col`` order) is slot k mod size of batch k div size.

    Only full batches are kept unless ``flush``, which also releases each
    shard's short tail.  ``_full`` tells whether a row's batch is full.
    An empty ``shard_by`` numbers all rows as one sequence.
    """
    keys = list(shard_by)
    seq = sequence_numbers(df, keys, order_col, "_k", with_totals=True)
    out = seq.select(
        "*", F.expr(f"_k div {int(size)}").alias("batch_no"),
        F.expr(f"cast(_k % {int(size)} as int)").alias("slot"))
    out = out.withColumn("_full", (F.col("batch_no") + 1) * size <= F.col("_k_total"))
    if not flush:
        out = out.filter(F.col("_full"))
    return out.drop("_k", "_k_total")


def withheld_events(df: DataFrame, shard_by: Sequence[str] = ("relay",),
                    order_col: str = "request_id", size: int = BATCH_SIZE) -> DataFrame:
    """Rows of each shard's short last batch, with ``position`` = slot."""
    out = assign_batches(df, shard_by, order_col, size, flush=True)
    return out.filter(~F.col("_full")).withColumnRenamed("slot", "position").drop("_full")


def _field_of(name: str):
    return lambda s: s[name]


def batch_summaries(batched: DataFrame, items: dict[str, Column],
                    shard_by: Sequence[str] = ("relay",), order_col: str = "request_id",
                    time_col: str | None = "received_at") -> DataFrame:
    """One row per batch: ``first_<order_col>`` (slot 0), ``batch_time``
    (``time_col`` of the last slot), ``<order_col>s`` in slot order and, per
    entry of ``items``, the array of that expression in slot order."""
    fields = [F.col("slot").alias("slot"), F.col(order_col).alias("_o")]
    if time_col:
        fields.append(F.col(time_col).alias("_t"))
    fields += [e.alias(name) for name, e in items.items()]
    grouped = (batched.groupBy(*shard_by, "batch_no")
               .agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("_slots")))
    out = [*shard_by, "batch_no",
           F.col("_slots")[0]["_o"].alias(f"first_{order_col}"),
           F.transform("_slots", lambda s: s["_o"]).alias(f"{order_col}s")]
    if time_col:
        out.append(F.element_at("_slots", -1)["_t"].alias("batch_time"))
    out += [F.transform("_slots", _field_of(name)).alias(name) for name in items]
    return grouped.select(*out)


def concat_payload(json_array: Column) -> Column:
    """Envelope JSON texts joined with nothing between them."""
    return F.array_join(json_array, "")


def array_payload(json_array: Column) -> Column:
    """Event JSON texts as one JSON array."""
    return F.concat(F.lit("["), F.array_join(json_array, ","), F.lit("]"))


def batch_key(shard_by: Sequence[str] = ("relay",)) -> Column:
    """``shard:batch_no``, by which a collector recognises a batch sent twice."""
    return F.concat_ws(":", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in shard_by],
                       F.col("batch_no").cast("string"))


def pool_endpoints(collectors: DataFrame, pool: str) -> DataFrame:
    """``(endpoint_id, url)`` of one collector pool."""
    return collectors.filter(F.col("pool") == pool).select("endpoint_id", "url")


def order_endpoints(batches: DataFrame, endpoints: DataFrame,
                    shard_by: Sequence[str] = ("relay",), seed: str | None = None) -> DataFrame:
    """Every batch with each endpoint of the pool, ranked from 1 by ascending
    lowercase hex MD5 of ``shard:batch_no:url`` (``seed:`` in front when
    given).  The order is random-looking, differs per batch and is
    reproducible.

    The pool is a configuration table; it is attached to each batch as one array,
    so batches are neither shuffled nor joined.
    """
    pool = endpoints.agg(F.collect_list(F.struct("url", "endpoint_id"))).scalar()
    parts = ([F.lit(seed)] if seed is not None else []) + [F.col(c).cast("string")
                                                            for c in shard_by]
    parts.append(F.col("batch_no").cast("string"))

    def with_hash(endpoint: Column) -> Column:
        return F.struct(F.md5(F.concat_ws(":", *parts, endpoint["url"])).alias("_h"),
                        endpoint["url"].alias("url"), endpoint["endpoint_id"].alias("endpoint_id"))

    ordered = F.array_sort(F.transform("_pool", with_hash))
    ranked = batches.withColumn("_pool", pool).select(
        *batches.columns, F.posexplode(ordered).alias("_pos", "_e"))
    return ranked.select(*batches.columns, "_e.endpoint_id", "_e.url",
                         (F.col("_pos") + 1).alias("rank"))


def _health_lookup(ranked: DataFrame, health: DataFrame, time_col: str) -> DataFrame:
    """The health window of each ranked endpoint at its batch time.  Windows are
    spread over the days they cover, so this is an equi-join on endpoint and day
    plus the range test."""
    h = health.select(F.col("endpoint_id").alias("_he"), F.col("valid_from").alias("_hf"),
                      F.col("valid_to").alias("_ht"), F.col("outcome").alias("_outcome"),
                      F.col("status").alias("_status"),
                      F.col("response_body").alias("_body"))
    h = h.withColumn("_hd", F.explode(F.sequence(F.to_date("_hf"), F.to_date("_ht"))))
    r = ranked.withColumn("_rd", F.to_date(F.col(time_col)))
    cond = ((r["endpoint_id"] == h["_he"]) & (r["_rd"] == h["_hd"])
            & (h["_hf"] <= F.col(time_col)) & (F.col(time_col) < h["_ht"]))
    return r.join(h, cond, "left").drop("_rd", "_hd")


def judge_attempts(ranked: DataFrame, health: DataFrame, shard_by: Sequence[str] = ("relay",),
                   time_col: str = "batch_time") -> DataFrame:
    """The attempts a failover relay makes for each batch, judged by what
    each endpoint answered at the batch time.

    Endpoints are tried in ``rank`` order.  The health window of the
    endpoint containing the batch time decides: 'response' ends the search,
    any other outcome or no window ('refused') moves on.  One row per
    attempt: ``attempt`` (= rank), ``endpoint_id``, ``url``, ``outcome``,
    ``status``, ``response_body``.
    """
    judged = _health_lookup(ranked, health, time_col)
    judged = judged.withColumn("outcome", F.coalesce(F.col("_outcome"), F.lit("refused")))
    per_batch = Window.partitionBy(*shard_by, "batch_no")
    stop = F.min(F.when(F.col("outcome") == "response", F.col("rank"))).over(per_batch)
    kept = judged.withColumn("_stop", stop).filter(
        F.col("_stop").isNull() | (F.col("rank") <= F.col("_stop")))
    return kept.select(
        *shard_by, "batch_no", F.col("rank").cast("int").alias("attempt"), "endpoint_id", "url",
        "outcome", F.col("_status").alias("status"), F.col("_body").alias("response_body"))


def failover_waits(ranked: DataFrame, health: DataFrame, timings: DataFrame,
                   shard_by: Sequence[str] = ("relay",), time_col: str = "batch_time",
                   timeout_ms: int = ATTEMPT_TIMEOUT_MS) -> DataFrame:
    """How long each batch waits until an endpoint answers, trying them by ``rank``.

    An endpoint answers if its health window says so and its latest timed
    request took less than ``timeout_ms``; without a timing it answers at once.
    ``fastest_ms`` is what the quickest answering endpoint would have taken.
    """
    usable = timings.where(F.col("duration_ms") >= 0)
    timed = with_latest_reading(ranked, usable, "endpoint_id", time_col, "measured_at",
                                "timing_id", "duration_ms")
    judged = _health_lookup(timed.fillna(0, ["duration_ms"]), health, time_col)
    answers = F.coalesce(F.col("_outcome") == "response", F.lit(False)) & (
        F.col("duration_ms") < timeout_ms)
    cost = F.when(F.col("_outcome") == "timeout", timeout_ms).otherwise(
        F.least("duration_ms", F.lit(timeout_ms)))
    per_batch = Window.partitionBy(*shard_by, "batch_no")
    tried = judged.select(*shard_by, "batch_no", "rank", "url", "duration_ms",
                          answers.alias("_answers"), cost.alias("_cost"))
    tried = tried.withColumn("_stop", F.min(F.when(F.col("_answers"), F.col("rank"))).over(per_batch))
    made = F.col("_stop").isNull() | (F.col("rank") <= F.col("_stop"))
    return tried.groupBy(*shard_by, "batch_no").agg(
        F.count_if(made).cast("int").alias("attempts"),
        F.max(F.when(F.col("rank") == F.col("_stop"), F.col("url"))).alias("endpoint"),
        F.sum(F.when(made, F.col("_cost"))).alias("wait_ms"),
        F.min(F.when(F.col("_answers"), F.col("duration_ms"))).alias("fastest_ms"))


def receipts_from_attempts(attempts: DataFrame,
                           shard_by: Sequence[str] = ("relay",)) -> DataFrame:
    """One receipt per batch from its attempts: the endpoint that answered,
    attempts made, status and body (500 and no body when none answered) and
    ``delivered`` (status 200)."""
    last = F.struct("url", "outcome", "status", "response_body")
    per_batch = attempts.groupBy(*shard_by, "batch_no").agg(
        F.max_by(last, "attempt").alias("_last"),
        F.max("attempt").cast("int").alias("attempts"))
    answered = F.col("_last.outcome") == "response"
    status = F.when(answered, F.col("_last.status")).otherwise(F.lit(NO_ANSWER_STATUS))
    return per_batch.select(
        *shard_by, "batch_no",
        F.when(answered, F.col("_last.url")).alias("endpoint"),
        "attempts",
        status.alias("status"),
        F.when(answered, F.col("_last.response_body")).alias("response_body"),
        F.coalesce(status == 200, F.lit(False)).alias("delivered"))


def dead_letters(batches: DataFrame, receipts: DataFrame,
                 shard_by: Sequence[str] = ("relay",)) -> DataFrame:
    """Undelivered batches with their ``status`` and ``payload``."""
    keys = [*shard_by, "batch_no"]
    return (receipts.where("not delivered").select(*keys, "status")
            .join(batches.select(*keys, "payload"), keys))


def resend_hourly(letters: DataFrame, endpoints: DataFrame, health: DataFrame,
                  shard_by: Sequence[str] = ("relay",), time_col: str = "batch_time") -> DataFrame:
    """Send undelivered batches again at every full hour until one is accepted.

    Adds ``delivered_at``, the accepting ``endpoint`` and ``resends``, the hours at
    which the batch was sent; all NULL where no hour in the health log delivers.
    What an hour brings depends only on the order of the endpoints, so it is
    worked out once for each order, and batches look up their first hour.
    """
    keys = [*shard_by, "batch_no"]
    hour = F.expr("INTERVAL 1 HOUR")
    place = F.struct("rank", "endpoint_id", "url")
    orders = (order_endpoints(letters.select(*keys), endpoints, shard_by).groupBy(*keys)
              .agg(F.array_sort(F.collect_list(place)).alias("_order")))
    waiting = letters.join(orders, keys).withColumn(
        "_first", F.date_trunc("hour", time_col) + hour)

    begin = F.date_trunc("hour", F.col("valid_from") - F.expr("INTERVAL 1 MICROSECOND")) + hour
    hours = F.when(begin < F.col("valid_to"), F.sequence(
        begin, F.greatest(begin, F.col("valid_to") - F.expr("INTERVAL 1 MICROSECOND")), hour))
    answers = (health.where("outcome = 'response'")
               .select("endpoint_id", "status", F.explode(hours).alias("delivered_at")))
    per_order = Window.partitionBy("_order").orderBy("delivered_at")
    accepted = (waiting.groupBy("_order").agg(F.min("_first").alias("_since"))
                .select("_order", "_since", F.inline("_order"))
                .join(answers, "endpoint_id").groupBy("_order", "_since", "delivered_at")
                .agg(F.min_by(F.struct("status", "url"), "rank").alias("_answer"))
                .where("_answer.status = 200")
                .withColumn("_after", F.lag("delivered_at").over(per_order) + hour))
    since = F.least(F.coalesce("_after", "_since"), F.col("delivered_at"))
    outcome = accepted.select("_order", "delivered_at", F.col("_answer.url").alias("endpoint"),
                              F.explode(F.sequence(since, F.col("delivered_at"), hour))
                              .alias("_first"))
    sent = F.expr("(unix_seconds(delivered_at) - unix_seconds(_first)) div 3600 + 1")
    return (waiting.join(outcome, ["_order", "_first"], "left")
            .select(*letters.columns, "delivered_at", "endpoint", sent.alias("resends")))


def collector_load(ranked: DataFrame, receipts: DataFrame, endpoints: DataFrame) -> DataFrame:
    """Per pool url: batches ranking it first, batches it answered and
    batches it accepted (status 200)."""
    first = (ranked.filter(F.col("rank") == 1).groupBy(F.col("url").alias("endpoint"))
             .agg(F.count(F.lit(1)).alias("first_choice")))
    answered = (receipts.filter(F.col("endpoint").isNotNull()).groupBy("endpoint")
                .agg(F.count(F.lit(1)).alias("responses"),
                     F.count_if("delivered").alias("delivered")))
    urls = endpoints.select(F.col("url").alias("endpoint")).distinct()
    out = urls.join(first, "endpoint", "left").join(answered, "endpoint", "left")
    return out.select("endpoint", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                    for c in ("first_choice", "responses", "delivered")])
