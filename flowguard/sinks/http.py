"""Posting event batches to collector endpoints from the executors.

Each input row is one batch: its shard columns, ``batch_no``, the
``payload`` text and ``endpoints``, the urls to try in order.  The posts run
inside ``mapInPandas``, so the executors that hold the batches send them
and nothing passes through the driver.  Every partition keeps one
transport, and every post carries the batch id as an idempotency key,
because a retried task sends its batches again.

Failover rule: a timeout or transport error moves on to the next url, and
so does a status in ``retry_statuses``.  Any other HTTP answer, even a
non-200 one, ends the search.  When every url fails, the receipt has
status 500 and the last error text.  ``delivered`` is true only for 200.

The bearer token is read on the executors from an environment variable, so
it appears in no column and no plan.
"""

from __future__ import annotations

import os
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from http.client import HTTPException

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowguard.operators.forwarding import batch_key

# status, response body; raises OSError (timeouts included) or HTTPException when
# no proper answer came.
Transport = Callable[[str, bytes, dict, float], tuple[int, str]]

EVENT_TIME = "Event-Time"  # header with the time of the batch, in microseconds since 1970
NO_ANSWER_STATUS = 500
DEFAULT_TIMEOUT = 10.0


class UrllibTransport:
    """Plain HTTPS posts with certificate checks, one opener per partition."""

    def __init__(self) -> None:
        self.opener = urllib.request.build_opener()

    def __call__(self, url: str, payload: bytes, headers: dict, timeout: float) -> tuple[int, str]:
        request = urllib.request.Request(url, data=payload, headers=headers, method="POST")
        try:
            with self.opener.open(request, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as answer:
            return answer.code, answer.read().decode("utf-8", "replace")


def endpoint_lists(ranked: DataFrame, shard_by: Sequence[str] = ("relay",)) -> DataFrame:
    """``(shard, batch_no, endpoints)`` from per-batch ranked endpoints
    (``rank``, ``url``); a group holds one row per endpoint of the pool."""
    ordered = F.array_sort(F.collect_list(F.struct("rank", "url")))
    return (ranked.groupBy(*shard_by, "batch_no")
            .agg(F.transform(ordered, lambda e: e["url"]).alias("endpoints")))


def receipt_schema(batches: DataFrame, shard_by: Sequence[str]) -> T.StructType:
    fields = [batches.schema[c] for c in shard_by]
    return T.StructType(fields + [
        T.StructField("batch_no", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("response_body", T.StringType()),
        T.StructField("delivered", T.BooleanType()),
    ])


def deliver_with_failover(batches: DataFrame, shard_by: Sequence[str] = ("relay",),
                          token_env: str | None = "COLLECTOR_TOKEN", scheme: str = "Bearer",
                          timeout: float = DEFAULT_TIMEOUT,
                          retry_statuses: Sequence[int] = (),
                          transport: Callable[[], Transport] = UrllibTransport) -> DataFrame:
    """One receipt per batch row, posted from the executors.

    ``transport`` builds the sender once per partition.  With a single url
    per batch this is the simple relay: one attempt, and its answer or the
    error text with status 500.  If batches have a ``batch_time``, it is sent too.
    """
    timed = "batch_time" in batches.columns
    keys = list(shard_by)
    retry = frozenset(int(s) for s in retry_statuses)
    schema = receipt_schema(batches, keys)

    def post_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = transport()
        token = os.environ.get(token_env) if token_env else None
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False):
                rec = row._asdict()
                headers = {"Content-Type": "application/json", "Idempotency-Key": rec["batch_key"]}
                if timed:
                    headers[EVENT_TIME] = str(rec["event_time"])
                if token:
                    headers["Authorization"] = f"{scheme} {token}"
                payload = (rec["payload"] or "").encode("utf-8")
                urls = list(rec["endpoints"]) if rec["endpoints"] is not None else []
                endpoint, status, body, attempts = None, NO_ANSWER_STATUS, None, 0
                for url in urls:
                    attempts += 1
                    try:
                        code, text = send(url, payload, headers, timeout)
                    except (OSError, HTTPException) as error:
                        endpoint, status, body = None, NO_ANSWER_STATUS, str(error)
                        continue
                    endpoint, status, body = url, int(code), text
                    if status not in retry:
                        break
                out.append({**{k: rec[k] for k in keys}, "batch_no": rec["batch_no"],
                            "endpoint": endpoint, "attempts": attempts, "status": status,
                            "response_body": body, "delivered": status == 200})
            yield pd.DataFrame(out, columns=schema.fieldNames())

    rows = batches.select(*keys, F.col("batch_no").cast("bigint").alias("batch_no"),
                          "payload", "endpoints", batch_key(keys).alias("batch_key"),
                          *([F.unix_micros("batch_time").alias("event_time")] if timed else []))
    return rows.mapInPandas(post_partition, schema)


def failover_requests(batches: DataFrame, ranked: DataFrame,
                      shard_by: Sequence[str] = ("relay",)) -> DataFrame:
    """Batches (shard, ``batch_no``, ``payload``) with their endpoint list."""
    return batches.join(endpoint_lists(ranked, shard_by), [*shard_by, "batch_no"])


def single_endpoint_requests(batches: DataFrame, url: str) -> DataFrame:
    """Batches with the one collector of the simple relay."""
    return batches.withColumn("endpoints", F.array(F.lit(url)))

