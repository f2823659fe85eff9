"""Starting named, checkpointed streaming queries.

Every job runs under a query name and a checkpoint location, so a restart
with the same checkpoint resumes where the last run stopped.  ``backfill``
runs the query with ``availableNow``: it processes everything present when
it starts, in as many micro-batches as the source limits allow, and stops;
otherwise the query keeps running with the given processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_with_timers(spark: SparkSession) -> Iterator[None]:
    """Queries started within use the state store that timers need; others keep theirs."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def configure(writer: DataStreamWriter, name: str, checkpoint: str, backfill: bool = True,
              processing_time: str | None = None) -> DataStreamWriter:
    writer = writer.queryName(name).option("checkpointLocation", checkpoint)
    if backfill:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def run_to_completion(query: StreamingQuery) -> StreamingQuery:
    """Wait for a backfill query to stop; raise if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query
