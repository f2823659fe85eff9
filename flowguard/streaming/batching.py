"""Count-based batches of three over a stream of relay events.

Events of each shard (one relay process) are numbered in arrival order and
cut into batches of ``size``.  A batch is emitted as soon as it is full;
the shorter tail waits, across micro-batches and restarts, for the events
that complete it.  There is no timer: the tail is only released early when
``flush_after`` is set and its oldest event is older than the newest arrival by
more than that bound.  Every
micro-batch then looks at all shards with pending events, also those that got
none.

The sink keeps, per shard, a cursor row ``(next_batch_no, pending)`` in an
epoch table beside the checkpoint.  ``pending`` holds at most ``size - 1``
rows, so the state stays small however busy a shard is, and the numbering
inside a micro-batch uses the skew-safe ``assign_batches``, so a busy shard
is never funnelled through one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowguard.operators.forwarding import BATCH_SIZE, assign_batches
from flowguard.streaming import epochs as E


def _cursor_schema(row: T.StructType, shard_by: Sequence[str]) -> T.StructType:
    keys = [row[k] for k in shard_by]
    return T.StructType(keys + [T.StructField("next_batch_no", T.LongType()),
                                T.StructField("pending", T.ArrayType(row))])


def _emitted_schema(row: T.StructType) -> T.StructType:
    return T.StructType(list(row.fields) + [T.StructField("batch_no", T.LongType()),
                                            T.StructField("slot", T.IntegerType())])


class StreamBatches:
    """``foreachBatch`` sink emitting full batches per shard.

    ``row`` is the schema of the incoming rows (shard columns, the order
    column and any payload).  Emitted rows keep those columns and gain
    ``batch_no`` (from 0 per shard, across the whole stream) and ``slot``.
    ``flush_after`` needs ``time_col``, the arrival time.  ``on_full``, such as
    ``flowguard.streaming.relay.BatchDelivery``, gets the stored full batches of
    each micro-batch before it is marked as done.
    """

    def __init__(self, row: T.StructType, output: str, cursor: str,
                 shard_by: Sequence[str] = ("relay",), order_col: str = "request_id",
                 size: int = BATCH_SIZE, flush_after: str | None = None,
                 time_col: str | None = None,
                 on_full: Callable[[DataFrame, int], None] | None = None):
        self.row, self.output, self.cursor = row, output, cursor
        self.shard_by, self.order_col, self.size = list(shard_by), order_col, size
        self.flush_after, self.time_col = flush_after, time_col
        self.on_full = on_full
        self.cursor_schema = _cursor_schema(row, self.shard_by)
        self.emitted_schema = _emitted_schema(row)

    def prepare(self, spark: SparkSession) -> None:
        E.ensure_table(spark, self.output, self.emitted_schema)
        E.ensure_table(spark, self.cursor, self.cursor_schema)
        if self.on_full:
            self.on_full.prepare(spark)

    def _tail_released(self, rows: DataFrame) -> Column:
        """Whether the oldest event of a row's batch is older than the bound, seen
        from the newest arrival, so that a replay decides alike."""
        newest = F.lit(rows.agg(F.max(self.time_col)).first()[0])
        oldest = F.min(self.time_col).over(Window.partitionBy(*self.shard_by, "batch_no"))
        return F.coalesce(oldest < newest - F.expr(f"INTERVAL {self.flush_after}"), F.lit(False))

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        state_cols = ["next_batch_no", "pending"]
        if E.committed(spark, self.cursor, self.cursor_schema, epoch_id):
            E.snapshot_if_due(spark, self.cursor, self.cursor_schema, self.shard_by, state_cols,
                              epoch_id)
            return
        cols = [f.name for f in self.row.fields]
        arrived = batch.select(*cols)
        state = E.latest_before(spark, self.cursor, self.cursor_schema, self.shard_by,
                                state_cols, epoch_id)
        if not self.flush_after:
            shards = arrived.select(*self.shard_by).distinct()
            state = state.join(shards, self.shard_by, "left_semi")
        carried = state.select(F.explode("pending").alias("_p")).select("_p.*")
        rows = arrived.unionByName(carried)
        batched = assign_batches(rows, self.shard_by, self.order_col, self.size, flush=True)
        if self.flush_after:
            batched = batched.withColumn("_full", F.col("_full") | self._tail_released(rows))
        offsets = state.select(*self.shard_by, "next_batch_no")
        numbered = (batched.join(offsets, self.shard_by, "left")
                    .withColumn("batch_no", F.col("batch_no")
                                + F.coalesce("next_batch_no", F.lit(0)))
                    .persist())
        try:
            full = numbered.filter("_full").select(*cols, "batch_no", "slot")
            E.write_epoch(full, self.output, epoch_id)
            if self.on_full:
                written = E.read_epochs(spark, self.output, self.emitted_schema)
                self.on_full(written.where(F.col(E.EPOCH) == epoch_id), epoch_id)
            row = F.struct(*cols)
            cursor = numbered.groupBy(*self.shard_by).agg(
                F.coalesce(F.max(F.when(F.col("_full"), F.col("batch_no") + 1)),
                           F.max(F.coalesce("next_batch_no", F.lit(0))))
                .alias("next_batch_no"),
                F.array_sort(F.collect_list(F.when(~F.col("_full"), F.struct(
                    F.col(self.order_col).alias("_o"), row.alias("_r")))))
                .alias("_pending"))
            E.write_epoch(cursor.select(*self.shard_by, "next_batch_no",
                                        F.transform("_pending", lambda p: p["_r"])
                                        .alias("pending")), self.cursor, epoch_id)
        finally:
            numbered.unpersist()
        E.snapshot_if_due(spark, self.cursor, self.cursor_schema, self.shard_by, state_cols,
                          epoch_id)

    def pending_events(self, spark: SparkSession) -> DataFrame:
        """Events that wait for their batch to fill, with its ``batch_no``."""
        state = E.latest(spark, self.cursor, self.cursor_schema, self.shard_by,
                         ["next_batch_no", "pending"])
        return state.select(F.col("next_batch_no").alias("batch_no"),
                            F.explode("pending").alias("_p")).select("_p.*", "batch_no")


def emitted_batches(spark: SparkSession, output: str, row: T.StructType,
                    shard_by: Sequence[str] = ("relay",),
                    order_col: str = "request_id") -> DataFrame:
    """One row per emitted batch: shard, ``batch_no`` and the order values
    in slot order."""
    rows = E.read_epochs(spark, output, _emitted_schema(row))
    grouped = rows.groupBy(*shard_by, "batch_no").agg(
        F.array_sort(F.collect_list(F.struct("slot", F.col(order_col).alias("_o"))))
        .alias("_s"))
    return grouped.select(*shard_by, "batch_no",
                          F.transform("_s", lambda s: s["_o"]).alias(f"{order_col}s"))
