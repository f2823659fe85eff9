"""Compliance counters per file that end when the file falls idle.

Time is taken from the rows, not the clock, so a stream that is read again gives
the same periods.  Every row needs a time, and rows must arrive in time order
between micro-batches; within one, any order will do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flowguard.operators.compliance import SUBNET_WHITELIST, subnet_compliant
from flowguard.operators.periods import period_starts, slot_start
from flowguard.streaming import epochs as E
from flowguard.streaming.runner import configure

PERIODS = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("first_landed_at", T.TimestampType()),
    T.StructField("last_landed_at", T.TimestampType()),
    T.StructField("compliant_count", T.LongType()),
    T.StructField("non_compliant_count", T.LongType()),
])
TOTALS = [F.min, F.max, F.sum, F.sum]
COUNTING = "last_landed_at IS NOT NULL"  # not so in the mark of an idle file


def _combined(rows: DataFrame, *keys: str, **more: Column) -> DataFrame:
    values = PERIODS.names[1:]
    return rows.groupBy(*keys).agg(*[f(name).alias(name) for f, name in zip(TOTALS, values)],
                                   *[column.alias(name) for name, column in more.items()])


class PeriodCounts:
    """``foreachBatch`` sink for rows with ``filename``, ``landed_at`` and ``compliant``.

    ``open`` below ``location`` holds the counters that may still grow, at most one
    per file, and is the only state read back.  A micro-batch writes those that
    changed.  Once no row can extend a period any more it moves to ``closed``, and a
    row without times marks the file as idle.  Without ``idle_limit`` none does.
    """

    def __init__(self, location: str, idle_limit: str | None = None):
        self.open, self.closed = f"{location}/open", f"{location}/closed"
        self.idle_limit = idle_limit

    def prepare(self, spark: SparkSession) -> None:
        E.ensure_table(spark, self.open, PERIODS)
        E.ensure_table(spark, self.closed, PERIODS)

    def _still_open(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        state = (spark, self.open, PERIODS, ["filename"], PERIODS.names[1:])
        rows = E.latest(*state) if before is None else E.latest_before(*state, before)
        return rows.where(COUNTING)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if not E.committed(spark, self.open, PERIODS, epoch_id):
            self._add(batch, epoch_id)
        E.snapshot_if_due(spark, self.open, PERIODS, ["filename"], PERIODS.names[1:], epoch_id,
                          keep=COUNTING)

    def _add(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        # Rows of a slot no longer than the limit always share a period.
        slot = slot_start("landed_at", self.idle_limit or "1 day")
        rows = batch.select(
            "filename", slot.alias("_slot"), F.col("landed_at").alias("first_landed_at"),
            F.col("landed_at").alias("last_landed_at"),
            F.col("compliant").cast("bigint").alias("compliant_count"),
            (~F.col("compliant")).cast("bigint").alias("non_compliant_count"))
        spans = (_combined(rows, "filename", "_slot").drop("_slot").withColumn("_changed", F.lit(True))
                 .unionByName(self._still_open(spark, epoch_id).withColumn("_changed", F.lit(False))))
        periods = period_starts(spans, ["filename"], "first_landed_at", "last_landed_at",
                                self.idle_limit)
        merged = (_combined(periods, "filename", "period_start", changed=F.bool_or("_changed"))
                  .select(*PERIODS.names, "changed").persist())
        try:
            idle = F.lit(False)
            if self.idle_limit:
                newest = merged.agg(F.max("last_landed_at")).first()[0]
                idle = F.col("last_landed_at") < F.lit(newest) - F.expr(
                    f"INTERVAL {self.idle_limit}")
            E.write_epoch(merged.where(idle).drop("changed"), self.closed, epoch_id)
            # A file's periods lie further apart than the limit, so at most one isn't idle.
            counting = F.max(F.when(~idle, F.struct(*PERIODS.names[1:])))
            files = merged.groupBy("filename").agg(
                counting.alias("_r"), F.bool_or(F.col("changed") | idle).alias("_write"))
            E.write_epoch(files.where("_write").select("filename", "_r.*"), self.open, epoch_id)
        finally:
            merged.unpersist()

    def periods(self, spark: SparkSession) -> DataFrame:
        """Every counting period so far, closed or open."""
        closed = E.read_epochs(spark, self.closed, PERIODS).select(*PERIODS.names)
        return closed.unionByName(self._still_open(spark))


def period_counts_job(flows: DataFrame, sink: PeriodCounts, checkpoint: str,
                      whitelist: Sequence[str] = SUBNET_WHITELIST, name: str = "period_counts",
                      backfill: bool = True) -> StreamingQuery:
    """Count a stream of flows (``filename``, ``landed_at``, ``subnet``) into ``sink``."""
    sink.prepare(flows.sparkSession)
    staged = flows.select("filename", "landed_at", subnet_compliant(whitelist).alias("compliant"))
    return configure(staged.writeStream.foreachBatch(sink), name, checkpoint, backfill).start()
