"""The sources with the most non-compliant flows over a stream, in bounded state.

Each day of flow start has one mergeable frequency sketch, so a stream with any
number of addresses keeps a few hundred kilobytes a day, and any span of days
can be asked for afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flowguard.operators.compliance import SUBNET_WHITELIST, subnet_compliant
from flowguard.streaming import epochs as E
from flowguard.streaming.runner import configure

TRACKED = 10_000
# A sketch counts an address too high or too low by at most this share of all flows, over TRACKED.
ERROR_FACTOR = 3.5

DAYS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("flows", T.LongType()),
    T.StructField("sketch", T.StructType([
        T.StructField("sketch", T.BinaryType()),
        T.StructField("maxItemsTracked", T.IntegerType()),
        T.StructField("itemDataType", T.StringType()),
        T.StructField("itemDataTypeDDL", T.StringType())])),
])


class FrequentViolators:
    """``foreachBatch`` sink for flows with ``start_time``, ``src_ip`` and ``subnet``.

    A micro-batch writes the sketches of the days it has flows of, each merged
    with the day's earlier one.  Flows without a source address are left out;
    those without a start time share a sketch of their own.
    """

    def __init__(self, location: str, whitelist: Sequence[str] = SUBNET_WHITELIST):
        self.location, self.whitelist = location, list(whitelist)

    def prepare(self, spark: SparkSession) -> None:
        E.ensure_table(spark, self.location, DAYS)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark, values = batch.sparkSession, ["flows", "sketch"]
        if not E.committed(spark, self.location, DAYS, epoch_id):
            bad = batch.where(~subnet_compliant(self.whitelist) & F.col("src_ip").isNotNull())
            fresh = bad.groupBy(F.to_date("start_time").alias("day")).agg(
                F.count(F.lit(1)).alias("flows"),
                F.expr(f"approx_top_k_accumulate(src_ip, {TRACKED})").alias("sketch"))
            earlier = E.latest_before(spark, self.location, DAYS, ["day"], values, epoch_id)
            both = (fresh.withColumn("_fresh", F.lit(True))
                    .unionByName(earlier.withColumn("_fresh", F.lit(False))))
            merged = both.groupBy("day").agg(
                F.sum("flows").alias("flows"),
                F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"),
                F.bool_or("_fresh").alias("_fresh"))
            E.write_epoch(merged.where("_fresh").drop("_fresh"), self.location, epoch_id)
        E.snapshot_if_due(spark, self.location, DAYS, ["day"], values, epoch_id)

    def top(self, spark: SparkSession, n: int = 10, since: date | None = None) -> DataFrame:
        """The ``n`` sources with the most non-compliant flows, from day ``since`` on if given.

        ``flows`` is off by at most ``max_error``, and exact while a day has no more than
        about ``TRACKED`` sources.  Every source with more flows than ``max_error`` is counted.
        """
        days = E.latest(spark, self.location, DAYS, ["day"], ["flows", "sketch"])
        if since is not None:
            days = days.where(F.col("day") >= F.lit(since))
        merged = days.groupBy(F.lit(1)).agg(
            F.ceil(F.sum("flows") * ERROR_FACTOR / TRACKED).alias("max_error"),
            F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"))
        found = F.expr(f"approx_top_k_estimate(sketch, {TRACKED})")
        ordered = F.array_sort(F.transform(found, lambda s: F.struct(
            (-s["count"]).alias("less"), s["item"].alias("src_ip"))))
        ranked = merged.select("max_error", F.posexplode(F.slice(ordered, 1, n)).alias("pos", "s"))
        return ranked.select((F.col("pos") + 1).alias("rank"), "s.src_ip",
                             (-F.col("s.less")).alias("flows"), "max_error")


def frequent_violators_job(flows: DataFrame, sink: FrequentViolators, checkpoint: str,
                           name: str = "frequent_violators", backfill: bool = True) -> StreamingQuery:
    """Feed a stream of flow records into ``sink``."""
    sink.prepare(flows.sparkSession)
    staged = flows.select("start_time", "src_ip", "subnet")
    return configure(staged.writeStream.foreachBatch(sink), name, checkpoint, backfill).start()
