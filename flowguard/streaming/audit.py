"""An audit of the counters that a stream keeps in its checkpoint.

The counters per file live in Spark's state store, the metric rows that users see
in a table, and both should agree with a recount of the flows.  A difference shows
lost or doubled flows, or metrics that were never written.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.operators.compliance import SUBNET_WHITELIST
from flowguard.operators.metrics import compliance_counts
from flowguard.streaming.counters import COUNT_COLUMNS


def stored_counters(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """``filename`` and both counts from the state of ``stream_compliance_counts``, after
    micro-batch ``batch_id`` or the last one.  Spark keeps the states of the last 100 by default."""
    reader = spark.read.format("statestore")
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    # Spark names both counters alike; a cast tells them apart by position.
    counters = F.col("value").cast(", ".join(f"{c}: bigint" for c in COUNT_COLUMNS).join(("struct<", ">")))
    return reader.load(checkpoint).select("key.filename", counters.alias("_v")).select("filename", "_v.*")


def audit_counters(stored: DataFrame, reported: DataFrame, flows: DataFrame,
                   whitelist: Sequence[str] = SUBNET_WHITELIST) -> DataFrame:
    """One row per file with its counts in the ``stored`` state, as ``reported`` in the
    metrics, and ``counted`` again from ``flows``, the rows the stream has read.  A side that
    doesn't know a file has nulls.  ``agrees`` tells whether all three are the same."""
    sides = {"stored": stored, "reported": reported, "counted": compliance_counts(flows, whitelist)}
    rows = reduce(DataFrame.unionByName, [side.select("filename", *COUNT_COLUMNS, F.lit(name).alias("_side"))
                                          for name, side in sides.items()])
    audit = rows.groupBy("filename").agg(*[
        F.max(F.when(F.col("_side") == name, F.col(c))).alias(f"{name}_{c}")
        for name in sides for c in COUNT_COLUMNS])
    same = [F.col(f"stored_{c}").eqNullSafe(F.col(f"{name}_{c}"))
            for name in ("reported", "counted") for c in COUNT_COLUMNS]
    return audit.withColumn("agrees", reduce(lambda a, b: a & b, same))
