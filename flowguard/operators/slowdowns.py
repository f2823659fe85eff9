"""Since when collectors have been answering more slowly (CUSUM change points)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowguard.operators.forwarding import ATTEMPT_TIMEOUT_MS
from flowguard.operators.ordering import running_totals

SAME_INSTANT = 1000  # readings of an endpoint that may share an instant
HOUR = 3_600_000_000 * SAME_INSTANT


def collector_slowdowns(collectors: DataFrame, timings: DataFrame, timeout_ms: int = ATTEMPT_TIMEOUT_MS) -> DataFrame:
    """For each endpoint with readings, the place in time at which the earlier readings were
    the most below its overall mean, and the means before and after it.

    Readings longer than ``timeout_ms`` count as that long, and missing or negative ones
    not at all.  An endpoint that was never faster before has no ``slower_since``.
    Sums run hour by hour, so a busy endpoint is no single task's work.
    """
    at_once = Window.partitionBy("endpoint_id", "measured_at").orderBy("timing_id")
    readings = (timings.where("duration_ms >= 0").select(
        "endpoint_id", "measured_at", F.least("duration_ms", F.lit(timeout_ms)).alias("ms"),
        (F.unix_micros("measured_at") * SAME_INSTANT + F.row_number().over(at_once)).alias("at")))
    summed = running_totals(readings, ["endpoint_id"], "at", {"n": F.lit(1), "sum": F.col("ms")}, HOUR, with_totals=True)
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    # Products of counts and sums can pass 64 bits.
    earlier = summed.withColumns({"n": F.col("n") - 1, "sum": F.col("sum") - F.col("ms")})
    weight = exact("n") * exact("sum_total") - exact("n_total") * exact("sum")
    change = F.struct(weight.alias("weight"), (-F.col("at")).alias("earliest"), "measured_at", "n", "sum")
    found = earlier.groupBy("endpoint_id", "n_total", "sum_total").agg(F.max(change).alias("c"))
    slower = F.col("c.weight") > 0
    return (collectors.select("endpoint_id", F.col("url").alias("endpoint")).join(found, "endpoint_id")
            .select("endpoint_id", "endpoint", F.when(slower, F.col("c.measured_at")).alias("slower_since"),
                    F.when(slower, F.col("c.sum") / F.col("c.n")).otherwise(F.col("sum_total") / F.col("n_total")).alias("before_ms"),
                    F.when(slower, (F.col("sum_total") - F.col("c.sum")) / (F.col("n_total") - F.col("c.n"))).alias("after_ms")))
