"""Per-file compliance counts and the metric records built from them.

A metric row is ``(filename, compliant_count, non_compliant_count,
timestamp)``: the counts of one file so far, stamped with processing time.
Counts come from partial aggregates (map-side combine), so a file holding a
large share of the rows costs one small partial row per task, not a hot
reducer.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowguard.operators.compliance import SUBNET_WHITELIST, subnet_compliant
from flowguard.operators.ordering import running_totals

# Relative standard deviation asked of the distinct-count sketches.
SKETCH_RSD = 0.01


def compliance_counts(flows: DataFrame, whitelist: Sequence[str] = SUBNET_WHITELIST,
                      file_col: str = "filename") -> DataFrame:
    """Compliant and non-compliant row counts per file.

    Every row counts, re-read copies included, so the two counts of a file
    sum to its row count.
    """
    ok = subnet_compliant(whitelist)
    return flows.groupBy(F.col(file_col).alias("filename")).agg(
        F.count_if(ok).alias("compliant_count"),
        F.count_if(~ok).alias("non_compliant_count"))


def running_compliance_counts(flows: DataFrame, whitelist: Sequence[str] = SUBNET_WHITELIST,
                              order_col: str = "seq", keep_flag: bool = False) -> DataFrame:
    """For every row, its file's counts over rows up to and including it in
    ``order_col`` order.  The last row of a file equals ``compliance_counts``.
    ``keep_flag`` also keeps ``_ok``, whether the row itself was compliant."""
    ok = subnet_compliant(whitelist)
    staged = flows.select(order_col, "filename", ok.alias("_ok"))
    out = running_totals(staged, ["filename"], order_col,
                         {"compliant_count": F.col("_ok").cast("int"),
                          "non_compliant_count": (~F.col("_ok")).cast("int")})
    return out.select(order_col, "filename", "compliant_count", "non_compliant_count",
                      *(["_ok"] if keep_flag else []))


def daily_compliance_summary(flows: DataFrame,
                             whitelist: Sequence[str] = SUBNET_WHITELIST) -> DataFrame:
    """Per calendar day of ``start_time`` (session time zone; UTC in jobs):
    flows, compliant and non-compliant counts, and the bytes of non-compliant
    flows (NULL when none has bytes)."""
    ok = subnet_compliant(whitelist)
    return flows.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(ok).alias("compliant_count"),
        F.count_if(~ok).alias("non_compliant_count"),
        F.sum(F.when(~ok, F.col("bytes"))).alias("non_compliant_bytes"))


def noncompliant_traffic_by_subnet(flows: DataFrame,
                                   whitelist: Sequence[str] = SUBNET_WHITELIST) -> DataFrame:
    """For non-compliant flows, per subnet value as stored: flows, total bytes
    and packets, and the number of distinct source addresses."""
    bad = flows.filter(~subnet_compliant(whitelist))
    return bad.groupBy("subnet").agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum("bytes").alias("bytes"),
        F.sum(F.col("packets").cast("bigint")).alias("packets"),
        F.countDistinct("src_ip").alias("sources"))


def noncompliant_flows_by_protocol(flows: DataFrame,
                                   whitelist: Sequence[str] = SUBNET_WHITELIST) -> DataFrame:
    """Per protocol value as stored (NULL is its own group): all flows,
    non-compliant flows and their bytes, to spot services that bypass the
    subnet whitelist.  The aggregate combines map-side, so a protocol that
    carries most of the traffic costs one partial row per task."""
    ok = subnet_compliant(whitelist)
    return flows.groupBy("protocol").agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_if(~ok).alias("non_compliant_flows"),
        F.sum(F.when(~ok, F.col("bytes"))).alias("non_compliant_bytes"))


def top_noncompliant_sources(flows: DataFrame, n: int = 10,
                             whitelist: Sequence[str] = SUBNET_WHITELIST) -> DataFrame:
    """The ``n`` source addresses with the most non-compliant flows, ties by
    address; ranks from 1.  The per-address aggregate combines map-side and
    the top-n is a bounded ordered take."""
    bad = flows.filter(~subnet_compliant(whitelist) & F.col("src_ip").isNotNull())
    per_source = bad.groupBy("src_ip").agg(F.count(F.lit(1)).alias("flows"),
                                           F.sum("bytes").alias("bytes"))
    top = per_source.orderBy(F.col("flows").desc(), F.col("src_ip").asc()).limit(n)
    w = Window.orderBy(F.col("flows").desc(), F.col("src_ip").asc())
    return top.select(F.row_number().over(w).alias("rank"), "src_ip", "flows", "bytes")


def approx_unlisted_sources_per_file(flows: DataFrame,
                                     whitelist: Sequence[str] = SUBNET_WHITELIST,
                                     rsd: float = SKETCH_RSD) -> DataFrame:
    """Per file with non-compliant flows: their exact count and a HyperLogLog
    estimate of their distinct source addresses."""
    bad = flows.filter(~subnet_compliant(whitelist))
    return bad.groupBy("filename").agg(
        F.count(F.lit(1)).alias("flows"),
        F.approx_count_distinct("src_ip", rsd).alias("sources_estimate"))


def approx_distinct_destinations_per_subnet(flows: DataFrame,
                                            rsd: float = SKETCH_RSD) -> DataFrame:
    """Per subnet value as stored: exact flows and an estimate of distinct
    destination addresses."""
    return flows.groupBy("subnet").agg(
        F.count(F.lit(1)).alias("flows"),
        F.approx_count_distinct("dst_ip", rsd).alias("destinations_estimate"))


def approx_bytes_quantiles_by_subnet(flows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per subnet value: rows with bytes, and approximate median and 99th
    percentile of bytes (values of the group, rank error about n/accuracy)."""
    with_bytes = flows.filter(F.col("bytes").isNotNull())
    q = F.percentile_approx("bytes", [0.5, 0.99], accuracy)
    return (with_bytes.groupBy("subnet")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("subnet", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")))


def stamp_metrics(counts: DataFrame, now: datetime | None = None) -> DataFrame:
    """Metric records: counts stamped with processing time.

    ``current_timestamp()`` is fixed for a whole query or micro-batch, so all
    rows of one run share it; pass ``now`` to pin it.  It is never an event
    time.
    """
    ts = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return counts.select("filename", "compliant_count", "non_compliant_count",
                         ts.alias("timestamp"))


def metrics_to_json(metrics: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each metric as a JSON object with the timestamp in epoch milliseconds;
    NULL columns are written as JSON null."""
    body = F.struct("filename", "compliant_count", "non_compliant_count",
                    F.unix_millis("timestamp").alias("timestamp"))
    return metrics.select(*keep, F.to_json(body, {"ignoreNullFields": "false"}).alias("json"))


def metric_order_key() -> Column:
    """Sort key of a file's metric rows: epoch, total (NULL as 0), processing
    time, then the two counts with NULL first.  Explicit not-null flags make
    the NULL placement independent of struct ordering rules."""
    c, n = F.col("compliant_count"), F.col("non_compliant_count")
    total = F.coalesce(c, F.lit(0)) + F.coalesce(n, F.lit(0))
    return F.struct(F.col("epoch_id").alias("k1"), total.alias("k2"),
                    F.col("timestamp").alias("k3"), c.isNotNull().alias("k4"),
                    c.alias("k5"), n.isNotNull().alias("k6"), n.alias("k7"))


def latest_metrics_per_file(metrics: DataFrame) -> DataFrame:
    """The current counts per file: its last metric row in ``metric_order_key``
    order.  ``max_by`` aggregates partially, so a file with many epochs does
    not land whole in one task; repeated rows change nothing."""
    row = F.struct("epoch_id", "compliant_count", "non_compliant_count", "timestamp")
    latest = (metrics.filter(F.col("filename").isNotNull())
              .groupBy("filename").agg(F.max_by(row, metric_order_key()).alias("_r")))
    return latest.select("filename", "_r.epoch_id", "_r.compliant_count",
                         "_r.non_compliant_count", "_r.timestamp")


def merge_metrics(stored: DataFrame, counts: DataFrame, epoch_id: Column | int,
                  now: datetime | None = None) -> DataFrame:
    """Merge fresh per-file ``counts`` into the latest stored metrics; the result
    has the columns of ``stored``, so it can be merged into again.

    A file with fresh counts takes them with ``epoch_id`` and the processing
    time (see ``stamp_metrics``).  A file only stored keeps its row, and so does
    one that already has these counts under this epoch.
    """
    columns = ["epoch_id", "compliant_count", "non_compliant_count", "timestamp"]
    epoch = epoch_id if isinstance(epoch_id, Column) else F.lit(epoch_id)
    time = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    fresh = counts.select("filename", F.struct(
        epoch.cast("bigint").alias("epoch_id"), "compliant_count", "non_compliant_count",
        time.alias("timestamp")).alias("_new"))
    latest = latest_metrics_per_file(stored).select("filename", F.struct(*columns).alias("_old"))
    known = F.lit(True)
    for name in columns[:3]:
        known = known & F.col(f"_new.{name}").eqNullSafe(F.col(f"_old.{name}"))
    row = F.when(F.col("_new").isNull() | known, F.col("_old")).otherwise(F.col("_new"))
    merged = fresh.join(latest, "filename", "full_outer").select("filename", row.alias("_row"))
    return merged.select("filename", "_row.*")
