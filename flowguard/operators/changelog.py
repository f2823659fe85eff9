"""Add / retract views of per-file metrics.

A changelog presents a changing value per key as messages: the first value
of a key is an add; each later, different value retracts the current one and
adds the new one.  Replaying the messages (adds minus retracts) leaves the
latest value per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowguard.operators.compliance import SUBNET_WHITELIST
from flowguard.operators.metrics import metric_order_key, running_compliance_counts


def _metric_window():
    c, n = F.col("compliant_count"), F.col("non_compliant_count")
    total = F.coalesce(c, F.lit(0)) + F.coalesce(n, F.lit(0))
    return Window.partitionBy("filename").orderBy(
        "epoch_id", total, "timestamp", c.asc_nulls_first(), n.asc_nulls_first())


def metric_changelog(metrics: DataFrame) -> DataFrame:
    """Add and retract messages for stored metric rows, per file in metric
    order.  A row repeating the current value (a replay) gives nothing; a
    changed value gives a retract of the current value, then an add, both
    tagged with the row's epoch.  ``position`` numbers a file's messages
    from 1.

    The window holds one file's metric rows, which number one or two per
    epoch in which the file changed.
    """
    w = _metric_window()
    c, n = F.col("compliant_count"), F.col("non_compliant_count")
    staged = metrics.filter(F.col("filename").isNotNull()).select(
        "filename", "epoch_id", "timestamp", c, n,
        F.lag(F.lit(True)).over(w).isNull().alias("_first"),
        F.lag(c).over(w).alias("_pc"), F.lag(n).over(w).alias("_pn"))
    same = c.eqNullSafe(F.col("_pc")) & n.eqNullSafe(F.col("_pn"))
    msgs = (F.when(F.col("_first"), F.lit(1)).when(same, F.lit(0)).otherwise(F.lit(2))
            .alias("_msgs"))
    counted = staged.select("*", msgs)
    placed = counted.filter(F.col("_msgs") > 0).select(
        "*", (F.coalesce(F.sum("_msgs").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                         F.lit(0)) + 1).alias("_start"))
    add = F.struct(F.lit(True).alias("is_add"), c.alias("c"), n.alias("n"))
    retract = F.struct(F.lit(False).alias("is_add"), F.col("_pc").alias("c"),
                       F.col("_pn").alias("n"))
    messages = F.when(F.col("_first"), F.array(add)).otherwise(F.array(retract, add))
    return placed.select("filename", "epoch_id", "_start",
                         F.posexplode(messages).alias("_i", "_m")).select(
        "filename", (F.col("_start") + F.col("_i")).cast("int").alias("position"),
        F.col("_m.is_add").alias("is_add"), "epoch_id",
        F.col("_m.c").alias("compliant_count"), F.col("_m.n").alias("non_compliant_count"))


def running_changelog(running: DataFrame, order_col: str = "seq") -> DataFrame:
    """Messages for per-record running counts: each row adds its counts and,
    unless it is its file's first, retracts the previous counts under the
    same ``order_col`` value.

    ``running`` carries ``_ok``, whether the row itself was compliant.  Each
    row raises exactly one counter by one, so the previous counts follow from
    the row and no window is needed.
    """
    c, n = F.col("compliant_count"), F.col("non_compliant_count")
    ok = F.col("_ok").cast("bigint")
    first = (c + n) == 1
    add = F.struct(F.lit(True).alias("is_add"), c.alias("c"), n.alias("n"))
    retract = F.struct(F.lit(False).alias("is_add"), (c - ok).alias("c"),
                       (n - (F.lit(1) - ok)).alias("n"))
    messages = F.when(first, F.array(add)).otherwise(F.array(add, retract))
    return running.select("filename", order_col, F.explode(messages).alias("_m")).select(
        "filename", order_col, F.col("_m.is_add").alias("is_add"),
        F.col("_m.c").alias("compliant_count"), F.col("_m.n").alias("non_compliant_count"))


def running_metric_changelog(flows: DataFrame, whitelist: Sequence[str] = SUBNET_WHITELIST,
                             order_col: str = "seq") -> DataFrame:
    """The changelog a per-record metric stream emits over ``flows``."""
    running = running_compliance_counts(flows, whitelist, order_col, keep_flag=True)
    return running_changelog(running, order_col)


def metric_count_regressions(metrics: DataFrame) -> DataFrame:
    """Files whose counts went down from one epoch to the next.

    Each (file, epoch) is reduced to its last row first (``max_by``), so the
    per-file window runs over one row per epoch.  A comparison with a NULL
    side is not a regression.
    """
    row = F.struct("compliant_count", "non_compliant_count")
    per_epoch = (metrics.filter(F.col("filename").isNotNull())
                 .groupBy("filename", "epoch_id")
                 .agg(F.max_by(row, metric_order_key()).alias("_r"))
                 .select("filename", "epoch_id", "_r.compliant_count", "_r.non_compliant_count"))
    w = Window.partitionBy("filename").orderBy("epoch_id")
    c, n = F.col("compliant_count"), F.col("non_compliant_count")
    paired = per_epoch.select(
        "filename", "epoch_id", F.lag("epoch_id").over(w).alias("prev_epoch_id"),
        c, F.lag(c).over(w).alias("prev_compliant_count"),
        n, F.lag(n).over(w).alias("prev_non_compliant_count"))
    down = (F.coalesce(c < F.col("prev_compliant_count"), F.lit(False))
            | F.coalesce(n < F.col("prev_non_compliant_count"), F.lit(False)))
    return paired.filter(F.col("prev_epoch_id").isNotNull() & down).select(
        "filename", "epoch_id", "prev_epoch_id", "compliant_count", "prev_compliant_count",
        "non_compliant_count", "prev_non_compliant_count")
