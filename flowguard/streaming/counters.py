"""Never-expiring compliance counters per file over a stream of flows.

Three forms:

* ``stream_compliance_counts``: Spark's own streaming aggregation.  The two
  counters per file live in the checkpointed state store; each trigger in
  ``update`` mode emits one row per file whose counts changed.  The partial
  aggregate runs before the shuffle, so a file holding a large share of a
  micro-batch costs one partial row per task.
* ``PerRecordCounts``: one metric per incoming record (and, optionally, the
  add / retract messages a per-record metric stream emits).  Running counts
  inside a micro-batch come from the skew-safe ``running_totals``; the
  counts of earlier micro-batches come from the sink's own state table.
* ``AccumulatedCounts``: counters kept after a stream-stream join, where
  Spark's aggregation cannot follow the join in ``update`` mode.  Per-file
  counts of the micro-batch are added to the latest stored ones.

The metric rows are stamped with processing time and written one epoch
partition per micro-batch (see ``flowguard.streaming.epochs``), so a
replayed micro-batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowguard.operators.changelog import running_changelog
from flowguard.operators.compliance import SUBNET_WHITELIST, subnet_compliant
from flowguard.operators.metrics import running_compliance_counts
from flowguard.streaming import epochs as E

COUNTS = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("compliant_count", T.LongType()),
    T.StructField("non_compliant_count", T.LongType()),
])

COUNT_COLUMNS = ["compliant_count", "non_compliant_count"]

METRICS = T.StructType(list(COUNTS.fields) + [T.StructField("timestamp", T.TimestampType())])

PER_RECORD = T.StructType([T.StructField("seq", T.LongType())] + list(COUNTS.fields))

CHANGELOG = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("is_add", T.BooleanType()),
    T.StructField("compliant_count", T.LongType()),
    T.StructField("non_compliant_count", T.LongType()),
])

FILE_CHANGELOG = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("is_add", T.BooleanType()),
    T.StructField("compliant_count", T.LongType()),
    T.StructField("non_compliant_count", T.LongType()),
])


def stream_compliance_counts(flows: DataFrame,
                             whitelist: Sequence[str] = SUBNET_WHITELIST) -> DataFrame:
    """Per-file compliant and non-compliant counts over a stream; run it in
    ``update`` mode.  There is no watermark, so no row is ever late and the
    counters never expire."""
    ok = subnet_compliant(whitelist)
    return flows.groupBy("filename").agg(F.count_if(ok).alias("compliant_count"),
                                         F.count_if(~ok).alias("non_compliant_count"))


def latest_counts(spark: SparkSession, location: str, schema: T.StructType = METRICS,
                  before: int | None = None) -> DataFrame:
    """The latest stored counts per file, optionally from epochs before
    ``before`` only (then starting from the newest snapshot below it)."""
    if before is not None:
        return E.latest_before(spark, location, schema, ["filename"], COUNT_COLUMNS, before)
    return E.latest(spark, location, schema, ["filename"], COUNT_COLUMNS)


def _snapshot(spark: SparkSession, location: str, schema: T.StructType, epoch_id: int) -> None:
    values = [name for name in schema.names if name != "filename"]
    E.snapshot_if_due(spark, location, schema, ["filename"], values, epoch_id)


class MetricsSink:
    """``foreachBatch`` sink storing metric rows, one epoch per micro-batch.

    Each row of a micro-batch (files whose counts changed) is stamped with
    the micro-batch's processing time.  ``latest_counts`` reads the current
    counts per file back.
    """

    def __init__(self, location: str):
        self.location = location

    def prepare(self, spark: SparkSession) -> None:
        E.ensure_table(spark, self.location, METRICS)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if E.committed(spark, self.location, METRICS, epoch_id):
            _snapshot(spark, self.location, METRICS, epoch_id)
            return
        stamped = batch.select("filename", "compliant_count", "non_compliant_count",
                               F.current_timestamp().alias("timestamp"))
        E.write_epoch(stamped, self.location, epoch_id)
        _snapshot(spark, self.location, METRICS, epoch_id)


def _with_prior(df: DataFrame, prior: DataFrame) -> DataFrame:
    """Join the stored counts of each file (``_pc``, ``_pn``, zero when new)."""
    side = prior.select(
        F.col("filename").alias("_pf"), F.col("compliant_count").alias("_pc"),
        F.col("non_compliant_count").alias("_pn"))
    joined = df.join(side, df["filename"].eqNullSafe(side["_pf"]), "left").drop("_pf")
    return joined.withColumns({"_pc": F.coalesce("_pc", F.lit(0)),
                               "_pn": F.coalesce("_pn", F.lit(0))})


class PerRecordCounts:
    """``foreachBatch`` sink emitting, for every record, its file's counts
    over all records up to it in ``order_col`` order.

    ``state`` keeps the latest counts per file, one epoch partition per
    micro-batch; ``counts`` receives the per-record metrics and
    ``changelog`` the add / retract messages, when given.  The state is
    written last and marks the micro-batch done.
    """

    def __init__(self, state: str, counts: str | None = None, changelog: str | None = None,
                 whitelist: Sequence[str] = SUBNET_WHITELIST, order_col: str = "seq"):
        self.state, self.counts, self.changelog = state, counts, changelog
        self.whitelist, self.order_col = list(whitelist), order_col

    def prepare(self, spark: SparkSession) -> None:
        E.ensure_table(spark, self.state, COUNTS)
        if self.counts:
            E.ensure_table(spark, self.counts, PER_RECORD)
        if self.changelog:
            E.ensure_table(spark, self.changelog, CHANGELOG)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if E.committed(spark, self.state, COUNTS, epoch_id):
            _snapshot(spark, self.state, COUNTS, epoch_id)
            return
        batch = batch.select(self.order_col, "filename", "subnet").persist()
        try:
            prior = latest_counts(spark, self.state, COUNTS, before=epoch_id)
            running = running_compliance_counts(batch, self.whitelist, self.order_col,
                                                keep_flag=True)
            total = _with_prior(running, prior).select(
                self.order_col, "filename", "_ok",
                (F.col("compliant_count") + F.col("_pc")).alias("compliant_count"),
                (F.col("non_compliant_count") + F.col("_pn")).alias("non_compliant_count"))
            if self.counts:
                E.write_epoch(total.drop("_ok"), self.counts, epoch_id)
            if self.changelog:
                E.write_epoch(running_changelog(total, self.order_col), self.changelog,
                              epoch_id)
            last = F.struct("compliant_count", "non_compliant_count")
            per_file = (total.groupBy("filename")
                        .agg(F.max_by(last, F.col(self.order_col)).alias("_r"))
                        .select("filename", "_r.compliant_count", "_r.non_compliant_count"))
            E.write_epoch(per_file, self.state, epoch_id)
        finally:
            batch.unpersist()
        _snapshot(spark, self.state, COUNTS, epoch_id)


class AccumulatedCounts:
    """``foreachBatch`` sink adding each micro-batch's per-file counts to the
    latest stored ones and storing the new totals as metric rows.

    The batch carries ``filename`` and a boolean ``ok_col``.  The metrics
    table is also the counters' state.  With ``changelog``, every changed
    file also gets a retract of its previous counts (when it had any) and an
    add of the new ones.  With ``expire_after``, such as ``"30 days"``, a file
    that got no flow for so long starts from zero again.
    """

    def __init__(self, metrics: str, changelog: str | None = None, ok_col: str = "compliant",
                 expire_after: str | None = None):
        self.metrics, self.changelog, self.ok_col = metrics, changelog, ok_col
        self.expire_after = expire_after

    def prepare(self, spark: SparkSession) -> None:
        E.ensure_table(spark, self.metrics, METRICS)
        if self.changelog:
            E.ensure_table(spark, self.changelog, FILE_CHANGELOG)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if E.committed(spark, self.metrics, METRICS, epoch_id):
            _snapshot(spark, self.metrics, METRICS, epoch_id)
            return
        ok = F.col(self.ok_col)
        fresh = batch.groupBy("filename").agg(F.count_if(ok).alias("_c"),
                                              F.count_if(~ok).alias("_n"))
        prior = E.latest_before(spark, self.metrics, METRICS, ["filename"],
                                [*COUNT_COLUMNS, "timestamp"], epoch_id)
        counted = F.lit(True)
        if self.expire_after:
            idle_since = F.current_timestamp() - F.expr(f"INTERVAL {self.expire_after}")
            counted = F.col("timestamp") >= idle_since
        side = prior.select(F.col("filename").alias("_pf"), F.lit(True).alias("_known"),
                            counted.alias("_counted"),
                            F.col("compliant_count").alias("_pc"),
                            F.col("non_compliant_count").alias("_pn"))
        merged = (fresh.join(side, fresh["filename"].eqNullSafe(side["_pf"]), "left")
                  .withColumns({
                      "compliant_count": F.when(F.col("_counted"), F.col("_pc")).otherwise(0)
                      + F.col("_c"),
                      "non_compliant_count": F.when(F.col("_counted"), F.col("_pn")).otherwise(0)
                      + F.col("_n")})
                  .persist())
        try:
            if self.changelog:
                add = F.struct(F.lit(True).alias("is_add"), F.col("compliant_count").alias("c"),
                               F.col("non_compliant_count").alias("n"))
                retract = F.struct(F.lit(False).alias("is_add"), F.col("_pc").alias("c"),
                                   F.col("_pn").alias("n"))
                msgs = F.when(F.col("_known").isNull(), F.array(add)).otherwise(
                    F.array(retract, add))
                E.write_epoch(merged.select("filename", F.explode(msgs).alias("_m")).select(
                    "filename", "_m.is_add", F.col("_m.c").alias("compliant_count"),
                    F.col("_m.n").alias("non_compliant_count")), self.changelog, epoch_id)
            stamped = merged.select("filename", "compliant_count", "non_compliant_count",
                                    F.current_timestamp().alias("timestamp"))
            E.write_epoch(stamped, self.metrics, epoch_id)
        finally:
            merged.unpersist()
        _snapshot(spark, self.metrics, METRICS, epoch_id)
