"""Tables written one micro-batch at a time, safe to replay.

A ``foreachBatch`` sink may run the same micro-batch again after a failure.
Every table written here is partitioned by ``epoch_id`` (the micro-batch
id) and each micro-batch replaces only its own partition, so a replay
leaves the table as one clean run would.  A micro-batch whose partition is
already committed is skipped outright, which also keeps processing-time
stamps unchanged.

State that a micro-batch needs from its predecessors (counters per file,
events still pending per relay) is read from partitions of *earlier*
epochs only; the current partition is never an input to itself.  So that
this read does not grow with the stream's age, every ``SNAPSHOT_EVERY``
epochs the latest value per key is also written whole to a snapshot table
beside the epochs (``<location>/_snapshots``, a folder Spark's readers of
``location`` skip).  A read then takes the newest snapshot and the few
epochs after it; without one it falls back to all earlier epochs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = "epoch_id"
SNAPSHOTS = "_snapshots"
SNAPSHOT_EVERY = 32
MAX_EPOCH = (1 << 63) - 1


def with_epoch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(EPOCH, T.LongType(), False)])


def ensure_table(spark: SparkSession, location: str, schema: T.StructType) -> None:
    """Create an empty epoch table at ``location`` unless one is there.

    Appending an empty frame creates the folder (and nothing else when it
    already exists), so readers with a declared schema find a table.  Its
    snapshot table is created the same way.
    """
    for path in (location, snapshot_location(location)):
        (spark.createDataFrame([], with_epoch(schema)).write.mode("append")
         .partitionBy(EPOCH).parquet(path))


def read_epochs(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """All committed rows of an epoch table, with ``epoch_id``.  The schema
    is declared, so no files are listed for inference."""
    return spark.read.schema(with_epoch(schema)).parquet(location)


def read_before(spark: SparkSession, location: str, schema: T.StructType,
                epoch_id: int) -> DataFrame:
    """Rows of epochs before ``epoch_id`` (partition-pruned)."""
    return read_epochs(spark, location, schema).filter(F.col(EPOCH) < epoch_id)


def committed(spark: SparkSession, location: str, schema: T.StructType,
              epoch_id: int) -> bool:
    """Whether the partition of ``epoch_id`` holds any row."""
    rows = read_epochs(spark, location, schema).filter(F.col(EPOCH) == epoch_id)
    return bool(rows.limit(1).count())


def write_epoch(df: DataFrame, location: str, epoch_id: int) -> None:
    """Replace the partition of ``epoch_id`` with ``df``'s rows.

    Dynamic partition overwrite touches only that partition; the commit
    protocol makes its files appear together, so readers never see a
    half-written epoch.
    """
    (df.withColumn(EPOCH, F.lit(epoch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(EPOCH).parquet(location))


def latest_per_key(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For each key, the value columns of its row with the highest epoch.

    ``max_by`` aggregates partially, so a key written in many epochs is
    reduced map-side before the shuffle.
    """
    packed = F.struct(*[F.col(v) for v in values])
    latest = rows.groupBy(*keys).agg(F.max_by(packed, F.col(EPOCH)).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{v}").alias(v) for v in values])


def snapshot_location(location: str) -> str:
    return f"{location.rstrip('/')}/{SNAPSHOTS}"


def _snapshot_epoch(epoch_id: int, every: int) -> int:
    """The newest epoch below ``epoch_id`` that takes a snapshot, or -1."""
    return ((epoch_id // every) * every) - 1 if epoch_id >= every else -1


def _latest_since(spark: SparkSession, location: str, schema: T.StructType, keys: list[str],
                  values: list[str], epoch_id: int, snap: int) -> DataFrame:
    cols = keys + values + [EPOCH]
    if snap >= 0 and committed(spark, snapshot_location(location), schema, snap):
        base = read_epochs(spark, snapshot_location(location), schema).filter(
            F.col(EPOCH) == snap)
        recent = read_epochs(spark, location, schema).filter(
            (F.col(EPOCH) > snap) & (F.col(EPOCH) < epoch_id))
        rows = base.select(*cols).unionByName(recent.select(*cols))
    else:
        rows = read_before(spark, location, schema, epoch_id).select(*cols)
    return latest_per_key(rows, keys, values)


def latest_before(spark: SparkSession, location: str, schema: T.StructType, keys: list[str],
                  values: list[str], epoch_id: int, every: int | None = None) -> DataFrame:
    """The latest value columns per key over the epochs before ``epoch_id``.

    Reads the newest committed snapshot below ``epoch_id`` and the epochs
    after it, or every earlier epoch when there is no such snapshot.
    """
    return _latest_since(spark, location, schema, keys, values, epoch_id,
                         _snapshot_epoch(epoch_id, every or SNAPSHOT_EVERY))


def latest(spark: SparkSession, location: str, schema: T.StructType, keys: list[str],
           values: list[str]) -> DataFrame:
    """The latest value columns per key over all epochs, read from the newest
    snapshot and the epochs after it."""
    taken = read_epochs(spark, snapshot_location(location), schema).agg(F.max(EPOCH)).first()[0]
    return _latest_since(spark, location, schema, keys, values, MAX_EPOCH,
                         -1 if taken is None else taken)


def snapshot_if_due(spark: SparkSession, location: str, schema: T.StructType, keys: list[str],
                    values: list[str], epoch_id: int, every: int | None = None,
                    keep: str = "true") -> None:
    """After epoch ``epoch_id`` is written, store the latest value per key
    as a snapshot when this epoch is one that takes snapshots.

    The snapshot is the previous snapshot plus the epochs since, all
    committed, so writing it again after a restart gives the same rows.
    Columns of ``schema`` outside ``keys`` and ``values`` are stored as NULL.
    Keys whose latest values don't meet ``keep`` are forgotten.
    """
    every = every or SNAPSHOT_EVERY
    if (epoch_id + 1) % every:
        return
    latest = _latest_since(spark, location, schema, keys, values, epoch_id + 1,
                           epoch_id - every).where(keep)
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields
              if f.name not in keys and f.name not in values]
    write_epoch(latest.select(*keys, *values, *others).select(*schema.fieldNames()),
                snapshot_location(location), epoch_id)
