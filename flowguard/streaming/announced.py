"""Decoded flow records, written once their file is announced.

Records and announcements may come in either order.  A record whose file is
announced already is written at once; any other waits in an epoch table beside
the results until a later announcement releases it.  There is no limit to how
long that takes, so waiting records are kept on disk, not in Spark's state
store, which would hold every record in memory.

A second small table tells in which epochs records of a file wait, so an
announcement opens only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flowguard.operators.intake import announced_flows
from flowguard.streaming import epochs as E
from flowguard.streaming.runner import configure

FILES = T.StructType([T.StructField("filename", T.StringType())])
NAMES = T.StructType([T.StructField("filename", T.StringType()),
                      T.StructField("since", T.LongType())])
MESSAGE = "_message"


class AnnouncedRecords:
    """``foreachBatch`` sink for records (schema ``record``, with ``filename``) and
    announced names in one stream; rows with ``_message`` set are names.

    Earlier micro-batches are read from their epochs only, so one that runs again
    after a failure writes the same rows in the same place.
    """

    def __init__(self, location: str, record: T.StructType):
        self.record = record
        self.released, self.waiting = f"{location}/released", f"{location}/waiting"
        self.names, self.files = f"{location}/names", f"{location}/waiting_files"

    def prepare(self, spark: SparkSession) -> None:
        for table, schema in ((self.released, self.record), (self.waiting, self.record),
                              (self.names, NAMES), (self.files, FILES)):
            E.ensure_table(spark, table, schema)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        by_name = (spark, self.names, NAMES, ["filename"], ["since"])
        sent = batch.where(MESSAGE).where(F.col("filename").isNotNull()).select("filename").distinct()
        new = sent.join(E.latest_before(*by_name, epoch_id), "filename", "left_anti")
        E.write_epoch(new.withColumn("since", F.lit(epoch_id).cast("bigint")), self.names, epoch_id)
        E.snapshot_if_due(*by_name, epoch_id)

        names = E.latest_before(*by_name, epoch_id + 1)
        records = batch.where(~F.col(MESSAGE)).select(*self.record.fieldNames())
        late = self._waiting_for(spark, names.where(F.col("since") == epoch_id), epoch_id)
        E.write_epoch(announced_flows(records, names).unionByName(late), self.released, epoch_id)

        named = records.where(F.col("filename").isNotNull())
        E.write_epoch(named.join(names, "filename", "left_anti"), self.waiting, epoch_id)
        held = E.read_epochs(spark, self.waiting, self.record).where(F.col(E.EPOCH) == epoch_id)
        E.write_epoch(held.select("filename").distinct(), self.files, epoch_id)

    def _waiting_for(self, spark: SparkSession, names: DataFrame, epoch_id: int) -> DataFrame:
        """Records of earlier epochs that wait for one of ``names``."""
        files = announced_flows(E.read_before(spark, self.files, FILES, epoch_id), names)
        epochs = [row[0] for row in files.select(E.EPOCH).distinct().collect()]
        held = E.read_epochs(spark, self.waiting, self.record).where(F.col(E.EPOCH).isin(epochs))
        return announced_flows(held.drop(E.EPOCH), names)


def announced_records_job(records: DataFrame, messages: DataFrame, location: str, checkpoint: str,
                          name: str = "announced_records", backfill: bool = True) -> StreamingQuery:
    """Rows of the stream ``records`` (with ``filename``) whose file is announced by the
    stream ``messages``, each once, whichever comes first; see ``announced_records``."""
    sink = AnnouncedRecords(location, records.schema)
    sink.prepare(records.sparkSession)
    names = messages.select(F.col("value").cast("string").alias("filename"), F.lit(True).alias(MESSAGE))
    both = records.withColumn(MESSAGE, F.lit(False)).unionByName(names, allowMissingColumns=True)
    return configure(both.writeStream.foreachBatch(sink), name, checkpoint, backfill).start()


def announced_records(spark: SparkSession, location: str, record: T.StructType) -> DataFrame:
    """The records that ``announced_records_job`` has released so far."""
    return E.read_epochs(spark, f"{location}/released", record).drop(E.EPOCH)
