"""Tables written by the jobs: receipts, dead letters, quarantines, metrics.

A table is a Parquet location.  Each run writes to a location of its own
(see ``flowguard.session.fresh_location``), so a retried Spark task or stage
overwrites only its own attempt's files and the committed result is whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, location: str, mode: str = "errorifexists",
                partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet at ``location`` and return the location."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(location)
    return location


def read_table(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(location)
