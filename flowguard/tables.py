"""Loading the stored tables a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "flow_records",
    "flow_json",
    "flow_lines",
    "announcements",
    "metric_history",
    "event_bodies",
    "whitelist",
    "collectors",
    "collector_health",
    "collector_timings",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def stream(spark: SparkSession, folder: str, name: str,
           max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` in ``folder`` as a stream of newly landed files."""
    schema = spark.read.parquet(table_path(folder, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(folder, name))
