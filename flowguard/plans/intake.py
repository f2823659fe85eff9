"""Reports over the landed flow objects and the announcement topic.

Raw text and JSON lines are typed here, malformed lines are quarantined to
their own tables, and landed files are matched against announced names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard import tables
from flowguard.operators import intake as I
from flowguard.operators import metrics as M
from flowguard.session import fresh_location, use_utc
from flowguard.sinks.tables import read_table, write_table
from flowguard.sources import announcements as A
from flowguard.sources import flow_json as J
from flowguard.sources import flow_lines as L


def _load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return tables.load(spark, folder, name)


def announcements(spark: SparkSession, folder: str) -> DataFrame:
    return A.read_announcements(_load(spark, folder, "announcements"))


def names(spark: SparkSession, folder: str) -> DataFrame:
    return A.announced_names(_load(spark, folder, "announcements"))


def read_announcements(spark: SparkSession, folder: str) -> DataFrame:
    return announcements(spark, folder)


def announced_files(spark: SparkSession, folder: str) -> DataFrame:
    return I.announcement_stats(announcements(spark, folder))


def decode_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    return A.decode_topic_messages(_load(spark, folder, "announcements"))


def records_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return I.file_of(_load(spark, folder, "flow_records"))


ANNOUNCED_FLOW_COLUMNS = ["seq", "filename", "start_time", "end_time", "src_ip", "dst_ip",
                          "protocol", "subnet", "bytes", "packets"]


def announced_flows(spark: SparkSession, folder: str) -> DataFrame:
    flows = records_by_file(spark, folder)
    return I.announced_flows(flows, names(spark, folder)).select(*ANNOUNCED_FLOW_COLUMNS)


def unannounced_files(spark: SparkSession, folder: str) -> DataFrame:
    return I.unannounced_files(records_by_file(spark, folder), names(spark, folder))


def announced_missing_files(spark: SparkSession, folder: str) -> DataFrame:
    json_files = I.file_of(_load(spark, folder, "flow_json"))
    return I.announced_missing_files(announced_files(spark, folder),
                                     records_by_file(spark, folder), json_files)


def announcement_lag(spark: SparkSession, folder: str) -> DataFrame:
    objects = I.file_of(_load(spark, folder, "flow_json"))
    return I.announcement_lag(objects, announced_files(spark, folder))


def file_intake_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every flow file from landing to metrics, to find stuck or miscounted ones."""
    return I.file_audit(I.file_of(_load(spark, folder, "flow_json")),
                        announcements(spark, folder), records_by_file(spark, folder),
                        M.latest_metrics_per_file(_load(spark, folder, "metric_history")))


def parse_flow_lines(spark: SparkSession, folder: str) -> DataFrame:
    return L.parse_flow_lines(_load(spark, folder, "flow_lines"),
                              keep=["object_path", "line_no"])


def quarantine(rejected: DataFrame, name: str) -> DataFrame:
    """Write rejected lines to a quarantine table of this run and read it
    back."""
    spark = rejected.sparkSession
    return read_table(spark, write_table(rejected, fresh_location(spark, name)))


def flow_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    lines = _load(spark, folder, "flow_lines")
    rejected = (lines.select("object_path", "line_no", "value",
                             L.line_reject_reason("value").alias("reason"))
                .filter(F.col("reason").isNotNull()))
    return quarantine(rejected, "flow-line-quarantine")


def decode_flow_json(spark: SparkSession, folder: str) -> DataFrame:
    return J.decode_flow_json(_load(spark, folder, "flow_json"),
                              keep=["object_path", "line_no"])


def flow_json_rejects(spark: SparkSession, folder: str) -> DataFrame:
    lines = _load(spark, folder, "flow_json")
    decoded = J.decode_flow_json(lines, keep=["object_path", "line_no", "body"])
    rejected = decoded.filter("malformed").select("object_path", "line_no", "body")
    return quarantine(rejected, "flow-json-quarantine")


def flow_json_object_report(spark: SparkSession, folder: str) -> DataFrame:
    return I.flow_json_object_report(_load(spark, folder, "flow_json"))


def flow_lines_object_report(spark: SparkSession, folder: str) -> DataFrame:
    return I.flow_lines_object_report(_load(spark, folder, "flow_lines"))


def announced_object_lines(landed: DataFrame, announced: DataFrame) -> DataFrame:
    """Lines and objects per announced name over a landing table partitioned
    by ``filename``; unannounced partitions are pruned at scan time."""
    return I.announced_object_lines(landed, announced)
