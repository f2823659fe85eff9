"""Reports over decoded flow records and the whitelist table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowguard import tables
from flowguard.operators import compliance as C
from flowguard.operators import intake as I
from flowguard.operators import investigation as V
from flowguard.operators import metrics as M
from flowguard.session import use_utc

RECORD_COLUMNS = ["seq", "object_path", "start_time", "end_time", "src_ip", "dst_ip",
                  "protocol", "subnet", "bytes", "packets", "filename"]


def records(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return tables.load(spark, folder, "flow_records")


def records_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Flow records with ``filename`` replaced by their object's base name."""
    return C.with_filename(records(spark, folder))


def ip_whitelist(spark: SparkSession, folder: str) -> DataFrame:
    return C.whitelist_values(tables.load(spark, folder, "whitelist"), "ip")


def cidr_whitelist(spark: SparkSession, folder: str) -> DataFrame:
    return C.cidr_ranges(tables.load(spark, folder, "whitelist"))


def whitelisted_flows(spark: SparkSession, folder: str) -> DataFrame:
    return C.whitelisted_flows(records(spark, folder))


def non_whitelisted_flows(spark: SparkSession, folder: str) -> DataFrame:
    return C.non_whitelisted_flows(records(spark, folder))


def non_whitelisted_flows_keep_null(spark: SparkSession, folder: str) -> DataFrame:
    return C.non_whitelisted_flows(records(spark, folder), keep_null=True)


def non_whitelisted_flows_table_whitelist(spark: SparkSession, folder: str) -> DataFrame:
    subnets = C.whitelist_values(tables.load(spark, folder, "whitelist"), "subnet")
    return C.non_whitelisted_flows_by_table(records(spark, folder), subnets)


def _exact_flags(spark: SparkSession, folder: str) -> DataFrame:
    return C.with_listed_flags(records(spark, folder), ip_whitelist(spark, folder))


def _cidr_flags(spark: SparkSession, folder: str) -> DataFrame:
    return C.with_cidr_flags(records(spark, folder), cidr_whitelist(spark, folder))


def neither_endpoint_listed(spark: SparkSession, folder: str) -> DataFrame:
    return C.neither_endpoint_listed(_exact_flags(spark, folder)).select(*RECORD_COLUMNS)


def either_endpoint_unlisted(spark: SparkSession, folder: str) -> DataFrame:
    return C.either_endpoint_unlisted(_exact_flags(spark, folder)).select(*RECORD_COLUMNS)


def neither_endpoint_in_cidr(spark: SparkSession, folder: str) -> DataFrame:
    return C.neither_endpoint_listed(_cidr_flags(spark, folder)).select(*RECORD_COLUMNS)


def either_endpoint_outside_cidr(spark: SparkSession, folder: str) -> DataFrame:
    return C.either_endpoint_unlisted(_cidr_flags(spark, folder)).select(*RECORD_COLUMNS)


def ip_in_subnets(spark: SparkSession, folder: str) -> DataFrame:
    return _cidr_flags(spark, folder).select("seq", "src_listed", "dst_listed")


def classify_flows(spark: SparkSession, folder: str) -> DataFrame:
    return C.classify_flows(records_by_file(spark, folder)).select("seq", "filename", "compliant")


def with_filename(spark: SparkSession, folder: str) -> DataFrame:
    stamped = C.with_filename(records(spark, folder), keep_record_name="record_filename")
    return stamped.select("seq", "filename", "record_filename")


def compliance_counts(spark: SparkSession, folder: str) -> DataFrame:
    return M.compliance_counts(records_by_file(spark, folder))


def compliance_counts_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file counts of the legacy metrics wiring: only flows with an
    unlisted endpoint reach the counter, which then splits them by subnet.
    Kept so its figures can be reproduced and compared with the full counts."""
    flagged = C.with_listed_flags(records_by_file(spark, folder), ip_whitelist(spark, folder))
    return M.compliance_counts(C.either_endpoint_unlisted(flagged))


def running_compliance_counts(spark: SparkSession, folder: str) -> DataFrame:
    return M.running_compliance_counts(records_by_file(spark, folder))


def daily_compliance_summary(spark: SparkSession, folder: str) -> DataFrame:
    return M.daily_compliance_summary(records(spark, folder))


def noncompliant_traffic_by_subnet(spark: SparkSession, folder: str) -> DataFrame:
    return M.noncompliant_traffic_by_subnet(records(spark, folder))


def top_noncompliant_sources(spark: SparkSession, folder: str) -> DataFrame:
    return M.top_noncompliant_sources(records(spark, folder))


def approx_unlisted_sources_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return M.approx_unlisted_sources_per_file(records_by_file(spark, folder))


def approx_bytes_quantiles_by_subnet(spark: SparkSession, folder: str) -> DataFrame:
    return M.approx_bytes_quantiles_by_subnet(records(spark, folder))


def approx_distinct_destinations_per_subnet(spark: SparkSession, folder: str) -> DataFrame:
    return M.approx_distinct_destinations_per_subnet(records(spark, folder))


def invalid_endpoint_flows(spark: SparkSession, folder: str) -> DataFrame:
    return I.invalid_endpoint_flows(records(spark, folder))


def repeated_flow_records(spark: SparkSession, folder: str) -> DataFrame:
    return I.repeated_flow_records(records(spark, folder))


def stamp_metrics(spark: SparkSession, folder: str, now=None) -> DataFrame:
    return M.stamp_metrics(M.compliance_counts(records_by_file(spark, folder)), now)


def running_metric_changelog(spark: SparkSession, folder: str) -> DataFrame:
    from flowguard.operators.changelog import running_metric_changelog as changelog
    return changelog(records_by_file(spark, folder))


def noncompliant_flows_by_protocol(spark: SparkSession, folder: str) -> DataFrame:
    return M.noncompliant_flows_by_protocol(records(spark, folder))


def cidr_whitelist_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return C.cidr_entry_coverage(records(spark, folder), tables.load(spark, folder, "whitelist"))


def violation_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Non-compliant flows gathered into incidents, for those who respond to them."""
    return C.violation_incidents(records(spark, folder))


def rolling_destinations_per_source(spark: SparkSession, folder: str) -> DataFrame:
    """Hour by hour, how many destinations each source reached lately, to spot scans."""
    return V.rolling_destinations(records(spark, folder))


def call_home_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Address pairs whose non-compliant flows recur at a steady interval."""
    return V.call_home_pairs(records(spark, folder))


def violation_cores(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses by how dense a group they exchange non-compliant traffic with."""
    return V.violation_cores(records(spark, folder))


def whitelist_range_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """The few address ranges that would complete the whitelist."""
    return V.range_proposals(records(spark, folder), cidr_whitelist(spark, folder))
