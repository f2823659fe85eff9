"""Whitelist tests on flow rows.

Three notions of "non-compliant" are kept apart, as the jobs that use them
differ: by subnet name, by both endpoints unlisted, and by either endpoint
unlisted.  Addresses match a whitelist exactly, or by CIDR range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowguard.functions.addresses import cidr_bounds, ipv4_number
from flowguard.functions.names import base_name
from flowguard.operators.periods import period_starts, slot_start

# The subnets allowed by default.
SUBNET_WHITELIST = ("subnet-a", "subnet-b")


def _listed(c: Column, whitelist: Sequence[str]) -> Column:
    if not whitelist:
        return F.lit(False)
    return F.coalesce(c.isin(list(whitelist)), F.lit(False))


def subnet_compliant(whitelist: Sequence[str] = SUBNET_WHITELIST,
                     subnet_col: str = "subnet") -> Column:
    """True when the subnet equals a whitelisted name exactly; never NULL."""
    return _listed(F.col(subnet_col), whitelist)


def whitelisted_flows(df: DataFrame, whitelist: Sequence[str] = SUBNET_WHITELIST) -> DataFrame:
    """Rows whose subnet is listed; NULL subnets are dropped.

    A plain ``IN`` filter (NULL drops the row just as false does) is pushed
    into the Parquet scan, so row groups without a listed subnet are skipped.
    """
    names = [w for w in whitelist if w is not None]
    if not names:
        return df.filter(F.lit(False))
    return df.filter(F.col("subnet").isin(names))


def non_whitelisted_flows(df: DataFrame, whitelist: Sequence[str] = SUBNET_WHITELIST,
                          keep_null: bool = False) -> DataFrame:
    """Rows whose subnet is not listed.  A NULL subnet is dropped unless
    ``keep_null``, whatever the whitelist (an empty one included)."""
    unlisted = ~_listed(F.col("subnet"), whitelist)
    if keep_null:
        return df.filter(unlisted)
    names = [w for w in whitelist if w is not None]
    if not names:
        return df.filter(F.col("subnet").isNotNull())
    # With NULLs dropped, NOT IN is exact and is pushed into the scan.
    return df.filter(F.col("subnet").isNotNull() & ~F.col("subnet").isin(names))


def with_filename(df: DataFrame, path_col: str = "object_path",
                  keep_record_name: str | None = None) -> DataFrame:
    """Stamp rows with the base name of the object they came from, replacing
    any ``filename`` written in the record (kept as ``keep_record_name`` when
    given)."""
    if keep_record_name and "filename" in df.columns:
        df = df.withColumnRenamed("filename", keep_record_name)
    return df.withColumn("filename", base_name(F.col(path_col)))


def classify_flows(df: DataFrame, whitelist: Sequence[str] = SUBNET_WHITELIST) -> DataFrame:
    """Add ``compliant``: the subnet is listed (NULL and other text are not)."""
    return df.withColumn("compliant", subnet_compliant(whitelist))


def whitelist_values(whitelist: DataFrame, kind: str) -> DataFrame:
    """Distinct non-null values of one kind of whitelist entry, exactly."""
    return (whitelist.filter((F.col("kind") == kind) & F.col("value").isNotNull())
            .select("value").distinct())


def non_whitelisted_flows_by_table(df: DataFrame, subnets: DataFrame) -> DataFrame:
    """Rows whose non-null subnet equals no value of ``subnets`` (column
    ``value``).  The listed set is broadcast when its size allows."""
    listed = subnets.select(F.col("value").alias("_listed")).distinct()
    kept = df.filter(F.col("subnet").isNotNull())
    return kept.join(listed, kept["subnet"] == listed["_listed"], "left_anti")


def with_listed_flags(df: DataFrame, addresses: DataFrame,
                      flags: Sequence[tuple[str, str]] = (("src_ip", "src_listed"),
                                                          ("dst_ip", "dst_listed"))) -> DataFrame:
    """Add one boolean per (address column, flag name): the address equals a
    value of ``addresses`` (column ``value``) exactly.  NULL is unlisted."""
    listed = addresses.select("value").distinct()
    out = df
    for col, flag in flags:
        side = listed.select(F.col("value").alias(f"_{flag}_v"), F.lit(True).alias(f"_{flag}_hit"))
        out = (out.join(side, out[col] == side[f"_{flag}_v"], "left")
               .withColumn(flag, F.coalesce(F.col(f"_{flag}_hit"), F.lit(False)))
               .drop(f"_{flag}_v", f"_{flag}_hit"))
    return out


def cidr_ranges(whitelist: DataFrame) -> DataFrame:
    """Disjoint (lo, hi) ranges of the valid CIDR entries.

    Two CIDR blocks are either disjoint or nested, so dropping every block
    contained in another leaves disjoint ranges, and a lookup matches at most
    one of them.  A block of prefix length p is contained in another exactly
    when one of its p shorter prefixes is itself a listed block; each block
    lists those prefixes and they are equi-joined against the blocks, so the
    test needs no pairwise comparison.
    """
    lo, hi = cidr_bounds(F.col("value"))
    blocks = (whitelist.filter(F.col("kind") == "cidr").select(lo.alias("lo"), hi.alias("hi"))
              .filter(F.col("lo").isNotNull()).distinct()
              .withColumn("plen", 32 - F.bit_count(F.col("hi") - F.col("lo"))))
    prefixes = (blocks.filter(F.col("plen") > 0)
                .select("lo", "hi", F.explode(F.sequence(F.lit(0), F.col("plen") - 1)).alias("q"))
                .select("lo", "hi", "q",
                        F.expr("shiftleft(shiftright(lo, 32 - q), 32 - q)").alias("p_lo")))
    listed = blocks.select(F.col("lo").alias("p_lo"), F.col("plen").alias("q"))
    nested = prefixes.join(listed, ["p_lo", "q"], "left_semi").select("lo", "hi")
    return blocks.select("lo", "hi").join(nested, ["lo", "hi"], "left_anti")


# Ranges are looked up by the /16 block of the address.  The ranges are
# disjoint, so the blocks they list number at most 2^16 plus two per range.
_BLOCK_BITS = 16


def range_blocks(ranges: DataFrame) -> DataFrame:
    """One row per /16 block that a range (lo, hi) touches: ``block`` and
    the range's columns."""
    return ranges.select(
        F.explode(F.sequence(F.shiftright("lo", _BLOCK_BITS),
                             F.shiftright("hi", _BLOCK_BITS))).alias("block"), *ranges.columns)


def with_cidr_flags(df: DataFrame, ranges: DataFrame,
                    flags: Sequence[tuple[str, str]] = (("src_ip", "src_listed"),
                                                        ("dst_ip", "dst_listed"))) -> DataFrame:
    """Add one boolean per (address column, flag name): the address is a
    valid IPv4 address inside one of the disjoint ``ranges`` (lo, hi).

    Each address is equi-joined with the ranges on its /16 block and then
    checked against the bounds, so a lookup is a hash probe rather than a
    scan of all ranges.  Spark broadcasts the block table while it is small;
    beyond that, adaptive execution splits the partitions of busy blocks.
    """
    blocks = range_blocks(ranges)
    out = df
    for col, flag in flags:
        num = f"_{flag}_n"
        out = out.withColumn(num, ipv4_number(F.col(col)))
        side = blocks.select(F.col("block").alias(f"_{flag}_b"), F.col("lo").alias(f"_{flag}_lo"),
                             F.col("hi").alias(f"_{flag}_hi"))
        cond = ((F.shiftright(out[num], _BLOCK_BITS) == side[f"_{flag}_b"])
                & out[num].between(side[f"_{flag}_lo"], side[f"_{flag}_hi"]))
        out = (out.join(side, cond, "left")
               .withColumn(flag, F.col(f"_{flag}_lo").isNotNull())
               .drop(*side.columns, num))
    return out


def neither_endpoint_listed(df: DataFrame, src_flag: str = "src_listed",
                            dst_flag: str = "dst_listed") -> DataFrame:
    """Rows where both endpoints are unlisted (flags from a lookup)."""
    return df.filter(~F.col(src_flag) & ~F.col(dst_flag))


def either_endpoint_unlisted(df: DataFrame, src_flag: str = "src_listed",
                             dst_flag: str = "dst_listed") -> DataFrame:
    """Rows where at least one endpoint is unlisted (flags from a lookup)."""
    return df.filter(~(F.col(src_flag) & F.col(dst_flag)))


def cidr_entries(whitelist: DataFrame) -> DataFrame:
    """``(entry_id, value, lo, hi)`` of every valid CIDR entry, nested and
    repeated ones included."""
    lo, hi = cidr_bounds(F.col("value"))
    return (whitelist.filter(F.col("kind") == "cidr")
            .select("entry_id", "value", lo.alias("lo"), hi.alias("hi"))
            .filter(F.col("lo").isNotNull()))


def cidr_entry_coverage(df: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Per valid CIDR entry: flows (``seq``) with a source or destination
    inside it, and the distinct addresses seen inside it.  Entries nothing
    matched are kept with zeros, so stale entries show up.

    Addresses are matched by /16 block like ``with_cidr_flags``.
    """
    entries = cidr_entries(whitelist)
    blocks = (range_blocks(entries.select("entry_id", "lo", "hi"))
              .select("block", F.col("lo").alias("_lo"), F.col("hi").alias("_hi"), "entry_id"))
    addresses = (df.select("seq", F.explode(F.array("src_ip", "dst_ip")).alias("addr"))
                 .select("seq", "addr", ipv4_number(F.col("addr")).alias("_n"))
                 .filter(F.col("_n").isNotNull()))
    cond = ((F.shiftright(addresses["_n"], _BLOCK_BITS) == blocks["block"])
            & addresses["_n"].between(blocks["_lo"], blocks["_hi"]))
    hits = addresses.join(blocks, cond).groupBy("entry_id").agg(
        F.countDistinct("seq").alias("flows"), F.countDistinct("addr").alias("addresses"))
    return (entries.select("entry_id", "value").join(hits, "entry_id", "left")
            .select("entry_id", "value",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("flows", "addresses")]))


def violation_incidents(records: DataFrame, whitelist: Sequence[str] = SUBNET_WHITELIST,
                        gap: str = "30 minutes") -> DataFrame:
    """Each source's non-compliant flows, joined into one incident while no pause
    between them is longer than ``gap``.

    Records that differ in ``seq`` only are re-reads and count once.  Flows in a
    slot as long as the pause always share an incident, so they are aggregated
    by slot before incidents are cut: a busy source is spread over its slots.
    """
    violations = records.where(~subnet_compliant(whitelist) & F.col("src_ip").isNotNull()
                               & F.col("start_time").isNotNull())
    flows = violations.drop("seq").distinct()
    per_peer = flows.groupBy("src_ip", slot_start("start_time", gap).alias("_slot"), "dst_ip").agg(
        F.min("start_time").alias("_first"), F.max("start_time").alias("_last"),
        F.count(F.lit(1)).alias("flows"), F.sum("bytes").alias("bytes"))
    slots = per_peer.groupBy("src_ip", "_slot").agg(F.min("_first").alias("_first"),
                                                    F.max("_last").alias("_last"))
    incidents = (period_starts(slots, ["src_ip"], "_first", "_last", gap)
                 .select("src_ip", "_slot", F.col("period_start").alias("started_at")))
    totals = [F.max("_last").alias("_last"), F.sum("flows").alias("flows"),
              F.sum("bytes").alias("bytes")]
    by_incident = (per_peer.join(incidents, ["src_ip", "_slot"])
                   .groupBy("src_ip", "started_at", "dst_ip").agg(*totals)
                   .groupBy("src_ip", "started_at")
                   .agg(*totals, F.count("dst_ip").alias("destinations")))
    return by_incident.withColumnRenamed("_last", "last_flow_at")
