"""Operators checked against plain-Python versions of the same rule on small
rows built here, odd rows included."""

from __future__ import annotations

import ipaddress
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from flowguard.operators import ordering
from flowguard.operators.changelog import running_metric_changelog
from flowguard.operators.compliance import (cidr_ranges, non_whitelisted_flows,
                                            whitelisted_flows, with_cidr_flags)
from flowguard.operators.metrics import running_compliance_counts
from flowguard.operators.ordering import running_totals, sequence_numbers

# Made-up whitelist entries: nested, disjoint, host-bit and malformed ranges.
CIDRS = ["10.0.0.0/8", "10.1.0.0/16", "10.1.2.0/24", "192.168.1.7/24", "172.16.5.4/32",
         "172.16.5.0/30", "8.8.8.0/31", "300.1.1.0/24", "1.2.3.0/33", "bad", None]

ADDRESSES = ["10.1.2.3", "10.200.0.1", "192.168.1.255", "192.168.2.0", "172.16.5.4",
             "172.16.5.3", "172.16.5.5", "8.8.8.1", "8.8.8.2", "256.1.1.1", "1.2.3", "",
             "010.1.2.3", " 10.1.2.3", "10.1.2.3\n", None, "0.0.0.0", "255.255.255.255"]


def _networks():
    out = []
    for c in CIDRS:
        try:
            out.append(ipaddress.ip_network(c, strict=False))
        except (TypeError, ValueError):
            pass
    return out


def _expected_in_range(addr):
    if addr is None:
        return False
    parts = addr.split(".")
    if len(parts) != 4 or not all(p.isdigit() and 1 <= len(p) <= 3 and int(p) <= 255
                                  for p in parts):
        return False
    ip = ipaddress.ip_address(".".join(str(int(p)) for p in parts))
    return any(ip in n for n in _networks())


def _whitelist(spark):
    return spark.createDataFrame([("cidr", c) for c in CIDRS], "kind string, value string")


def test_cidr_ranges_are_the_outermost_blocks(spark):
    got = sorted((r.lo, r.hi) for r in cidr_ranges(_whitelist(spark)).collect())
    nets = _networks()
    outer = [n for n in nets if not any(m != n and n.subnet_of(m) for m in nets)]
    want = sorted({(int(n.network_address), int(n.broadcast_address)) for n in outer})
    assert got == want


def test_cidr_flags_broadcast_and_shuffle_forms_agree_with_ipaddress(spark):
    rows = [(i, a, ADDRESSES[(i * 7) % len(ADDRESSES)]) for i, a in enumerate(ADDRESSES)]
    flows = spark.createDataFrame(rows, "id int, src_ip string, dst_ip string")
    ranges = cidr_ranges(_whitelist(spark))
    setting = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(setting)
    for threshold in (usual, "-1"):
        spark.conf.set(setting, threshold)
        try:
            got = {r.id: (r.src_listed, r.dst_listed)
                   for r in with_cidr_flags(flows, ranges).collect()}
        finally:
            spark.conf.set(setting, usual)
        want = {i: (_expected_in_range(s), _expected_in_range(d)) for i, s, d in rows}
        assert got == want, threshold


def test_running_totals_match_a_loop_across_buckets(spark):
    rng = random.Random(7)
    # One hot key, a few small ones and a NULL key; order values are unique per key.
    rows = []
    for seq in range(400):
        key = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", None])
        rows.append((key, seq, rng.choice([0, 1, 1, 2])))
    df = spark.createDataFrame(rows, "k string, seq long, v int")
    out = running_totals(df, ["k"], "seq", {"run": F.col("v")}, bucket_width=16,
                         with_totals=True)
    got = {(r.k, r.seq): (r.run, r.run_total) for r in out.collect()}
    totals, running, want = {}, {}, {}
    for k, _, v in rows:
        totals[k] = totals.get(k, 0) + v
    for k, seq, v in sorted(rows, key=lambda r: r[1]):
        running[k] = running.get(k, 0) + v
        want[(k, seq)] = (running[k], totals[k])
    assert got == want


def test_sequence_numbers_without_keys(spark):
    df = spark.createDataFrame([(s,) for s in [5, 1, 99, 42, 7, 1000]], "seq long")
    got = sorted((r.seq, r.k) for r in sequence_numbers(df, [], "seq", bucket_width=4).collect())
    assert got == [(1, 0), (5, 1), (7, 2), (42, 3), (99, 4), (1000, 5)]


def test_sequence_numbers_of_far_apart_values(spark):
    values = [i * (1 << 22) for i in range(-50, 50)]
    df = spark.createDataFrame([(s % 3, s) for s in values], "key long, seq long")
    out = sequence_numbers(df, ["key"], "seq", with_totals=True).collect()
    for key in range(3):
        mine = sorted(s for s in values if s % 3 == key)
        assert sorted((r.seq, r.k, r.k_total) for r in out if r.key == key) == [
            (s, i, len(mine)) for i, s in enumerate(mine)]


def test_subnet_filters_with_odd_whitelists(spark):
    subnets = ["subnet-a", "subnet-b", "SUBNET-A", "subnet-a ", "", None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(subnets)], "seq int, subnet string")
    for whitelist in (("subnet-a", "subnet-b"), (), ("subnet-a", None)):
        listed = {w for w in whitelist if w is not None}
        kept = {r.seq for r in whitelisted_flows(df, whitelist).collect()}
        assert kept == {i for i, s in enumerate(subnets) if s in listed}, whitelist
        out = {r.seq for r in non_whitelisted_flows(df, whitelist).collect()}
        assert out == {i for i, s in enumerate(subnets) if s is not None and s not in listed}
        out_null = {r.seq for r in non_whitelisted_flows(df, whitelist, keep_null=True).collect()}
        assert out_null == {i for i, s in enumerate(subnets) if s not in listed}


def tasks_of(df):
    """How many rows of ``df`` each task gives."""
    return Counter(r["task"] for r in df.select("*", F.spark_partition_id().alias("task")).collect())


@pytest.mark.parametrize("running, rows", [(running_metric_changelog, 3800),
                                           (running_compliance_counts, 2000)])
def test_running_counts_are_dealt_out_to_small_tasks(spark, monkeypatch, running, rows):
    monkeypatch.setattr(ordering, "TASK_ROWS", 100)
    small_joins = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    flows = spark.range(2000).selectExpr("id as seq", "concat('f', id % 200) as filename", "'subnet-a' as subnet")
    try:
        sizes = tasks_of(running(flows))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small_joins)
    assert sum(sizes.values()) == rows
    assert max(sizes.values()) < 2 * 250
