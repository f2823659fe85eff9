"""Reports on suspicious traffic against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from flowguard.operators import investigation
from flowguard.plans import flows


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def violations(spark, folder):
    rows = spark.read.parquet(f"{folder}/flow_records.parquet").select("src_ip", "dst_ip", "start_time", "subnet").collect()
    return [r for r in rows if r["subnet"] not in ("subnet-a", "subnet-b") and None not in (r["src_ip"], r["dst_ip"])]


def test_rolling_destinations(spark, folder):
    reached = defaultdict(lambda: defaultdict(set))
    for r in violations(spark, folder):
        if r["start_time"]:
            reached[r["src_ip"]][r["start_time"].replace(minute=0, second=0, microsecond=0)].add(r["dst_ip"])
    rows = flows.rolling_destinations_per_source(spark, folder).collect()
    assert {(r["src_ip"], r["hour"]) for r in rows} == {(s, h) for s, hours in reached.items() for h in hours}
    assert len(rows) == sum(map(len, reached.values()))
    for r in rows:
        hours = reached[r["src_ip"]]
        exact = len(set().union(*(hours.get(r["hour"] - timedelta(hours=i), ()) for i in range(24))))
        assert abs(r["destinations_estimate"] - exact) <= max(2, 0.05 * exact)


def plain_cores(pairs):
    links = defaultdict(set)
    for a, b in pairs:
        if a != b:
            links[a].add(b)
            links[b].add(a)
    left, cores, k = {a: set(n) for a, n in links.items()}, {}, 0
    while left:
        k += 1
        while low := [a for a, n in left.items() if len(n) < k]:
            for a in low:
                cores[a] = k - 1
                for b in left.pop(a):
                    if b in left:
                        left[b].discard(a)
    return {(a, len(links[a]), c) for a, c in cores.items()}


def test_violation_cores(spark, folder):
    rows = [tuple(r) for r in flows.violation_cores(spark, folder).collect()]
    expected = plain_cores((r["src_ip"], r["dst_ip"]) for r in violations(spark, folder))
    assert len(rows) == len(expected) and set(rows) == expected


def test_cores_of_nested_groups(spark):
    # Invented: a group of five all linked, a ring around it, and a tail.
    pairs = [(f"a{i}", f"a{j}") for i in range(5) for j in range(i)] + [(f"r{i}", f"r{(i + 1) % 6}") for i in range(6)]
    pairs += [("a0", "r0"), ("r3", "t1"), ("t1", "t2"), ("t2", "t2"), ("t2", "t1"), (None, "a1")]
    df = spark.createDataFrame([(a, b, None) for a, b in pairs], "src_ip string, dst_ip string, subnet string")
    assert {tuple(r) for r in investigation.violation_cores(df).collect()} == plain_cores(p for p in pairs if p[0])
    assert investigation.violation_cores(df.where("false")).collect() == []


def plain_proposals(uses):
    total, left, out = sum(uses.values()), Counter(uses), set()
    for length in range(32, 15, -1):
        inside = Counter()
        for n, times in left.items():
            inside[n >> (32 - length)] += times
        heavy = {p: times for p, times in inside.items() if 100 * times >= 5 * total}
        left = Counter({n: t for n, t in left.items() if n >> (32 - length) not in heavy})
        for p, times in heavy.items():
            lowest = p << (32 - length)
            out.add((".".join(str(lowest >> s & 255) for s in (24, 16, 8, 0)) + f"/{length}", times))
    return out


def number(address):
    parts = (address or "").split(".")
    if len(parts) != 4 or not all(p.isascii() and p.isdigit() and len(p) <= 3 and int(p) < 256 for p in parts):
        return None
    return sum(int(p) << s for p, s in zip(parts, (24, 16, 8, 0)))


def test_whitelist_range_proposals(spark, folder):
    flags = {r["seq"]: r for r in flows.ip_in_subnets(spark, folder).collect()}
    uses = Counter()
    for r in spark.read.parquet(f"{folder}/flow_records.parquet").collect():
        for side in ("src", "dst"):
            if (n := number(r[f"{side}_ip"])) is not None and not flags[r["seq"]][f"{side}_listed"]:
                uses[n] += 1
    rows = [tuple(r) for r in flows.whitelist_range_proposals(spark, folder).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_proposals(uses)


def test_nested_range_proposals(spark):
    # Invented: a busy address within a busy range within a wide one.
    addresses = ["10.0.0.1"] * 30 + [f"10.0.0.{i}" for i in range(2, 32)] + [f"10.0.{i}.9" for i in range(1, 31)]
    addresses += [f"{i}.9.9.9" for i in range(20, 30)] + ["x", None]
    df = spark.createDataFrame([(a, None) for a in addresses], "src_ip string, dst_ip string")
    none = spark.createDataFrame([], "lo long, hi long")
    expected = plain_proposals(Counter(n for a in addresses if (n := number(a)) is not None))
    assert len(expected) > 2
    assert {tuple(r) for r in investigation.range_proposals(df, none).collect()} == expected
    assert investigation.range_proposals(df.where("false"), none).collect() == []
