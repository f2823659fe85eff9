"""Reports recomputed in plain Python from the same stored tables."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from flowguard.operators.metrics import stamp_metrics
from flowguard.plans import flows, forwarding, history, intake


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def test_bytes_quantiles_lie_near_their_rank(spark, folder):
    groups = defaultdict(list)
    for r in _rows(folder, "flow_records"):
        if r["bytes"] is not None:
            groups[r["subnet"]].append(r["bytes"])
    got = {r.subnet: r for r in flows.approx_bytes_quantiles_by_subnet(spark, folder).collect()}
    assert {k: r.n for k, r in got.items()} == {k: len(v) for k, v in groups.items()}
    for subnet, values in groups.items():
        values.sort()
        for share, found in ((0.5, got[subnet].p50), (0.99, got[subnet].p99)):
            rank, slack = math.ceil(share * len(values)), 0.01 * len(values)
            ranks = [i for i, v in enumerate(values, 1) if v == found]
            assert ranks and ranks[0] - slack <= rank <= ranks[-1] + slack


def test_distinct_destinations_are_estimated_closely(spark, folder):
    rows, addresses = Counter(), defaultdict(set)
    for r in _rows(folder, "flow_records"):
        rows[r["subnet"]] += 1
        addresses[r["subnet"]] |= {r["dst_ip"]} - {None}
    got = flows.approx_distinct_destinations_per_subnet(spark, folder).collect()
    assert {r.subnet: r.flows for r in got} == rows
    for r in got:
        exact = len(addresses[r.subnet])
        assert abs(r.destinations_estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_metrics_carry_one_processing_time(spark, folder):
    counts = flows.compliance_counts(spark, folder)
    stamped = flows.stamp_metrics(spark, folder).collect()
    assert len({r.timestamp for r in stamped}) == 1
    assert {tuple(r)[:3] for r in stamped} == {tuple(r) for r in counts.collect()}
    fixed = dt.datetime(2024, 1, 2, 3, 4, 5)
    pinned = stamp_metrics(counts, fixed).selectExpr("string(timestamp) AS t").distinct()
    assert pinned.count() == 1


def test_changelog_walks_through_each_file(spark, folder):
    files = defaultdict(list)
    for r in _rows(folder, "metric_history"):
        if r["filename"] is not None:
            files[r["filename"]].append(r)

    def place(r):
        c, n = r["compliant_count"], r["non_compliant_count"]
        return (r["epoch_id"], (c or 0) + (n or 0), r["timestamp"],
                c is not None, c or 0, n is not None, n or 0)

    want = set()
    for name, rows in files.items():
        current, position = None, 0
        for r in sorted(rows, key=place):
            value = (r["compliant_count"], r["non_compliant_count"])
            if value == current:
                continue
            for is_add, v in ((False, current), (True, value)):
                if v is not None:
                    position += 1
                    want.add((name, position, is_add, r["epoch_id"], *v))
            current = value
    got = [tuple(r) for r in history.metric_changelog(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def test_json_rejects_and_object_report_follow_the_decoded_lines(spark, folder):
    decoded = intake.decode_flow_json(spark, folder).collect()
    bad = Counter((r.object_path, r.line_no) for r in decoded if r.malformed)
    rejects = intake.flow_json_rejects(spark, folder).collect()
    assert Counter((r.object_path, r.line_no) for r in rejects) == bad
    stored = {(r["object_path"], r["line_no"], r["body"]) for r in _rows(folder, "flow_json")}
    assert {tuple(r) for r in rejects} <= stored
    _check_objects(intake.flow_json_object_report(spark, folder), _rows(folder, "flow_json"), bad)


def test_text_object_report_follows_the_rejected_lines(spark, folder):
    bad = Counter((r.object_path, None) for r in intake.flow_line_rejects(spark, folder).collect())
    _check_objects(intake.flow_lines_object_report(spark, folder), _rows(folder, "flow_lines"), bad)


def _check_objects(report, rows, bad):
    landed, failed = defaultdict(list), Counter()
    for r in rows:
        landed[r["object_path"]].append(r["landed_at"])
    for (path, _), n in bad.items():
        failed[path] += n
    got = [tuple(r)[:3] for r in report.collect()]
    assert sorted(got, key=str) == sorted(((p, len(t), failed[p]) for p, t in landed.items()), key=str)
    windows = report.selectExpr("object_path", "unix_micros(first_landed_at)",
                                "unix_micros(last_landed_at)").collect()
    for path, first, last in windows:
        times = [t for t in landed[path] if t is not None]
        want = (min(times), max(times)) if times else (None, None)
        assert (first, last) == tuple(None if t is None else _micros(t) for t in want)


def _micros(t):
    t = t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
    return (t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def test_topic_messages_that_are_no_objects_are_malformed(spark, folder):
    want = {}
    for r in _rows(folder, "announcements"):
        value = r["value"]
        text = value.decode("utf-8", "replace") if isinstance(value, bytes) else value
        want[(r["partition"], r["offset"])] = text is not None and not text.strip().startswith("{")
    for r in intake.decode_topic_messages(spark, folder).collect():
        if want.pop((r.partition, r.offset)):
            assert r.malformed and r.filename is None and r.bytes is None
    assert not want


def test_envelope_columns_hold_the_decoded_event(spark, folder):
    events = {r.request_id: r.event_json for r in forwarding.events(spark, folder).collect()}
    for r in forwarding.wrap_events(spark, folder).collect():
        assert (r["index"], r.sourcetype) == ("main", "generic_single_line")
        event = None if r.event is None else json.loads(r.event.toJson())
        assert event == json.loads(events.pop(r.request_id))
    assert not events


def test_dead_letters_are_the_undelivered_batches(spark, folder):
    receipts = forwarding.forward_events_failover_job(spark, folder).collect()
    payloads = {(r.relay, r.batch_no): r.payload
                for r in forwarding.concat_payloads(spark, folder).collect()}
    want = {(r.relay, r.batch_no, r.status, payloads[r.relay, r.batch_no])
            for r in receipts if not r.delivered}
    assert {tuple(r) for r in forwarding.dead_letter_batches(spark, folder).collect()} == want
