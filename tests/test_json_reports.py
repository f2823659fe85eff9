"""Reports that produce JSON text or estimates, checked against plain-Python
versions computed from the same stored tables."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from flowguard.plans import flows, forwarding, history
from flowguard.sources.events import decode_events

FOLDERS = ["sf001", "odd"]
ENVELOPE = {"index": "main", "sourcetype": "generic_single_line"}
JSON_SPACE = " \t\n\r"


def _rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _event(body):
    """The JSON object that the body starts with after white space, else None."""
    if body is None:
        return None
    text = body.lstrip(JSON_SPACE)
    try:
        value, _ = json.JSONDecoder().raw_decode(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _json_values(text):
    """Every JSON value written one after another in ``text``."""
    out, pos, dec = [], 0, json.JSONDecoder()
    while pos < len(text):
        value, pos = dec.raw_decode(text, pos)
        out.append(value)
        while pos < len(text) and text[pos] in JSON_SPACE:
            pos += 1
    return out


def _batches(folder):
    by_relay = defaultdict(list)
    for r in sorted(_rows(folder, "event_bodies"), key=lambda r: r["request_id"]):
        by_relay[r["relay"]].append(_event(r["body"]))
    out = {}
    for relay, events in by_relay.items():
        for b in range(len(events) // 3):
            out[(relay, b)] = events[3 * b:3 * b + 3]
    return out


@pytest.mark.parametrize("folder_fixture", FOLDERS)
def test_envelope_json(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    want = {r["request_id"]: {"event": _event(r["body"]), **ENVELOPE}
            for r in _rows(folder, "event_bodies")}
    got = {r.request_id: json.loads(r.envelope)
           for r in forwarding.envelope_json(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("folder_fixture", FOLDERS)
def test_decode_events(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    want = {r["request_id"]: _event(r["body"]) for r in _rows(folder, "event_bodies")}
    df = forwarding.decode_events(spark, folder)
    got = {r.request_id: (None if r.event is None else json.loads(r.event.toJson()))
           for r in df.collect()}
    assert got == want


@pytest.mark.parametrize("folder_fixture", FOLDERS)
def test_concat_payloads(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    want = {k: [{"event": e, **ENVELOPE} for e in events]
            for k, events in _batches(folder).items()}
    got = {(r.relay, r.batch_no): _json_values(r.payload)
           for r in forwarding.concat_payloads(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("folder_fixture", FOLDERS)
def test_array_payloads(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = {(r.relay, r.batch_no): json.loads(r.payload)
           for r in forwarding.array_payloads(spark, folder).collect()}
    assert got == _batches(folder)


@pytest.mark.parametrize("folder_fixture", FOLDERS)
def test_event_decode_report(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    bodies, nulls = Counter(), Counter()
    for r in _rows(folder, "event_bodies"):
        bodies[r["relay"]] += 1
        nulls[r["relay"]] += _event(r["body"]) is None
    want = {relay: (n, nulls[relay], n // 3, n % 3) for relay, n in bodies.items()}
    got = {r.relay: (r.bodies, r.null_events, r.full_batches, r.withheld)
           for r in forwarding.event_decode_report(spark, folder).collect()}
    assert got == want


def _millis(ts):
    if ts is None:
        return None
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds) // 1000


@pytest.mark.parametrize("folder_fixture", FOLDERS)
def test_metrics_to_json(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    want = Counter(
        (r["epoch_id"], json.dumps({"filename": r["filename"],
                                    "compliant_count": r["compliant_count"],
                                    "non_compliant_count": r["non_compliant_count"],
                                    "timestamp": _millis(r["timestamp"])}, sort_keys=True))
        for r in _rows(folder, "metric_history"))
    got = Counter((r.epoch_id, json.dumps(json.loads(r.json), sort_keys=True))
                  for r in history.metrics_to_json(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("folder_fixture", FOLDERS)
def test_approx_unlisted_sources_per_file(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    counts, sources = Counter(), defaultdict(set)
    for r in _rows(folder, "flow_records"):
        if r["subnet"] in ("subnet-a", "subnet-b"):
            continue
        name = r["object_path"].rsplit("/", 1)[-1]
        counts[name] += 1
        if r["src_ip"] is not None:
            sources[name].add(r["src_ip"])
    got = {r.filename: (r.flows, r.sources_estimate)
           for r in flows.approx_unlisted_sources_per_file(spark, folder).collect()}
    assert set(got) == set(counts)
    for name, (n, estimate) in got.items():
        exact = len(sources[name])
        assert n == counts[name]
        if exact == 0:
            assert estimate == 0
        elif exact < 40:
            assert abs(estimate - exact) <= 2, (name, estimate, exact)
        else:
            assert abs(estimate - exact) <= 0.05 * exact, (name, estimate, exact)


# Made-up request bodies: loose or broken JSON, trailing text and wide numbers.
BODIES = {
    "{'a':1}": "null", '{"a":"x\ty"}': "null", '{"a":1': "null", "[1]": "null", "null": "null",
    "": "null", None: "null", ' {"a":1} tail}': '{"a":1}', '{"a":1}{"b":2}': '{"a":1}',
    '{"a":1,"a":2}': '{"a":2}',
    '\n{"n":123456789012345678901234567890123456789012} }': '{"n":123456789012345678901234567890123456789012}',
    '{"s":"}","o":{"n":-1e400}}}': '{"s":"}","o":{"n":-1e400}}',
    '{"s":"\\u007d","n":123456789012345678901234567890123456789012}}':
        '{"s":"}","n":123456789012345678901234567890123456789012}',
}


def test_event_text_is_strict_and_keeps_every_digit(spark):
    df = spark.createDataFrame([(b,) for b in BODIES], "body string")
    assert {r.body: r.event_json for r in decode_events(df).collect()} == BODIES
