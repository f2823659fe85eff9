"""JSON flow-line decoding checked against a plain-Python decoder of the same
rules, over the stored lines and over made-up odd lines."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from flowguard.plans import intake

TEXT = ["src_ip", "dst_ip", "protocol", "subnet", "filename"]
TIME = ["start_time", "end_time"]
FIELDS = ["start_time", "end_time", "src_ip", "dst_ip", "protocol", "subnet", "bytes",
          "packets", "filename"]
TIME_SHAPE = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?"
                        r"(Z|[+-]\d{2}:\d{2})?")


def _reject_constant(name):
    raise ValueError(name)


def _time(text):
    m = TIME_SHAPE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        micros = int((frac or ".0")[1:].ljust(6, "0")[:3]) * 1000
        tz = dt.timezone.utc
        if zone and zone != "Z":
            sign = 1 if zone[0] == "+" else -1
            tz = dt.timezone(sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6])))
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros, tzinfo=tz)
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def decode(body):
    """(fields, malformed) of one line by the decoding rules."""
    try:
        obj = json.loads(body, parse_constant=_reject_constant)
    except (TypeError, ValueError):
        obj = None
    if not isinstance(obj, dict):
        return {f: None for f in FIELDS}, True
    out, bad = {}, False
    for f in FIELDS:
        v = obj.get(f)
        value = None
        if v is not None:
            if f in TEXT:
                value = v if isinstance(v, str) else None
            elif f in TIME:
                value = _time(v) if isinstance(v, str) else None
            else:
                limit = 2 ** 63 if f == "bytes" else 2 ** 31
                ok = isinstance(v, int) and not isinstance(v, bool) and -limit <= v < limit
                value = v if ok else None
            bad = bad or value is None
        out[f] = value
    return out, bad


def _spark_rows(df):
    return {(r.object_path, r.line_no): ({f: r[f] for f in FIELDS}, r.malformed)
            for r in df.collect()}


def _entry(path, line_no, fields, malformed):
    return (path, line_no, tuple(fields[f] for f in FIELDS), malformed)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_decode_flow_json_matches_python(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    rows = pq.read_table(f"{folder}/flow_json.parquet").to_pylist()
    want = Counter(_entry(r["object_path"], r["line_no"], *decode(r["body"])) for r in rows)
    got = Counter(_entry(r.object_path, r.line_no, {f: r[f] for f in FIELDS}, r.malformed)
                  for r in intake.decode_flow_json(spark, folder).collect())
    assert got == want, (list((got - want).items())[:2], list((want - got).items())[:2])


# Made-up flow lines covering each rule.
ODD_LINES = [
    '{"src_ip":"10.0.0.1","bytes":12,"packets":3,"start_time":"2024-01-02T03:04:05Z"}',
    '  {"subnet":"subnet-a"}  ',
    '{"bytes":"12"}',
    '{"bytes":12.0}',
    '{"packets":2147483648}',
    '{"bytes":9223372036854775807}',
    '{"bytes":92233720368547758070}',
    '{"start_time":"2024-01-02 03:04:05.123987+02:00"}',
    '{"start_time":"2024-13-02T03:04:05"}',
    '{"start_time":20240102}',
    '{"subnet":null,"protocol":"tcp"}',
    '{"subnet":"a","subnet":"b"}',
    '{"Subnet":"a"}',
    '{"src_ip":"1.2.3.4"} trailing',
    '{"src_ip":"1.2.3.4"',
    '[{"src_ip":"1.2.3.4"}]',
    'null',
    '',
    'not json',
    '{"filename":"x.gz","extra":{"a":[1,2]}}',
]
