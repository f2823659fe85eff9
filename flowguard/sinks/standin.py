"""Stand-in collectors: they take requests without a network and answer as a health
log says the real ones did at that time.

With them as the transport, the delivery code can be rehearsed on recorded events.
A collector that accepts a request splits its body into JSON objects and lists them
in its answer, so the receipts show what arrived.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.sinks.http import EVENT_TIME, Transport

# Numbers stay text, so that they keep every digit.
DECODER = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=str, strict=False)
SPACE = re.compile(r"[ \t\r\n]*")


def json_objects(body: str) -> list[dict[str, str]]:
    """The JSON objects that follow one another in ``body``, each as the JSON texts of
    its fields.  Raises ``ValueError`` where there is anything else."""

    def expect(signs: str, at: int) -> int:
        at = SPACE.match(body, at).end()
        if body[at:at + 1] not in tuple(signs):
            raise ValueError(f"expected one of {signs} at {at}")
        return at

    found, at = [], SPACE.match(body).end()
    while at < len(body):
        fields = {}
        at = SPACE.match(body, expect("{", at) + 1).end()
        while body[at:at + 1] != "}":
            name, at = DECODER.raw_decode(body, expect('"', at))
            start = SPACE.match(body, expect(":", at) + 1).end()
            _, at = DECODER.raw_decode(body, start)
            fields[name] = body[start:at]
            at = expect(",}", at)
            at += body[at] == ","
        found.append(fields)
        at = SPACE.match(body, at + 1).end()
    return found


class StandInCollectors:
    """A transport for ``deliver_with_failover``.  ``log`` has for each url its windows in
    order of time: begin and end in microseconds, outcome, status and answer."""

    def __init__(self, log: dict[str, list[tuple]], needs_token: bool = True):
        self.log, self.needs_token = log, needs_token

    def __call__(self) -> Transport:
        return self.answer

    def answer(self, url: str, payload: bytes, headers: dict, timeout: float) -> tuple[int, str]:
        at, windows = int(headers[EVENT_TIME]), self.log.get(url, [])
        last = bisect_right(windows, at, key=lambda w: w[0]) - 1
        begin, end, outcome, status, text = windows[last] if last >= 0 else (at, at, "refused", None, None)
        if outcome != "response" or at >= end:
            raise ConnectionError(outcome if at < end else "refused")
        if headers.get("Content-Type") != "application/json":
            return 415, "Unsupported content type"
        if self.needs_token and "Authorization" not in headers:
            return 401, "Token is required"
        if status != 200:
            return status or 0, text or ""  # the log may lack a status
        try:
            stored = [{"index": json.loads(o.get("index", "null")), "sourcetype": json.loads(o.get("sourcetype", "null")),
                       "event": o.get("event")} for o in json_objects(payload.decode())]
        except ValueError:
            return 400, "Invalid data format"
        return 200, json.dumps({"text": "Success", "stored": stored})


def stand_in_collectors(endpoints: DataFrame, health: DataFrame, needs_token: bool = True) -> StandInCollectors:
    """Stand-ins for ``endpoints`` (``endpoint_id``, ``url``) by their ``health`` log, which
    covers a handful of collectors and travels with the tasks."""
    rows = (health.join(endpoints, "endpoint_id").orderBy("valid_from")
            .select("url", F.unix_micros("valid_from"), F.unix_micros("valid_to"), "outcome", "status", "response_body"))
    log: dict[str, list[tuple]] = {}
    for url, *window in rows.collect():
        log.setdefault(url, []).append(tuple(window))
    return StandInCollectors(log, needs_token)


def stored_events(receipts: DataFrame) -> DataFrame:
    """What the stand-ins hold, from their answers in ``receipts``: each object of a
    delivered batch with its ``slot`` in the request."""
    answer = F.from_json("response_body", "stored array<struct<index:string,sourcetype:string,event:string>>")
    return (receipts.where("delivered").select("relay", "batch_no", "endpoint", F.posexplode(answer["stored"]).alias("slot", "_o"))
            .select("relay", "batch_no", "slot", "endpoint", "_o.index", "_o.sourcetype", "_o.event"))
