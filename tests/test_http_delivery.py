"""Delivery from the executors with failover, driven by a scripted
transport: every outcome gives the expected receipt, and no socket is
opened."""

from __future__ import annotations

from http.client import BadStatusLine

from flowguard.sinks.http import deliver_with_failover

SCHEMA = "relay string, batch_no bigint, payload string, endpoints array<string>"


def _scripted_transport():
    # Made-up collector urls and answers for this test.
    script = {"http://down": "timeout", "http://busy": (503, "busy"),
              "http://ok": (200, '{"text":"Success"}'), "http://bad": (400, "no data"),
              "http://gone": "refused", "http://garbled": "garbled"}

    def build():
        def send(url, payload, headers, timeout):
            outcome = script[url]
            if outcome == "timeout":
                raise TimeoutError("timed out")
            if outcome == "refused":
                raise ConnectionRefusedError("refused")
            if outcome == "garbled":
                raise BadStatusLine("?")
            assert headers["Content-Type"] == "application/json"
            assert headers["Idempotency-Key"].count(":") == 1
            return outcome
        return send
    return build


BATCHES = [
    ("r1", 0, "{}{}{}", ["http://down", "http://ok", "http://bad"]),
    ("r1", 1, "{}{}{}", ["http://busy", "http://ok"]),
    ("r2", 0, "[{},null,{}]", ["http://bad", "http://ok"]),
    ("r2", 1, None, ["http://down", "http://gone"]),
    ("r3", 0, "{}", []),
    (None, 7, "{}", ["http://ok"]),
    ("r4", 0, "{}", ["http://garbled", "http://ok"]),
]


def _receipts(spark, retry=()):
    df = spark.createDataFrame(BATCHES, SCHEMA).repartition(3)
    out = deliver_with_failover(df, token_env=None, retry_statuses=retry,
                                transport=_scripted_transport())
    return {(r.relay, r.batch_no): (r.endpoint, r.attempts, r.status, r.delivered)
            for r in out.collect()}


def test_failover_stops_at_any_answer(spark):
    got = _receipts(spark)
    assert got == {
        ("r1", 0): ("http://ok", 2, 200, True),
        ("r1", 1): ("http://busy", 1, 503, False),
        ("r2", 0): ("http://bad", 1, 400, False),
        ("r2", 1): (None, 2, 500, False),
        ("r3", 0): (None, 0, 500, False),
        (None, 7): ("http://ok", 1, 200, True),
        ("r4", 0): ("http://ok", 2, 200, True),
    }


def test_retry_statuses_fail_over(spark):
    got = _receipts(spark, retry=(503,))
    assert got[("r1", 1)] == ("http://ok", 2, 200, True)
    assert got[("r2", 0)] == ("http://bad", 1, 400, False)
