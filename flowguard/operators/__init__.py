"""DataFrame operators.  Each takes and returns DataFrames and composes with
``DataFrame.transform``; stateless ones work unchanged on streams.

* ``compliance``: whitelist tests by subnet, exact address and CIDR range.
* ``metrics``: per-file counts, running counts, summaries and metric rows.
* ``changelog``: add / retract views of changing per-file counts.
* ``intake``: announcement matching and intake monitoring.
* ``forwarding``: envelopes, batches, payloads, endpoint order, failover.
* ``ordering``: running totals that split hot groups into order ranges.
"""
