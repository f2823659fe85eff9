"""flowguard: network flow-log compliance and event forwarding on Spark.

Two families of jobs live here:

* Flow-log compliance: read delimited text and gzip JSON flow logs, keep the
  files announced on a topic, test flows against subnet, address and CIDR
  whitelists, and keep violations and per-file compliance counts.
* Event forwarding: decode schemaless JSON request bodies, wrap them in
  collector envelopes, batch them per relay and deliver each batch to a
  collector pool with failover, keeping receipts and dead letters.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code runs on tables and on streams.
"""

__all__ = ["functions", "sources", "operators", "sinks", "streaming", "plans"]
