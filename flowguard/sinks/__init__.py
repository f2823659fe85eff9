"""Sinks: table locations written once per run, and HTTP delivery of event
batches from the executors."""

from flowguard.sinks.http import deliver_with_failover
from flowguard.sinks.tables import read_table, write_table

__all__ = ["deliver_with_failover", "read_table", "write_table"]
