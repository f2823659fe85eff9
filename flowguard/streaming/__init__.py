"""Structured Streaming jobs: violations tables, per-file counters, the
metrics changelog and per-relay batching, each checkpointed and safe to
restart."""
from flowguard.streaming.runner import run_to_completion

__all__ = [
           "run_to_completion"
           ]
