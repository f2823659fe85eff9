"""Sources: landed text and JSON flow objects, the announcement topic and the
relays' request bodies, each turned into typed rows."""
from flowguard.sources.events import decode_events

__all__ = ["decode_events"
           
           ]
