"""Structured Streaming jobs over live posting polls: keyed merge, counters, windows, quarantine."""
