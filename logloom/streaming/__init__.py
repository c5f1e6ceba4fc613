"""Structured Streaming jobs: per-batch, running and windowed word counts,
running province counts, abuse detectors with their sinks, and custom keyed
state.  Each builder returns a streaming DataFrame; ``runner`` starts it
against a checkpoint and a sink."""
