"""Replay, landing and continuously maintained tables with Structured Streaming."""
