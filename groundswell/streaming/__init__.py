"""Structured Streaming jobs. Each takes a streaming DataFrame, its outputs and a `StreamJob`."""
