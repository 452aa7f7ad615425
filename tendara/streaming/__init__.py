"""Structured Streaming versions of the event-shaped jobs.

Each stream reads the request log as files arriving over time, keeps its
progress in a checkpoint folder on shared storage, and writes each
micro-batch under its batch id, so a batch replayed after a restart replaces
its own output instead of adding to it.
"""
