"""Typed scans of the marketplace tables and the request log, and file sinks."""
