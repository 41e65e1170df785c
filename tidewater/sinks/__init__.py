"""Batch writers.  Stream writers are in ``tidewater.streaming.sinks``."""
