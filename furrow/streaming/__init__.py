"""Structured Streaming versions of the ingestion jobs.

These jobs use no watermarks, because figures can be revised years later and late data must not be
dropped. Writes are keyed by micro-batch ID, so replaying a batch after a restart is
idempotent.
"""
