"""Structured Streaming versions of the incremental jobs.

Every job reads a file stream, keeps its progress and state in a
checkpoint folder, and writes through :class:`~tastemap.streaming.sinks.UpsertLog`
or a file sink, so stopping and restarting never loses or repeats rows.
"""
