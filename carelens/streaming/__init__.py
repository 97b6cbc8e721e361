"""Structured Streaming jobs: typed ingest, keyed upserts and arrival counts.

Every job runs with a checkpoint under the session's ``spark.checkpoint.dir``
and survives stops and restarts without losing or doubling rows: the file
sink commits through its metadata log, and upserts commit whole table
versions keyed by batch id, so a replayed batch rewrites its own version.
"""
