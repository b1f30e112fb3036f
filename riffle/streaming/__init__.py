"""Structured Streaming jobs: counts, parsing, refreshed means and alerts.

Streams read table folders with a declared schema and a checkpoint location,
so a restart resumes after the last committed micro-batch.  Sinks are
``foreachBatch`` functions that write idempotently by batch id or publish a
complete new version of a table, which gives exactly-once results.
"""
