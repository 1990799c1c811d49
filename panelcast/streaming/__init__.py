"""Tables maintained incrementally from the stream of store reports.

A report may correct any day, however old, so no watermark could safely expire state. The streaming
queries are therefore stateless. Each micro-batch is merged into persisted tables, from which the
affected results are recomputed. Every step is idempotent, so nothing is double-counted when Spark
replays a batch after a restart.

Each job takes a session, an input folder and an output folder. It processes the reports that have
arrived since its last run with that output folder, and returns its output table.
"""
