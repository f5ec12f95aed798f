"""Structured Streaming versions of the ingest jobs.

Every job keeps its progress in a checkpoint folder under the session's
``spark.checkpoint.dir``, so a stopped job restarts where it left off; sinks
are either Spark's exactly-once file sink or per-batch partitions that a
replayed batch overwrites, so nothing is lost or written twice."""
