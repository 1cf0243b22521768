"""Incremental ingestion with Structured Streaming: file sources with declared schemas, idempotent sinks and
keyed tables updated by partition-scoped upserts."""
