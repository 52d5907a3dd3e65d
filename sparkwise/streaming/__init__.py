"""Structured Streaming jobs: A/B counters and the content change feed, both restartable from a
checkpoint and idempotent when a micro-batch is replayed."""
