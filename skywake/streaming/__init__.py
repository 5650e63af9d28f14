"""Structured Streaming versions of the batch jobs.

Files can arrive days late and no row may be dropped, so no stream uses a watermark. State that
grows with history is kept in date-partitioned tables instead of the state store. Each job is
idempotent per micro-batch, which together with checkpointing gives exactly-once results across
restarts.
"""
