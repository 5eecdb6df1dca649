"""Structured Streaming jobs: feeds read as streams, checkpointed, with idempotent per-batch writes.

No stream uses an event-time watermark: late rows must count, and every state here is either the
landing table itself or a small per-source aggregate.
"""
