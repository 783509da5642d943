"""Structured Streaming jobs that apply the batch steps to each micro-batch, with one commit per batch.

No job sets an event-time watermark, so late-arriving sales and snapshots are always processed.
"""
