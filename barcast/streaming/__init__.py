"""Structured Streaming jobs that update tables incrementally.

Corrections can arrive years late, so no stream uses a watermark. Every micro-batch is applied as an
idempotent upsert; batch boundaries, arrival order and restarts do not affect the result.
"""
