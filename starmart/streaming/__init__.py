"""Structured Streaming jobs over the change feeds.

Every job keeps its progress in a checkpoint folder, so it can be stopped and
restarted, and makes each micro-batch idempotent, so a replayed batch changes
nothing.
"""
