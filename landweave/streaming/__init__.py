"""Structured Streaming jobs that update tables incrementally between nightly builds.

Each job stores its checkpoint and tables in one output folder. Every write is tagged with its batch
ID, so replaying a batch after a restart completes the missing writes and skips the committed ones.
No job sets a watermark: edits can arrive weeks late and must never be dropped.
"""
