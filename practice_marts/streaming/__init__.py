"""Structured Streaming jobs that update tables incrementally as rows arrive.

Sessions can arrive weeks late or be dated years in the future, so no watermark is safe, and a
state store would grow to duplicate each table. The target tables serve as the state instead:
each micro-batch is merged into the affected dates, so late data is never dropped.
"""
