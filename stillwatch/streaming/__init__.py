"""Structured Streaming jobs.

Each ``start_*`` function returns a running query that can be restarted from its checkpoint and
produces the same results regardless of micro-batch boundaries.
"""
