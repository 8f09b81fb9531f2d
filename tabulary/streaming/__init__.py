"""Inbox loads implemented as file streams that resume from checkpoints.

There are no watermarks, because a backfill is valid however late it arrives. Spark's state store
tracks the active files and a candidate table stores their rows, so the result does not depend on
arrival order or batching.
"""
