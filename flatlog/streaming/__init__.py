"""Structured Streaming versions of the jobs: lines are processed as they land.

Every stream keeps its progress (and any state) in a checkpoint folder, so a stopped stream
restarts where it left off without losing or repeating lines.
"""

__all__ = [
]
