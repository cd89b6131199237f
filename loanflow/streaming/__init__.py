"""Structured Streaming jobs that incrementally update stored results.

Snapshots can arrive months late and must still be processed, so no job uses a watermark. Each job
produces the same final result regardless of batch boundaries, input order or restarts.
"""
