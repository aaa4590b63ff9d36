"""Structured Streaming jobs that incrementally update the data layers and their monitors.

No job sets a watermark, because data can arrive days late and no rows may be dropped. Every sink
is idempotent, so a job can resume from its checkpoint without data loss or duplicates.
"""
