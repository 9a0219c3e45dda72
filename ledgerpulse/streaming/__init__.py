"""Structured Streaming jobs that update tables incrementally as files land in the raw tables.

Each job stores its tables and checkpoint under `output`. When restarted with the same folder, it
resumes from the checkpoint without losing or duplicating rows.
"""
