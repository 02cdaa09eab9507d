"""Structured Streaming jobs.

Each job takes streaming DataFrames from any source and one directory for its tables and checkpoints, and returns
a ``StreamJob``. When restarted on the same directory, a job resumes without losing or duplicating input.
"""
