"""Batch jobs that write their results to caller-supplied paths. Run them with ``python -m reelrank``."""
