"""Lookups, statistics and audits for rank tables (``id``, ``page_rank``) and name tables (``id``, ``name``)."""
