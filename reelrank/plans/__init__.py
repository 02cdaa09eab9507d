"""Execution strategies Catalyst does not apply itself: durable lineage truncation, skew-resistant joins and ordering."""
