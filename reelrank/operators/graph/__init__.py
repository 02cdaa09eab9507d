"""Operators for directed graphs.

``edges`` is a table of (``src``, ``dst``) with one row per edge occurrence. Duplicate edges and self-loops count.
Rows with a null endpoint are ignored, and the vertices are the endpoints of the rest. Ids may be integers or strings.
"""
