"""Readers and writers for text formats, delimited files, exports and versioned tables."""
