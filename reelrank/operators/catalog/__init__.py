"""Movie catalog operators: clean its five tables, denormalize them into nested documents and build reports."""
