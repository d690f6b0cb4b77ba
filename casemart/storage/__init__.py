"""Table storage: published namespaces and scratch space for intermediate results."""
