"""Composed plans: the gradebook, command-style runs and incremental regrades."""
