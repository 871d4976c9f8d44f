"""DataFrame-to-DataFrame steps of the gradebook."""
