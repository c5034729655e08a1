"""Column expressions that perform no I/O and work in both batch and streaming jobs."""
