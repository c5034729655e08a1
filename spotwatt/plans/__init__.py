"""Batch jobs, which apply operators to their inputs and write the results."""
