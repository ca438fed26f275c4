"""Batch jobs that read the input tables, run analyses and publish the results."""
