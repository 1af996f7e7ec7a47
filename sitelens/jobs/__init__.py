"""Batch jobs that read inputs, apply operators and publish the results."""
