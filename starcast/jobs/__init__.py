"""Batch jobs that publish results to a path. Each is safe to interrupt and rerun."""
