"""Batch jobs that write files or modify the warehouse."""
