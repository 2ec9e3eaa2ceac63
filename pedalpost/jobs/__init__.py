"""Batch jobs that read source files and write reports or tables."""
