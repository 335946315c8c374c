"""Batch jobs that read their sources, write their outputs and exit."""
