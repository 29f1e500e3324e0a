"""Batch jobs that write to a warehouse. Each fails safely and can be rerun."""
