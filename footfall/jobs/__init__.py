"""Batch jobs that write their results to caller-provided destinations."""
