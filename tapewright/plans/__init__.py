"""Batch jobs that modify stored tables. All are safe to rerun after an interruption."""
