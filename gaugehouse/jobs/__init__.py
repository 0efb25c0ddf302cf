"""Batch jobs that modify a store's tables. Each is safe to rerun after an interruption."""
