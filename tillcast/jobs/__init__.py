"""Batch jobs that write tables or update them incrementally."""
