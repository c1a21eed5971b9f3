"""Idempotent batch jobs that read landed files and update the store."""
