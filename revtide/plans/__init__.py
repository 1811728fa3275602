"""Batch jobs. Each takes a session and a source of billing tables and returns a DataFrame."""
