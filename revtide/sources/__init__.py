"""Schemas and readers for the nine billing tables."""
