"""Exact top-k inner product search (``top_k``) over a sharded ``impact_index``."""
