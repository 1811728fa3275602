"""Streaming jobs. Each run processes the files that arrived since the previous run, then returns.

Payments and corrections can arrive years late and must still count, so no job sets a watermark.
"""
