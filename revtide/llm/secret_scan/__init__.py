"""Credential detection and redaction using only built-in Spark functions.

``candidates`` finds possible secrets with a high-recall regex, ``features`` extracts their
features, and the random ``forest`` filters out false positives. ``scan`` provides the operators,
and ``starter`` generates synthetic training data for use until reviewed findings are available.
"""
