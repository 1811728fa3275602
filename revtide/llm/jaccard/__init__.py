"""Exact Jaccard similarity join on word shingles, with prefix filtering on token combinations.

``profiles`` counts shingle frequencies across all documents, ``prefixes`` derives each document's
signatures from those counts, ``candidates`` verifies the documents that share a signature, and
``join`` builds the results from the verified edges.
"""
