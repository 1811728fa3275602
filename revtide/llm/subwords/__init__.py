"""SentencePiece encoding, decoding and token counting using best-path search on a piece lattice.

``model`` defines the lattice for unigram and BPE model files, ``maxplus`` finds the best path
across chunks, and ``encoding`` and ``counting`` provide the Spark operators.
"""
