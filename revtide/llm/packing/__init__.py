"""Pack tokenized documents into fixed-length training sequences.

``pieces`` tokenizes and splits the documents, ``patterns`` builds a packing plan from the histogram
of piece lengths, and ``sequences`` assigns each piece a sequence and an offset.
"""
