"""Allow and block rules for URLs (``filters``), looked up in a memory-mapped ``digest_array``."""
