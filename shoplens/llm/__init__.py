"""Operators that prepare training text and search its vectors: quality rules, near-duplicate and
passage detection, secret and licence scans, toxicity and perplexity scores, tokenising, packing and
exact top-k search. Nothing else in the library depends on this package."""
