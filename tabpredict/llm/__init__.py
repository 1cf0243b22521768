"""Operators that prepare text corpora for training language models: cleaning, de-duplication, mixing, packing."""
