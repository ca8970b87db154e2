"""Benchmark contamination detection for training corpora, using a positional inverted index."""
