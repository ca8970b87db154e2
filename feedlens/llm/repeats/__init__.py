"""Exact substring deduplication across documents using a distributed suffix array."""
