"""Shared helpers for the text operators."""
