"""Batch jobs that take paths and tables, run the operators and write the results."""
