"""Construction and analysis of the user retweet graph.

Iterative jobs checkpoint each step to the shared scratch directory, so losing an executor recomputes at most one step.
"""
