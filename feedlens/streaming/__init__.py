"""Structured Streaming jobs that consume a feed directory.

Feeds replay tweets and deliver some of them days late. Results must not depend on duplicates, late data or
micro-batch boundaries. A watermark would drop late lines, so the jobs keep their state in tables instead.
Each batch writes only its changes and joins only the state that it affects.
"""
