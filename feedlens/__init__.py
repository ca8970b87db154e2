"""Load tweet feeds into tables, and search and analyse them, on Apache Spark."""
