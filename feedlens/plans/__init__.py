"""Predefined queries. Each takes a session and a data directory (see ``sources.dataset``) and returns a DataFrame.

They show how the operators and jobs fit together, using the search form's default request where one is needed.
Queries that write use a copy in the scratch directory and never modify the data directory. Most modules have
a ``_sql`` counterpart with equivalent DuckDB SQL, which the tests use as a reference.
"""
