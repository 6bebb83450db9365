"""Predefined queries that run analyses on the tables in a warehouse directory.

Each plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Run one by name
with ``python -m starsift query``. Plans that write intermediate output accept its path as an extra
argument and default to the shared scratch directory.

Where a result can be expressed in SQL, a ``<PLAN>_SQL`` constant next to the plan holds a DuckDB
reference query, written for clarity rather than speed. The tests check that the two results match.
"""
