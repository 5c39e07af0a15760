"""Named queries: each takes a session and a directory of raw Parquet tables and returns a DataFrame.

A query cleans its input tables and runs one analysis with default settings. Queries that can be
expressed in plain SQL have a reference ``.sql`` file of the same name in their package; see
``statements``.
"""
