"""The batch jobs, one sub-package per subject.

In each, ``jobs`` has the entry points, which take a session and a snapshot folder; the other modules
hold the logic as functions from DataFrames to DataFrames. A ``.sql`` file states a result a second
time, in DuckDB's SQL, and the tests hold the job to it.
"""
