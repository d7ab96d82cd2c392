"""End-to-end jobs.

Each job has a pure form taking DataFrames and returning a DataFrame, and a
``run_<job>(spark, root)`` form that reads the tables under ``root`` and
applies the pure form with its default parameters.  Where a job's answer can
be stated in plain SQL, the module keeps that SQL beside the job, named for
what it computes; the tests run it in DuckDB against the same tables.
"""
