"""Batch jobs, one module per dataset.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output
also take an ``out_dir``; see ``fitloom.sources.store.Workspace``. Jobs expressible in plain SQL have a
DuckDB reference query in ``sql/<job>.sql``, and the tests compare the two results.
"""
