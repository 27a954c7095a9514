"""Batch jobs and reports, one module per domain.

Each module first defines its jobs, which take DataFrames and caller-supplied output paths. These
are followed by ``(spark, data_dir)`` entry points that run the jobs on the standard tables
described in ``inputs`` and write any output to the shared scratch directory. Each ``*_sql`` module
holds the DuckDB reference queries that the tests compare the corresponding module against.
"""
