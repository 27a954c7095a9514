"""Runnable examples, each applying a single pipeline operation to a full table.

Like the reports in ``rowloom.plans``, they take ``(spark, data_dir)``. The ``*_sql`` modules
provide equivalent reference queries for the tests.
"""
