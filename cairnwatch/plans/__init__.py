"""Batch jobs and reports.

Each module contains DataFrame transformations, jobs that also write output, and queries with the
signature ``name(spark, data_dir)`` that run them on a directory of archived tables. The ``*_sql``
modules provide equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
