"""Batch jobs, one package per domain.

In each package the modules take and return DataFrames, ``queries.py`` exposes the jobs as functions of
``(spark, data_dir)`` over a folder of input tables, and ``sql/`` holds the reference SQL used by the tests.
"""
