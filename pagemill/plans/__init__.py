"""Batch jobs, grouped by domain.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame; its options are keyword
arguments. Jobs that persist results take a ``warehouse`` directory. Each module also defines the
``DataFrame -> DataFrame`` transformations that its jobs are built from.
"""
