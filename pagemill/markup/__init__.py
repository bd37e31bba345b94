"""Per-page HTML parsing helpers for :mod:`pagemill.operators.extract`.

Spark's ``xpath`` accepts only well-formed XML, so selecting elements from real-world HTML is the
only step that runs in Python. It returns raw strings; all cleaning happens downstream in Spark.
"""
