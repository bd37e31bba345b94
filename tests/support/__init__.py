"""Test data and pure-Python reference implementations of the jobs."""
