"""Operators that prepare crawled text as training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Each module implements one DataFrame
operator, and :mod:`pagemill.llm.jobs` applies them to the tables in a data directory. The rest of
the library does not depend on this package.
"""
