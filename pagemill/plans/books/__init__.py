"""Bookshop jobs: catalog, images, item ingestion and reports."""
