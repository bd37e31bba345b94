"""Ingestion, comparison and clustering of headlines from three news sites."""
