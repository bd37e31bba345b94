"""Crawling, reporting and graph analysis of follower relationships on a blog platform."""
