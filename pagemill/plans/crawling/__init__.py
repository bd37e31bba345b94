"""Core crawl jobs: captures, pagination, links, fetch queues and monitoring."""
