"""URL templates and page layouts for the crawled sites.

When a site changes its markup or URLs, only this package needs updating.
"""
