"""Jobs that load, crawl, search, archive and report on vacancies from two job boards."""
