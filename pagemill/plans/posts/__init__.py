"""Jobs that process social network wall posts."""
