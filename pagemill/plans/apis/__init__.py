"""JSON API lookups for code repositories and weather data."""
