"""Graph algorithms over a DataFrame of edges from ``src`` to ``dst``."""
