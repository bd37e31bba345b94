"""Jobs that clean raw selector results."""
