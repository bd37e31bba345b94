"""Read inputs and write results, always with explicit schemas."""
