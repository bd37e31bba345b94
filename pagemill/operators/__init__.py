"""Site-agnostic ``DataFrame -> DataFrame`` transformations."""
