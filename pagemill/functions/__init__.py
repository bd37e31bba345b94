"""``Column -> Column`` cleaning functions. All are native Spark expressions."""
