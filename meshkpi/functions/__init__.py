"""Column -> Column building blocks; all of them are Spark built-ins."""
