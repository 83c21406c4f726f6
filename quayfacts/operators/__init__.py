"""General-purpose, skew-tolerant DataFrame operators that Spark lacks. No key has to fit in one task."""
