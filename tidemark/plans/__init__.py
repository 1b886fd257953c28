"""Jobs: each takes ``(spark, source_dir)`` and returns a DataFrame."""
