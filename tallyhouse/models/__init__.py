"""Machine learning jobs. Each job is a function that takes ``(spark, data_dir)`` and returns a DataFrame."""
