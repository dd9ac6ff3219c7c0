"""Row-level transformations. All but Unicode normalization use Spark's built-in functions and run in the JVM."""
