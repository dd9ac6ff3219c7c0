"""DataFrame operators that Spark lacks, or whose naive implementation sends a hot key through a single task."""
