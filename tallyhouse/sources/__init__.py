"""Input table readers and atomic result storage, so a failed run never exposes partial writes."""
