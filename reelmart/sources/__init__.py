"""Data sources and sinks: landing files, the film service and Parquet tables."""
