"""Data sources and sinks: delivered CSV files, the archive and stored tables."""
