"""Data I/O: CSV files, raw CSV lines, declared schemas and persisted tables."""
