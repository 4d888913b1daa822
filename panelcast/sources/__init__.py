"""I/O for input tables, delivered CSV files, stored tables and saved models."""
