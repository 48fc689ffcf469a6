"""I/O for daily CSV files, tables and the shared workspace directory."""
