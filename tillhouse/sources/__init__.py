"""I/O for source CSV files, warehouse tables and shared scratch storage."""
