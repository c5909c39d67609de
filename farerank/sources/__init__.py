"""I/O for input tables, ranking outputs and shared scratch storage."""
