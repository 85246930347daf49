"""I/O for input tables, raw text files, scratch space and stored results."""
