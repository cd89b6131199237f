"""I/O for source tables, servicer files, stored results and the shared workspace."""
