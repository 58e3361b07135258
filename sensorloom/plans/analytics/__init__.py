"""Reports on the stored readings."""
