"""Loading, reading and maintaining the star store."""
