"""Readers that parse landed files and raw payloads into typed DataFrames."""
