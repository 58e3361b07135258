"""Batch jobs and reports, with one package per domain.

Each package implements its logic as functions that take DataFrames and paths. ``queries`` runs them
on a directory of input tables, and ``sql`` provides equivalent DuckDB queries for the tests.
"""
