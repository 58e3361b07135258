"""Reusable DataFrame operators for building jobs.

All are designed for heavy data skew, where a single key may account for a third of all rows.
"""
