"""Client address normalization for allowlist matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, rtrim, substring, when

from sensorloom.functions import ColumnOrName, as_column

ADDRESS_WIDTH = 15


def normalize_address(address: ColumnOrName) -> Column:
    """Lowercase an address and trim trailing spaces."""
    return rtrim(lower(address))


def client_address(host: ColumnOrName) -> Column:
    """Build a lookup key from a logon's host, truncated to the maximum IPv4 address length."""
    return normalize_address(substring(host, 1, ADDRESS_WIDTH))


def subnet_wildcard(address: ColumnOrName) -> Column:
    """Convert ``a.b.c.d`` to ``a.b.c.*``; return null if the address has no dot."""
    address = as_column(address)
    return when(address.contains("."), regexp_replace(address, r"\.[^.]*\z", ".*"))
