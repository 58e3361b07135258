"""Column expressions that use only Spark's built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return a ``Column`` given either a column or its name, as Spark's functions accept."""
    return col(column) if isinstance(column, str) else column


def exact_column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
