"""Strict parsers for string columns. Unparseable values become null."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    lower,
    regexp_replace,
    trim,
    when,
)

from sensorloom.functions import ColumnOrName, as_column

DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``; an extra trailing newline fails."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def matching_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Return the string if it fully matches ``pattern``, otherwise null."""
    return when(matches(text, pattern), as_column(text))


def literal_alternation(literals: Iterable[str]) -> str:
    """Build a regex that matches any of the given literal strings."""
    return "|".join(re.escape(literal) for literal in literals)


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal as a double. ``NaN``, exponents and decimal commas become null."""
    return matching_or_null(text, DECIMAL_PATTERN).try_cast("double")


def whole_number(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse a signed integer; return null if it is invalid or overflows ``data_type``."""
    return matching_or_null(text, "-?[0-9]+").try_cast(data_type)


def numeric_id(text: ColumnOrName) -> Column:
    """Parse a vendor id of 1 to 18 digits, which always fits in a bigint."""
    return matching_or_null(text, "[0-9]{1,18}").try_cast("bigint")


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace infinities and NaN (which Spark orders above infinity) with null."""
    number = as_column(number)
    return when(F.abs(number) < float("inf"), number)


def strict_flag(text: ColumnOrName) -> Column:
    """Parse exactly ``True`` or ``False`` as a boolean; anything else becomes null."""
    text = as_column(text)
    return when(text == "True", True).when(text == "False", False)


def loose_flag(text: ColumnOrName) -> Column:
    """Return false for exactly ``False`` and true for anything else, including null."""
    return ~as_column(text).eqNullSafe("False")


def normalize_name(name: ColumnOrName) -> Column:
    """Trim and lowercase a name for comparison in the store."""
    return lower(trim(name))


def strip_non_alphanumeric(text: ColumnOrName) -> Column:
    """Remove non-alphanumeric characters so the string is safe as a sheet or file name."""
    return regexp_replace(text, r"[^\p{L}\p{N}]", "")


def first_true_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all true conditions."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
