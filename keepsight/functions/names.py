"""Safely embed data-derived column names and values in expressions, even if they contain special characters."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, parse_json


def quote_identifier(name: str) -> str:
    """Quote a column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quote_identifier(name))


def array_literal(values: list, dtype: str) -> Column:
    """Build an array literal, passing all elements to the JVM in a single call."""
    return parse_json(lit(json.dumps(values))).cast(dtype)
