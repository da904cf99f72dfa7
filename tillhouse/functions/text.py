"""String helpers that follow the warehouse's length and comparison rules."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def stored_length(text: Column) -> Column:
    """Return the length used for VARCHAR limits: the number of code points, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def normal_form(code: Column) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters. Non-ASCII letters are unchanged."""
    return F.translate(F.trim(code), ascii_lowercase, ascii_uppercase)


def is_used(status: Column) -> Column:
    """Check whether a voucher's status marks it as redeemed, ignoring case and surrounding spaces."""
    return normal_form(status) == "USED"


def join_names(names: Column) -> Column:
    """Join an array of names into a comma-separated string, returning null for an empty array."""
    return F.when(F.size(names) > 0, F.array_join(names, ","))


def to_sql_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
