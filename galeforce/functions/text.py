"""Column predicates and conversions for raw text fields.

Raw extracts carry every field as text. These helpers decide what counts as blank, digits or a
plain decimal number, so that every job applies the same rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL_DIGITS = r"^[0-9]+\z"
PLAIN_DECIMAL = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
BLANK = r"^\s*\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for null, empty or whitespace-only text."""
    c = col_of(c)
    return c.isNull() | c.rlike(BLANK)


def blank_to_null(c: Column | str) -> Column:
    """Null for blank text, the text unchanged otherwise."""
    c = col_of(c)
    return F.when(~is_blank(c), c)


def is_all_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits; null for null input."""
    return col_of(c).rlike(ALL_DIGITS)


def is_plain_decimal(c: Column | str) -> Column:
    """True when the text is digits with at most one decimal point (``4``, ``10.5``, ``.5``)."""
    return col_of(c).rlike(PLAIN_DECIMAL)


def decimal_or_null(c: Column | str) -> Column:
    """The value of plain decimal text as a double; null for anything else."""
    c = col_of(c)
    return F.when(is_plain_decimal(c), c.try_cast("double"))


def unsigned_int_or_null(c: Column | str) -> Column:
    """The value of unsigned integer text as an int; null for anything else or on overflow."""
    c = col_of(c)
    return F.when(is_all_digits(c), c.try_cast("int"))


def trimmed_code_number(c: Column | str) -> Column:
    """A station code read as an integer after trimming spaces; null unless it is all digits."""
    t = F.trim(col_of(c))
    return F.when(is_all_digits(t), t.try_cast("long"))
