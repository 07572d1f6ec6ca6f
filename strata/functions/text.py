"""Text rules of the warehouse, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The warehouse's e-mail address pattern: one or more ASCII letters, digits or
# . _ % + -; an at sign; one or more ASCII letters, digits, dots or hyphens; a
# dot; two or more ASCII letters.  \A and \z anchor the whole value (a plain $
# would also accept a value ending in a line feed).
EMAIL_PATTERN = r"\A[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_full(c: str | Column) -> Column:
    """Full Unicode upper case ('ß' becomes 'SS'); NULL stays NULL."""
    return F.upper(col_of(c))


def title_case(c: str | Column) -> Column:
    """Title case where only spaces separate words.

    Every letter is lower-cased, then the first character after each space
    (and at the start) is upper-cased, so hyphens and apostrophes do not start
    a word: 'anne-sophie' gives 'Anne-sophie'.  Spaces are kept as they are.
    """
    return F.initcap(col_of(c))


def is_valid_email(c: str | Column) -> Column:
    """True when the whole value is a well-formed address, false otherwise.

    NULL and the empty string are invalid (false, never NULL).
    """
    c = col_of(c)
    return F.coalesce(c.rlike(EMAIL_PATTERN), F.lit(False))


def normalised_key(c: str | Column) -> Column:
    """Spelling-insensitive grouping key: trimmed at both ends, upper-cased.

    Empty values become NULL.  Only spaces are trimmed.
    """
    trimmed = F.upper(F.btrim(col_of(c), F.lit(" ")))
    return F.when(trimmed == F.lit(""), F.lit(None).cast("string")).otherwise(trimmed)


def normalised_email(c: str | Column) -> Column:
    """Address used to match customers: trimmed, fully lower-cased, NULL if empty."""
    trimmed = F.lower(F.btrim(col_of(c), F.lit(" ")))
    return F.when(trimmed == F.lit(""), F.lit(None).cast("string")).otherwise(trimmed)
