"""Column predicates and replacements for the field rules.

Patterns are Java regular expressions anchored with ``\\A`` and ``\\z`` so
that they must match the whole value; Java's ``$`` would also accept a final
line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import normalized_text

# One address and nothing else: local part, '@', domain, '.', 2+ letter
# top-level domain, optionally one final newline.
EMAIL_PATTERN = "\\A[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{2,}\\n?\\z"
# A headcount: digits, optionally one '-' or '+' and more digits.
SIZE_RANGE_PATTERN = "\\A[0-9]+([-+][0-9]*)?\\z"
# A founding year: exactly four digits.
YEAR_PATTERN = "\\A[0-9]{4}\\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c) -> Column:
    """Cast to string so that a numeric column can hold a text marker."""
    return _col(c).cast("string")


def matches(c, pattern: str) -> Column:
    """True when the whole value matches; NULL gives false."""
    return F.coalesce(as_text(c).rlike(pattern), F.lit(False))


def email_ok(c) -> Column:
    return matches(c, EMAIL_PATTERN)


def size_range_ok(c) -> Column:
    return matches(c, SIZE_RANGE_PATTERN)


def year_ok(c) -> Column:
    return matches(c, YEAR_PATTERN)


def keep_if(ok: Column, c, fallback: str) -> Column:
    return F.when(ok, as_text(c)).otherwise(F.lit(fallback))


def valid_email(c, fallback: str = "unknown") -> Column:
    return keep_if(email_ok(c), c, fallback)


def valid_size_range(c, fallback: str = "Unknown") -> Column:
    return keep_if(size_range_ok(c), c, fallback)


def valid_year(c, fallback: str = "Unknown") -> Column:
    return keep_if(year_ok(c), c, fallback)


def capped(c, limit: int, fallback: str = "Unknown") -> Column:
    """Replace a value longer than ``limit`` characters; never truncate."""
    return F.when(F.length(_col(c)) > limit, F.lit(fallback)).otherwise(_col(c))


def too_long_after_normalizing(c, limit: int) -> Column:
    """True when the normalised value exceeds ``limit``; NULL gives false."""
    return F.coalesce(F.length(normalized_text(c)) > limit, F.lit(False))


def email_address(c) -> Column:
    """Comparable address: a valid value lower-cased without its final
    newline; NULL when the value is not one valid address."""
    return F.when(email_ok(c), F.lower(F.regexp_replace(_col(c), "\\n\\z", "")))
