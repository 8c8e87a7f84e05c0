"""Text cleaning and display expressions, all built-in (JVM-side) functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: Java's Unicode \s plus
# the four information separators U+001C..U+001F.
_OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Bullet shown in place of hidden phone digits.
BULLET = "•"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lower_email(col: str | Column) -> Column:
    """Full Unicode lower case; no trimming or validation, NULL stays NULL."""
    return F.lower(_c(col))


def digits_only(col: str | Column) -> Column:
    """Remove every character that is not a Unicode decimal digit.

    Full-width and other script digits stay (``\\D`` would drop them); a value
    without digits becomes ``''`` and NULL stays NULL.
    """
    return F.regexp_replace(_c(col), r"\P{Nd}", "")


def blank_if_null(col: str | Column) -> Column:
    return F.coalesce(_c(col), F.lit(""))


def strip_unicode(col: str | Column) -> Column:
    """Strip Unicode white space (tabs, newlines, NBSP, ...) at both ends only."""
    return F.regexp_replace(_c(col), _OUTER_SPACE, "")


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, a space, last name, with outer white space removed."""
    return strip_unicode(F.concat(blank_if_null(first), F.lit(" "), blank_if_null(last)))


def mask_phone(col: str | Column, keep: int = 4) -> Column:
    """Seven bullets and the last ``keep`` characters; NULL for NULL or ''."""
    c = _c(col)
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit(BULLET * 7), F.right(c, F.lit(keep)))
    )


def contains_ignore_case(col: str | Column, term: str | Column) -> Column:
    """Literal substring test after full Unicode lower-casing of both sides (no wildcards)."""
    t = F.lit(term) if isinstance(term, str) else term
    return F.contains(F.lower(_c(col)), F.lower(t))
