"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Outer white space of any kind: ASCII white space, Unicode space separators
# (no-break space, narrow no-break space, ideographic space, ...), the
# information separators U+001C-U+001F and next-line U+0085.
_ANY_SPACE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}\x{FEFF}]"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    return F.trim(col_of(c))


def normalize_upper(c: Column | str) -> Column:
    """Trim outer U+0020 spaces and upper-case (diagnosis codes)."""
    return F.upper(F.trim(col_of(c)))


def normalize_lower(c: Column | str) -> Column:
    """Trim outer U+0020 spaces and lower-case (drug names, routes)."""
    return F.lower(F.trim(col_of(c)))


def strip_any_space(c: Column | str) -> Column:
    """Remove outer white space of any kind (spaces, tabs, no-break spaces)."""
    return F.regexp_replace(col_of(c), f"^{_ANY_SPACE}+|{_ANY_SPACE}+$", "")


def is_blank(c: Column | str) -> Column:
    """True for '' and for text made only of spaces, tabs and no-break spaces."""
    return col_of(c).rlike("^[ \\t\\x{A0}]*\\z")
