"""Text expressions used to clean location keys and derive match keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the state cleaning keeps: ASCII letters, digits and the space.
# Everything else is deleted, not transliterated ('São Paulo' -> 'So Paulo').
NON_ALNUM_PATTERN = "[^a-zA-Z0-9 ]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and no-break spaces stay."""
    return F.trim(_col(c))


def strip_non_alnum(c: Column | str, pattern: str = NON_ALNUM_PATTERN) -> Column:
    """Delete every character matching ``pattern`` (default: not ASCII alnum/space)."""
    return F.regexp_replace(_col(c), pattern, "")


def empty_to_null(c: Column | str) -> Column:
    """'' becomes NULL, mirroring how an empty partition value reads back."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def clean_country(c: Column | str = "country") -> Column:
    """Curated country: NULL as '', then trimmed of U+0020 (case kept)."""
    return trim_spaces(F.coalesce(_col(c), F.lit("")))


def clean_state(c: Column | str = "state") -> Column:
    """Curated state: NULL as '', then stripped to ASCII letters, digits, spaces."""
    return strip_non_alnum(F.coalesce(_col(c), F.lit("")))


def fold_whitespace_lower(c: Column | str) -> Column:
    """Every Unicode whitespace run becomes one space, trimmed, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(_col(c), r"(?U)\s+", " ")))


def normalise_name(c: Column | str) -> Column:
    """Lower-case (Unicode), non letters/digits to spaces, collapse, trim."""
    spaced = F.regexp_replace(F.lower(_col(c)), r"[^\p{L}\p{Nd}]+", " ")
    return F.trim(spaced)


def url_host(c: Column | str = "website_url") -> Column:
    """Host of a URL: text after the first '://' up to '/', '?', '#' or ':',
    lower-cased, without a leading 'www.'. NULL when there is no '://'."""
    c = _col(c)
    host = F.regexp_extract(c, r"://([^/?#:]*)", 1)
    host = F.regexp_replace(F.lower(host), r"^www\.", "")
    return F.when(F.instr(c, "://") > 0, host)
