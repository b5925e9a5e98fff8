"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (tabs, line breaks, no-break and other Unicode spaces),
# as a Java regex property.
_UNICODE_SPACE = r"\p{IsWhite_Space}"


def trim_spaces(col: Column) -> Column:
    """Remove U+0020 spaces at both ends; tabs and other spaces are kept."""
    return F.trim(col, F.lit(" "))


def normalize_key_part(col: Column) -> Column:
    """Strip all Unicode white space at both ends and lower-case the text."""
    stripped = F.regexp_replace(
        col, F.lit(f"^{_UNICODE_SPACE}+|{_UNICODE_SPACE}+$"), F.lit(""))
    return F.lower(stripped)


def email_domain(email: Column) -> Column:
    """Lower-cased text after the last '@'; null without an '@'."""
    at = F.locate("@", F.reverse(email))
    return F.when(at > 0, F.lower(F.substring_index(email, "@", -1)))


def blank_text(col: Column) -> Column:
    """True for '' or text made only of U+0020 spaces."""
    return F.regexp_like(col, F.lit(r"^ *\z"))
