"""ISO-8601 timestamp parsing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date, or a date-time with 'T' or a space, seconds, an optional fraction
# and an optional 'Z' or numeric offset.
ISO_PATTERN = (r"^(\d{4}-\d{2}-\d{2})"
               r"(?:[T ](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)(Z|[+-]\d{2}(?::?\d{2})?)?)?\z")


def parse_iso_timestamp(text: Column) -> Column:
    """Read ISO-8601 text as a UTC instant; any other text gives null.

    A date alone is midnight UTC and a missing offset means UTC, so the result
    is the same in every session time zone. RFC 1123 dates, 'dd/MM/yyyy',
    epoch digits, empty text and impossible dates give null.
    """
    date = F.regexp_extract(text, ISO_PATTERN, 1)
    time = F.regexp_extract(text, ISO_PATTERN, 2)
    zone = F.regexp_extract(text, ISO_PATTERN, 3)
    normalized = F.concat(
        date, F.lit("T"),
        F.when(time == "", F.lit("00:00:00")).otherwise(time),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    return F.when(F.regexp_like(text, F.lit(ISO_PATTERN)), normalized.try_cast("timestamp"))


def strict_timestamp(text: Column, parsed: Column) -> Column:
    """Fail the query when non-null text does not parse (strict mode)."""
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("unparseable timestamp: "), text))
                  ).otherwise(parsed)
