"""The two date rules of the loads.

Gift rows use the UTC calendar date of processedAt (a text without zone is
read as UTC); sales orders and membership gifts use its first ten characters.
Neither depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: 'T' or space, optional fraction, optional 'Z' or +hh:mm offset.
ISO_TIMESTAMP = (r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
                 r"(Z|[+-]\d{2}:?\d{2})?$")


def is_iso_timestamp(col: Column) -> Column:
    """True when the text is an ISO-8601 timestamp of the accepted shapes."""
    return col.rlike(ISO_TIMESTAMP)


# A zone or offset at the end of an ISO-8601 text.
_HAS_ZONE = r"(Z|[+-]\d{2}:?\d{2})$"
# Date-time to the minute, without seconds (Spark's parser wants seconds before a zone).
_NO_SECONDS = r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(Z|[+-]\d{2}:?\d{2})?$"
_SECONDS_PER_DAY = 86400


def parse_instant(col: Column) -> Column:
    """Instant of an ISO-8601 text; null when missing or unparsable.

    A text without zone is read as UTC whatever the session time zone is, and
    a time given to the minute reads as that minute's first second.
    """
    full = F.regexp_replace(col, _NO_SECONDS, "$1:00$2")
    utc_text = F.when(full.rlike(_HAS_ZONE), full).otherwise(F.concat(full, F.lit("Z")))
    return F.when(is_iso_timestamp(col), F.try_to_timestamp(utc_text))


def utc_date(col: Column) -> Column:
    """UTC date 'yyyy-MM-dd'; unparsable text gives its first 10 characters, null gives ''.

    The day is counted from epoch seconds, so the session time zone plays no part.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(parse_instant(col)) / _SECONDS_PER_DAY))
    return F.coalesce(day.cast("string"), F.substring(col, 1, 10), F.lit(""))


def first10(col: Column) -> Column:
    """First ten characters, '' when null."""
    return F.coalesce(F.substring(col, 1, 10), F.lit(""))


def leading_date(col: Column) -> Column:
    """Date that the text starts with, as 'yyyy-MM-dd'; null when it starts with no calendar date."""
    day = F.substring(col, 1, 10)
    return F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.to_date(F.try_to_timestamp(day, F.lit("yyyy-MM-dd"))))
