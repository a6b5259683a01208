"""Column -> Column helpers shared by the operators (all JVM-side expressions)."""

from gyre.functions.dates import first10, is_iso_timestamp, parse_instant, utc_date
from gyre.functions.numbers import cents_to_money, lenient_decimal, optional_decimal
from gyre.functions.text import (
    btrim_label,
    clean,
    country_fix,
    email_local_part,
    gid_digits,
    join_names,
    norm_option,
    slug,
    strip_ws,
    title_case,
)

__all__ = [
    "btrim_label", "cents_to_money", "clean", "country_fix", "email_local_part",
    "first10", "gid_digits", "is_iso_timestamp", "join_names", "lenient_decimal",
    "norm_option", "optional_decimal", "parse_instant", "slug", "strip_ws",
    "title_case", "utc_date",
]
