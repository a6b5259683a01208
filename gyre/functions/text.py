"""Text rules: whitespace cleaning, slugs, id digits, option spelling, names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading / trailing white space, Unicode-aware (plain trim keeps tabs and newlines).
_EDGE_WS = r"(?U)^\s+|\s+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space; null stays null."""
    return F.regexp_replace(_c(col), _EDGE_WS, "")


def clean(col: Column | str) -> Column:
    """Stripped text, with '' turned into null."""
    return F.nullif(strip_ws(col), F.lit(""))


def slug(col: Column | str) -> Column:
    """URL slug: lower-case, runs outside a-z0-9 become '-', edges stripped, '' -> 'item'."""
    s = F.lower(strip_ws(F.coalesce(_c(col), F.lit(""))))
    s = F.regexp_replace(s, "[^a-z0-9]+", "-")
    s = F.regexp_replace(s, "^-+|-+$", "")
    return F.coalesce(F.nullif(s, F.lit("")), F.lit("item"))


def gid_digits(col: Column | str) -> Column:
    """Trailing digits of a global id ('gid://x/Product/12' -> '12'); '' when none."""
    return F.regexp_extract(F.coalesce(_c(col), F.lit("")), r"([0-9]+)$", 1)


def title_case(col: Column | str) -> Column:
    """Each maximal run of Unicode letters starts upper-case, the rest lower-case.

    Non-letter characters are kept as they are ('T-shirt grey' -> 'T-Shirt Grey').
    ``initcap`` alone splits on spaces only, so runs are cut out first.
    """
    runs = F.regexp_extract_all(F.lower(_c(col)), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")


def norm_option(col: Column | str) -> Column:
    """Canonical option value: trimmed; all-upper kept; otherwise title case."""
    v = strip_ws(F.coalesce(_c(col), F.lit("")))
    return (F.when(v == "", F.lit(""))
            .when(v == F.upper(v), v)
            .otherwise(title_case(v)))


# Country aliases fixed on addresses (upper-cased key -> country name).
COUNTRY_ALIASES = {
    "USA": "United States",
    "US": "United States",
    "UK": "United Kingdom",
    "GB": "United Kingdom",
}


def country_fix(col: Column | str) -> Column:
    """'' for null/blank; the alias target for a few fixed aliases; else the trimmed value."""
    key = strip_ws(_c(col))
    up = F.upper(key)
    out = F.when(_c(col).isNull() | (key == ""), F.lit(""))
    for alias, country in COUNTRY_ALIASES.items():
        out = out.when(up == alias, F.lit(country))
    return out.otherwise(key)


def join_names(first: Column, last: Column) -> Column:
    """First and last name joined by one space, null parts skipped; null when both missing."""
    return F.nullif(F.concat_ws(" ", first, last), F.lit(""))


def email_local_part(email: Column) -> Column:
    """Part before the first '@' when the address has one and it is non-empty, else null."""
    return F.when(email.contains("@"),
                  F.nullif(F.substring_index(email, "@", 1), F.lit("")))


def btrim_label(col: Column) -> Column:
    """Strip every leading and trailing space or middle dot (U+00B7)."""
    return F.btrim(col, F.lit(" ·"))
