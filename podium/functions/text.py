"""Text normalisation: trimming, country codes, team flags and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_COUNTRY = "ZZ"
# Country spellings that mean "unknown" after trimming and upper-casing.
# NA is Namibia's ISO code but the source data uses it for "not available".
UNKNOWN_COUNTRY_TOKENS = ("", "NA", "UNK", "XX")
# Team-flag spellings, compared lower-cased after trimming spaces.
TRUE_FLAGS = ("1", "true", "yes", "y")
FALSE_FLAGS = ("0", "false", "no", "n")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other spaces stay."""
    return F.trim(_c(col))


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")


def normalize_country(col: Column | str, unknown_tokens=UNKNOWN_COUNTRY_TOKENS) -> Column:
    """Trim and upper-case a country code; NULL and unknown tokens become ``ZZ``."""
    code = F.upper(F.trim(_c(col)))
    return F.when(code.isNull() | code.isin(*unknown_tokens), F.lit(UNKNOWN_COUNTRY)).otherwise(code)


def normalize_flag(col: Column | str) -> Column:
    """Map team-flag text to 1, 0 or NULL as ``tinyint``, ignoring case and edge spaces."""
    flag = F.lower(F.trim(_c(col).cast("string")))
    return (
        F.when(flag.isin(*TRUE_FLAGS), F.lit(1))
        .when(flag.isin(*FALSE_FLAGS), F.lit(0))
        .cast("tinyint")
    )


def flag_preference(col: Column | str) -> Column:
    """Sort weight of a raw team flag for deduplication: team 2, solo 1, unknown 0."""
    flag = normalize_flag(col)
    return F.when(flag == 1, 2).when(flag == 0, 1).otherwise(0)


def canonical_label(col: Column | str, label: str = "Online") -> Column:
    """Rewrite any casing of ``label`` to that one spelling; other values pass through."""
    c = _c(col)
    return F.when(F.lower(c) == label.lower(), F.lit(label)).otherwise(c)
