"""Column-expression helpers shared by the operators."""

from podium.functions.dates import parse_iso_date
from podium.functions.money import safe_ratio, to_cents
from podium.functions.tags import circuit_region, circuit_stage
from podium.functions.text import (
    canonical_label,
    normalize_country,
    normalize_flag,
    strip_whitespace,
    trim_spaces,
)

__all__ = [
    "parse_iso_date",
    "safe_ratio",
    "to_cents",
    "circuit_region",
    "circuit_stage",
    "canonical_label",
    "normalize_country",
    "normalize_flag",
    "strip_whitespace",
    "trim_spaces",
]
