"""Region and stage tags read from tournament names of the tagged circuit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A name belongs to the tagged circuit when it contains one of these (case-insensitive).
CIRCUIT_MARKERS = ("VALORANT", "VCT")
# Region labels, tried in this order; the first one found in the name wins.
REGIONS = ("EMEA", "Americas", "Pacific", "China")
# Stage labels, tried in this order; plain substrings, so "Game Changers Championship"
# is tagged Champions.
STAGES = ("Kickoff", "Masters", "Champions", "Challengers", "Ascension", "Game Changers")


def _first_found(upper_name: Column, labels) -> Column:
    expr = None
    for label in labels:
        hit = upper_name.contains(label.upper())
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    return expr


def _gated(name: Column | str, labels, markers) -> Column:
    u = F.upper(F.col(name) if isinstance(name, str) else name)
    gate = None
    for m in markers:
        gate = u.contains(m) if gate is None else (gate | u.contains(m))
    return F.when(gate, _first_found(u, labels))


def circuit_region(name: Column | str, regions=REGIONS, markers=CIRCUIT_MARKERS) -> Column:
    return _gated(name, regions, markers)


def circuit_stage(name: Column | str, stages=STAGES, markers=CIRCUIT_MARKERS) -> Column:
    return _gated(name, stages, markers)
