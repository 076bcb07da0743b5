"""The report's measures for every choice of its slicers, subtotals included.

Payouts and prize add up over slicers; distinct tournaments and players do not. For
those, the fact's ids and slicers alone are gathered by id, and each id is counted once
in every subtotal where it is, so that only counts are shuffled afterwards.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.text import UNKNOWN_COUNTRY
from podium.operators.cleaning import gather
from podium.session import materialize

SLICERS = {"GameId": "all_games", "CountryCode": "all_countries", "YearMonth": "all_months"}
_CELL = [*SLICERS, *SLICERS.values()]
_MONEY = "decimal(24,2)"


def _in_each_cell(rows: DataFrame) -> DataFrame:
    """Each row once for every subtotal that it is part of: slicers left out are null and flagged."""

    def cell(left_out):
        slicers = [F.when(F.lit(not out), F.col(c)).alias(c) for c, out in zip(SLICERS, left_out)]
        return F.struct(*slicers, *[F.lit(out).alias(flag) for flag, out in zip(SLICERS.values(), left_out)])

    cells = F.array(*[cell(left_out) for left_out in product((False, True), repeat=len(SLICERS))])
    others = [c for c in rows.columns if c not in SLICERS]
    return rows.select(*others, F.explode(cells).alias("cell")).select(*others, "cell.*")


def _distinct_ids(rows: DataFrame, key: str, name: str) -> list[DataFrame]:
    """The number of distinct ids per cell, as parts that add up: no id is in two of them."""
    ids = rows.select(key, *SLICERS).filter(F.col(key).isNotNull())
    parts = [part for part in gather(ids, ids, key) if part is not None]
    return [_in_each_cell(part.distinct()).distinct().groupBy(*_CELL).agg(F.count(F.lit(1)).alias(name)) for part in parts]


def report_slice_cube(fact: DataFrame) -> DataFrame:
    """Payouts, prize, and exact numbers of tournaments, players and known countries for each combination of slicers.

    A null slicer value forms its own group; a slicer that is not part of a
    combination is null with its flag set. The grand total is there even if the
    fact is empty.
    """
    rows = fact.withColumn("YearMonth", F.year("EndDate") * 100 + F.month("EndDate"))
    sums = rows.groupBy(*SLICERS).agg(F.count(F.lit(1)).alias("payouts"), F.sum("PrizeUSD").cast(_MONEY).alias("prize_usd"))
    sums = materialize(sums, "slice_cube")
    # One row per known country, which counts here and in the subtotal over all countries.
    known = _in_each_cell(sums.filter(F.col("CountryCode") != UNKNOWN_COUNTRY).select(*SLICERS).withColumn("country", F.col("CountryCode")))
    total = fact.sparkSession.range(1).select(*[F.lit(True).alias(flag) for flag in SLICERS.values()])
    parts = [
        _in_each_cell(sums),
        *_distinct_ids(rows, "TournamentId", "tournaments"),
        *_distinct_ids(rows, "PlayerId", "players"),
        known.distinct().groupBy(*_CELL).agg(F.count(F.lit(1)).alias("countries")),
        total,
    ]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    number = lambda m: F.coalesce(F.sum(m), F.lit(0)).cast("long").alias(m)
    return every.groupBy(*_CELL).agg(
        number("payouts"), F.sum("prize_usd").cast(_MONEY).alias("prize_usd"), *[number(m) for m in ("tournaments", "players", "countries")]
    )
