"""The slice cube over payouts counted by hand, and over none."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from podium.operators.cube import report_slice_cube

FACT = "TournamentId long, GameId long, PlayerId long, CountryCode string, EndDate date, PrizeUSD decimal(14,2)"
MAY, JUNE = dt.date(2025, 5, 31), dt.date(2025, 6, 1)


def cube(spark, *rows):
    found = report_slice_cube(spark.createDataFrame([(*r[:5], None if r[5] is None else Decimal(r[5])) for r in rows], FACT)).collect()
    slicers = lambda r: tuple("all" if all_ else v for v, all_ in zip(r[:3], r[3:6]))
    cells = {slicers(r): tuple(r)[6:] for r in found}
    assert len(cells) == len(found)
    return cells


def test_subtotals_count_distinct_ids_once(spark):
    cells = cube(
        spark,
        (1, 7, 100, "US", MAY, 10), (1, 7, 101, "KR", MAY, 5), (2, 7, 100, "US", JUNE, 20), (2, 7, None, "ZZ", JUNE, None),
        (64, 8, 100, "DE", JUNE, 1), (65, 8, -3, None, None, None),
    )
    assert cells["all", "all", "all"] == (6, 36, 4, 3, 3)
    assert cells[7, "all", "all"] == (4, 35, 2, 2, 2)
    assert cells[7, "US", "all"] == (2, 30, 2, 1, 1)
    assert cells["all", "ZZ", "all"] == (1, None, 1, 0, 0)
    assert cells["all", "all", 202506] == (3, 21, 2, 1, 2)
    assert cells[8, None, None] == cells["all", None, "all"] == cells["all", "all", None] == (1, None, 1, 1, 0)
    # The total, the values of each slicer, and the pairs and triples that occur.
    assert len(cells) == 1 + 2 + 5 + 3 + 5 + 4 + 6 + 6


def test_empty_fact_has_a_grand_total(spark):
    assert cube(spark) == {("all", "all", "all"): (0, None, 0, 0, 0)}


def test_ids_are_shuffled_once(spark):
    fact = spark.createDataFrame([(1, 7, 100, "US", MAY, Decimal(10))], FACT)
    plan = report_slice_cube(fact)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # Each kind of id is gathered once; every later shuffle is by slicers alone.
    assert sum("hashpartitioning(TournamentId" in e for e in exchanges) == 1
    assert sum("hashpartitioning(PlayerId" in e for e in exchanges) == 1
    assert not [e for e in exchanges if "word" in e]
