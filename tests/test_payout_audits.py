"""Causes of failed reconciliations and losses by step, with expected rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from podium.operators import quality
from podium.plans import jobs

PAYOUT = "TournamentId long, GameId long, PlayerId long, PrizeUSD decimal(14,2)"


def money(*rows):
    return [tuple(Decimal(v) if isinstance(v, str) and v.isdigit() else v for v in row) for row in rows]


def test_cause_of_a_missed_pool(spark):
    pools = spark.createDataFrame(
        money((1, "g", "a", dt.date(2025, 3, 9), "1000"), (2, "g", "b", None, "100"), (3, "g", "c", dt.date(2025, 1, 1), "100"), (4, "g", "d", None, "50")),
        "TournamentId long, GameName string, TournamentName string, EndDate date, TotalUSDPrize decimal(14,2)",
    )
    fact = money((1, 7, 5, "800"), (1, 7, None, "100"), (2, 7, 5, "130"), (3, 7, 5, "60"), (3, 7, None, None), (4, 7, 5, "50"))
    loaded = [*fact, *money((1, 7, None, "100"), (None, 7, None, "9"))]
    fact, loaded = spark.createDataFrame(fact, PAYOUT), spark.createDataFrame(loaded, PAYOUT)
    found = quality.reconciliation_causes(quality.prize_reconciliation(pools, fact), pools, fact, loaded)
    assert sorted(map(tuple, found.collect())) == money(
        (1, dt.date(2025, 3, 1), "1000", "900", "1000", "unknown_slots"),
        (2, None, "100", "130", "130", "overpaid"),
        (3, dt.date(2025, 1, 1), "100", "60", "60", "underpaid"),
    )


def test_losses_by_step(spark):
    loaded = spark.createDataFrame(money((1, 7, 5, "10"), (1, 7, 5, "10"), (2, None, 5, None)), PAYOUT)
    steps = [("loaded", loaded), ("distinct", loaded.distinct()), ("paid", loaded.distinct().filter("PrizeUSD > 50"))]
    found = {(r[0], r[1]): tuple(r)[2:] for r in quality.payout_attrition(steps).collect()}
    zero = Decimal(0)
    assert found == {
        (7, 1): ("loaded", 2, Decimal(20), None, None),
        (7, 2): ("distinct", 1, Decimal(10), 1, Decimal(10)),
        (7, 3): ("paid", 0, zero, 1, Decimal(10)),
        (None, 1): ("loaded", 1, zero, None, None),
        (None, 2): ("distinct", 1, zero, 0, zero),
        (None, 3): ("paid", 0, zero, 1, zero),
    }


def test_audits_over_the_tables(spark, small_dir):
    causes = jobs.reconciliation_causes(spark, small_dir)
    assert causes.count() == jobs.reconciliation_triage(spark, small_dir).count()
    lost = jobs.payout_attrition(spark, small_dir).collect()
    assert lost and all(r["removed_payouts"] is None or r["removed_payouts"] >= 0 for r in lost)
    assert {r["stage"] for r in lost} == set(range(1, 8))
