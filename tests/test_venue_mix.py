"""Venues of payouts, with expected rows worked out by hand."""

from decimal import Decimal

from podium.operators import reports
from podium.plans import jobs


def test_venue_follows_the_tournament_location(spark):
    fact = spark.createDataFrame(
        [(1, 10, 30), (1, 10, 10), (1, 11, 40), (1, 12, 20), (1, 99, None), (1, None, 0), (None, 11, 0)],
        "GameId long, TournamentId long, PrizeUSD int",
    ).selectExpr("GameId", "TournamentId", "cast(PrizeUSD AS decimal(14,2)) AS PrizeUSD")
    places = spark.createDataFrame([(10, " ONLINE (EU) "), (11, "Onlineville Arena"), (12, " ")], "TournamentId long, Location string")
    found = {(r[0], r[1]): tuple(r)[2:] for r in reports.venue_mix(fact, places).collect()}
    assert found == {
        (1, "online"): (1, Decimal("40.00"), 40.0, 0.4),
        (1, "on_site"): (1, Decimal("40.00"), 40.0, 0.4),
        (1, "unknown"): (2, Decimal("20.00"), 10.0, 0.2),
        (None, "on_site"): (1, Decimal("0.00"), 0.0, None),
    }


def test_venues_add_up_to_the_game_total(spark, small_dir):
    venues = jobs.venue_mix(spark, small_dir).groupBy("GameId").agg({"prize_usd": "sum"}).collect()
    totals = {r["GameId"]: r["total_prize"] or 0 for r in jobs.kpi_by_game(spark, small_dir).collect()}
    assert {r[0]: r[1] for r in venues} == totals
