"""Overlapping periods and seasons, counted by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from podium.operators import views
from podium.operators.seasons import season_report

FACT = "GameId long, GameName string, TournamentId long, CountryCode string, EndDate date, PrizeUSD decimal(14,2)"


def fact(spark, *rows):
    return spark.createDataFrame(
        [(g, "g", t, c, d and dt.date.fromisoformat(d), None if p is None else Decimal(p)) for g, t, c, d, p in rows], FACT
    )


def test_a_payout_counts_in_every_period_that_holds_it(spark):
    year, quarter = dt.date(2025, 1, 1), dt.date(2025, 4, 1)
    periods = [("year", year, dt.date(2026, 1, 1)), ("first quarter", year, quarter), ("no day", year, year)]
    rows = fact(spark, (1, 1, "US", "2025-03-31", 5), (1, 2, "ZZ", "2025-04-01", 7), (1, 3, "KR", None, 9))
    found = {r["period"]: tuple(r)[3:] for r in views.period_aggregate(rows, periods).collect()}
    assert found == {"year": (12, 2, 1), "first quarter": (5, 1, 1)}
    assert views.in_periods(rows, []).count() == 0


def test_seasons_beside_the_year_before(spark):
    rows = fact(
        spark,
        (1, 1, "US", "2025-03-01", 30), (1, 1, "KR", "2025-03-01", None), (1, 2, "ZZ", "2025-05-31", 30), (1, 3, "US", "2024-05-31", 40),
        (2, 4, "US", "2024-03-01", None), (None, 5, "DE", "2025-04-01", 1), (3, 6, "US", "2025-06-01", 1),
    )
    spring, april = ("spring", "2025-03-01", "2025-05-31"), ("april", "2025-04-01", "2025-04-30")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in season_report(rows, [spring, april]).collect()}
    assert found == {
        ("spring", 1): (60, 40, 0.5, 2, 1, 2, 1),
        ("spring", 2): (0, 0, None, 0, 1, 0, 1),
        ("spring", None): (1, 0, None, 1, 0, 1, 0),
        ("april", None): (1, 0, None, 1, 0, 1, 0),
    }
    with pytest.raises(ValueError):
        season_report(rows, [spring, spring])


def test_a_leap_day_has_no_day_a_year_earlier(spark):
    rows = fact(spark, (1, 1, "US", "2024-02-29", 1), (1, 2, "US", "2023-02-28", 2), (1, 3, "US", "2023-03-01", 4))
    one = lambda first, last: [r["prize_before"] for r in season_report(rows, [("s", first, last)]).collect()]
    assert one("2024-02-29", "2024-03-01") == [4]
    assert one("2024-02-01", "2024-02-29") == [2]
    assert one("2024-02-29", "2024-02-29") == [0]
