"""Compare games over named seasons with the same days a year earlier."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.dates import as_date
from podium.functions.money import CENT_SUM, safe_ratio
from podium.operators.views import period_aggregate

DAY = dt.timedelta(days=1)


def _year_before(first: dt.date, last: dt.date) -> tuple[dt.date, dt.date]:
    """The same calendar days a year earlier; a 29 February there is none of shortens the period."""
    leap = lambda d: (d.month, d.day) == (2, 29)
    start = dt.date(first.year - 1, 3, 1) if leap(first) else first.replace(year=first.year - 1)
    end = dt.date(last.year - 1, 2, 28) if leap(last) else last.replace(year=last.year - 1)
    return start, end


def season_report(fact: DataFrame, seasons) -> DataFrame:
    """Per season and game: prize, tournaments and known countries, beside those of the year before.

    ``seasons`` are ``(name, first day, last day)``, both days included. They may
    overlap or leave gaps, and a payout counts in each season that holds its end
    date. A game appears when it paid in either year; ``growth`` is NULL unless
    the earlier prize is above 0. Payouts are first summed per tournament and
    country, so that overlapping seasons repeat those sums and not the payouts.
    """
    names = [name for name, _, _ in seasons]
    if len(set(names)) < len(names):
        raise ValueError(f"season names must differ: {names}")
    periods = []
    for name, first, last in seasons:
        days = as_date(first), as_date(last)
        for earlier, (start, end) in ((False, days), (True, _year_before(*days))):
            periods.append((F.struct(F.lit(name).alias("season"), F.lit(earlier).alias("earlier")), start, end + DAY))
    sums = fact.groupBy("GameId", "TournamentId", "CountryCode", "EndDate").agg(F.sum("PrizeUSD").alias("PrizeUSD"))
    measured = period_aggregate(sums, periods, by=["GameId"])

    def pick(column: str, earlier: bool) -> Column:
        return F.coalesce(F.max(F.when(F.col("period.earlier") == earlier, F.col(column))), F.lit(0))

    report = measured.groupBy(F.col("period.season").alias("season"), "GameId").agg(
        pick("prize", False).cast(CENT_SUM).alias("prize_usd"),
        pick("prize", True).cast(CENT_SUM).alias("prize_before"),
        *[
            pick(column, earlier).cast("bigint").alias(name + ("_before" if earlier else ""))
            for column, name in (("tourneys", "tournaments"), ("countries", "countries"))
            for earlier in (False, True)
        ],
    )
    growth = F.when(F.col("prize_before") > 0, safe_ratio(F.col("prize_usd") - F.col("prize_before"), F.col("prize_before")))
    return report.select(
        "season", "GameId", "prize_usd", "prize_before", growth.alias("growth"),
        "tournaments", "tournaments_before", "countries", "countries_before",
    )
