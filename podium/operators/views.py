"""Analysis views over the clean payout fact: market size, reach, concentration, momentum.

Per-game windows run only on aggregated game x country rows, never on the
fact itself: a few games hold most of the prize, and a window over raw rows
would put a hot game in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.dates import as_date
from podium.functions.money import CENT_DIFF, CENT_SUM, safe_ratio
from podium.functions.text import UNKNOWN_COUNTRY

GAME = ["GameId", "GameName"]


def since(fact: DataFrame, as_of, days: int = 365, date_col: str = "EndDate") -> DataFrame:
    """Rows dated on or after ``as_of - days``, with no upper bound."""
    start = as_date(as_of) - dt.timedelta(days=days)
    return fact.filter(F.col(date_col) >= F.lit(start))


def known_country(col: str = "CountryCode") -> Column:
    return F.col(col).isNotNull() & (F.col(col) != UNKNOWN_COUNTRY)


def game_country(fact: DataFrame, as_of, days: int = 365) -> DataFrame:
    """Prize per game and known country over the window."""
    rows = since(fact, as_of, days).filter(known_country())
    return rows.groupBy(*GAME, "CountryCode").agg(F.sum("PrizeUSD").cast(CENT_SUM).alias("prize_usd"))


def game_total(fact: DataFrame, as_of, days: int = 365) -> DataFrame:
    """Prize (unknown country included) and distinct tournaments per game over the window."""
    rows = since(fact, as_of, days)
    return rows.groupBy(*GAME).agg(
        F.sum("PrizeUSD").cast(CENT_SUM).alias("prize_usd"),
        F.count_distinct("TournamentId").cast("bigint").alias("tourneys"),
    )


def game_concentration(game_country_rows: DataFrame, n: int = 5) -> DataFrame:
    """Top-``n`` country share and Herfindahl-Hirschman index per game, 0-1 scale.

    Exactly ``n`` rows count at the cut (ties broken by country code, then
    name); the total spans all names of a game id.
    """
    by_id = Window.partitionBy("GameId")
    ranked = game_country_rows.withColumns(
        {
            "_rn": F.row_number().over(
                by_id.orderBy(F.col("prize_usd").desc_nulls_last(), F.col("CountryCode"), F.col("GameName"))
            ),
            "_total": F.sum("prize_usd").over(by_id),
        }
    )
    share = safe_ratio(F.col("prize_usd"), F.col("_total"))
    out = ranked.groupBy(*GAME).agg(
        F.sum(F.when(F.col("_rn") <= n, F.col("prize_usd"))).alias("_top"),
        F.sum(share * share).alias("_hhi"),
        F.first("_total").alias("_total"),
    )
    valid = F.col("_total").isNotNull() & (F.col("_total") != 0)
    return out.select(
        *GAME,
        F.when(valid, safe_ratio(F.coalesce(F.col("_top"), F.lit(0)), F.col("_total"))).alias("top5_country_share"),
        F.when(valid, F.coalesce(F.col("_hhi"), F.lit(0.0))).alias("hhi"),
    )


def game_breadth(game_country_rows: DataFrame) -> DataFrame:
    """Number of known countries per game, whatever their prize."""
    return game_country_rows.groupBy(*GAME).agg(F.count(F.lit(1)).cast("bigint").alias("countries"))


def velocity_periods(as_of, days: int = 180):
    """The two half-open periods: P1 = [as_of - days, as_of), P0 = the ``days`` before."""
    a = as_date(as_of)
    p1 = (a - dt.timedelta(days=days), a)
    p0 = (a - dt.timedelta(days=2 * days), a - dt.timedelta(days=days))
    return [("P1", *p1), ("P0", *p0)]


def in_periods(rows: DataFrame, periods, date_col: str = "EndDate") -> DataFrame:
    """Each row once for every period that holds its date, with that period's label in ``period``.

    ``periods`` are ``(label, first day, day after the last)`` and may overlap; a
    label is a value or a constant column. Each period becomes one row a day, so
    that rows meet their periods by equality of the day.
    """
    periods = [(F.lit(label), start, end) for label, start, end in periods if start < end]
    if not periods:
        return rows.filter("false").withColumn("period", F.lit(None).cast("string"))
    date = F.col(date_col)
    rows = rows.filter((date >= F.lit(min(p[1] for p in periods))) & (date < F.lit(max(p[2] for p in periods))))
    listed = F.array(*[F.struct(label.alias("period"), F.lit(a).alias("_from"), F.lit(b).alias("_to")) for label, a, b in periods])
    days = rows.sparkSession.range(1).select(F.inline(listed))
    days = days.select("period", F.explode(F.sequence("_from", F.date_sub("_to", 1))).alias("_day"))
    return rows.join(days, date == F.col("_day")).drop("_day")


def period_aggregate(fact: DataFrame, periods, by=GAME) -> DataFrame:
    """Per period and game: prize (ZZ included), distinct tournaments, distinct known countries."""
    return in_periods(fact, periods).groupBy("period", *by).agg(
        F.sum("PrizeUSD").cast(CENT_SUM).alias("prize"),
        F.count_distinct("TournamentId").cast("bigint").alias("tourneys"),
        F.count_distinct(F.when(known_country(), F.col("CountryCode"))).cast("bigint").alias("countries"),
    )


def _pivot_periods(agg: DataFrame) -> DataFrame:
    def pick(period: str, col: str) -> Column:
        return F.max(F.when(F.col("period") == period, F.col(col)))

    def has(period: str) -> Column:
        return F.max(F.when(F.col("period") == period, F.lit(1)).otherwise(F.lit(0)))

    return agg.groupBy(*GAME).agg(
        pick("P1", "prize").alias("prize_P1"),
        pick("P0", "prize").alias("prize_P0"),
        pick("P1", "tourneys").alias("t_P1"),
        pick("P0", "tourneys").alias("t_P0"),
        pick("P1", "countries").alias("c_P1"),
        pick("P0", "countries").alias("c_P0"),
        has("P1").alias("_has_P1"),
        has("P0").alias("_has_P0"),
    )


VELOCITY_COLUMNS = [
    "GameId",
    "GameName",
    "prize_P1",
    "prize_P0",
    "d_prize",
    "t_P1",
    "t_P0",
    "d_tourneys",
    "c_P1",
    "c_P0",
    "d_countries",
]


def _with_deltas(df: DataFrame) -> DataFrame:
    return df.select(
        *GAME,
        F.col("prize_P1").cast(CENT_SUM).alias("prize_P1"),
        F.col("prize_P0").cast(CENT_SUM).alias("prize_P0"),
        (F.col("prize_P1") - F.col("prize_P0")).cast(CENT_DIFF).alias("d_prize"),
        F.col("t_P1").cast("bigint").alias("t_P1"),
        F.col("t_P0").cast("bigint").alias("t_P0"),
        (F.col("t_P1") - F.col("t_P0")).cast("bigint").alias("d_tourneys"),
        F.col("c_P1").cast("bigint").alias("c_P1"),
        F.col("c_P0").cast("bigint").alias("c_P0"),
        (F.col("c_P1") - F.col("c_P0")).cast("bigint").alias("d_countries"),
    )


def game_velocity_matched(fact: DataFrame, as_of, days: int = 180) -> DataFrame:
    """Last period against the previous one, for games present in both.

    One conditional aggregation over the period rows replaces a self-join.
    """
    wide = _pivot_periods(period_aggregate(fact, velocity_periods(as_of, days)))
    both = wide.filter((F.col("_has_P1") == 1) & (F.col("_has_P0") == 1))
    return _with_deltas(both)


def game_velocity(fact: DataFrame, as_of, days: int = 180) -> DataFrame:
    """Last period against the previous one per game, a missing period counted as zero.

    Kept when either period has positive prize.
    """
    wide = _pivot_periods(period_aggregate(fact, velocity_periods(as_of, days)))
    zero = F.lit(0)
    filled = wide.select(
        *GAME,
        F.coalesce(F.col("prize_P1"), zero.cast(CENT_SUM)).alias("prize_P1"),
        F.coalesce(F.col("prize_P0"), zero.cast(CENT_SUM)).alias("prize_P0"),
        F.coalesce(F.col("t_P1"), zero).alias("t_P1"),
        F.coalesce(F.col("t_P0"), zero).alias("t_P0"),
        F.coalesce(F.col("c_P1"), zero).alias("c_P1"),
        F.coalesce(F.col("c_P0"), zero).alias("c_P0"),
    )
    kept = filled.filter((F.col("prize_P1") > 0) | (F.col("prize_P0") > 0))
    return _with_deltas(kept)


def leaderboard(view: DataFrame, order: list[Column], n: int | None = 10) -> DataFrame:
    """Top ``n`` rows of a game-level view with a 1-based ``position``; ``n=None`` keeps all.

    Game-level views hold one row per game, a number that does not grow with
    the payouts, so numbering them in one window is cheap.
    """
    w = Window.orderBy(*order, F.col("GameId").asc(), F.col("GameName").asc())
    out = view.withColumn("position", F.row_number().over(w).cast("int"))
    if n is not None:
        out = out.filter(F.col("position") <= n)
    return out
