"""Star schema: game and country dimensions, the two facts, a calendar and slicers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.dates import as_date
from podium.schemas import PAYOUT_COLUMNS, TOURNAMENT_COLUMNS


def dim_game(games_clean: DataFrame, tournaments_clean: DataFrame) -> DataFrame:
    """Games of the lookup with at least one tournament.

    The tournaments' game ids are reduced to distinct values before they meet
    the lookup.
    """
    used = tournaments_clean.select("GameId").filter(F.col("GameId").isNotNull()).distinct()
    return games_clean.join(used, "GameId", "left_semi").select("GameId", "GameName")


def dim_country(payouts_clean: DataFrame) -> DataFrame:
    """Every distinct cleaned payout country code, ZZ included."""
    return payouts_clean.select("CountryCode").distinct()


def fact_tournament(tournaments_clean: DataFrame) -> DataFrame:
    return tournaments_clean.filter(F.col("TournamentId").isNotNull()).select(*TOURNAMENT_COLUMNS)


def fact_player_result(payouts_clean: DataFrame) -> DataFrame:
    return payouts_clean.filter(F.col("TournamentId").isNotNull()).select(*PAYOUT_COLUMNS)


def calendar(df_bounds: DataFrame, start_col: str = "_start", end_col: str = "_end") -> DataFrame:
    """Daily calendar rows for each ``[start, end]`` row of ``df_bounds``."""
    days = df_bounds.select(F.explode(F.sequence(F.col(start_col), F.col(end_col))).alias("Date"))
    return days.select(
        "Date",
        F.year("Date").alias("Year"),
        F.date_format("Date", "MMMM").alias("Month"),
        F.month("Date").alias("MonthNumber"),
        (F.year("Date") * 100 + F.month("Date")).alias("YearMonth"),
    )


def dim_date(spark, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Daily calendar from ``start`` to ``end``, both included."""
    bounds = spark.range(1).select(
        F.lit(as_date(start)).alias("_start"), F.lit(as_date(end)).alias("_end")
    )
    return calendar(bounds)


def dim_date_for(fact: DataFrame, date_col: str = "EndDate") -> DataFrame:
    """Daily calendar over the fact's date range, from one aggregate row."""
    bounds = fact.agg(F.min(date_col).alias("_start"), F.max(date_col).alias("_end")).filter(
        F.col("_start").isNotNull()
    )
    return calendar(bounds)


def star_slice(
    fact: DataFrame,
    games=None,
    countries=None,
    dates: tuple | None = None,
    date_col: str = "EndDate",
) -> DataFrame:
    """Apply report slicers to a fact: game ids, country codes, and an inclusive date range.

    The slicer lists are literal, so the filters reach the Parquet scan.
    """
    out = fact
    if games is not None:
        out = out.filter(F.col("GameId").isin(list(games)))
    if countries is not None and "CountryCode" in fact.columns:
        out = out.filter(F.col("CountryCode").isin(list(countries)))
    if dates is not None and date_col in fact.columns:
        lo, hi = dates
        if lo is not None:
            out = out.filter(F.col(date_col) >= F.lit(as_date(lo)))
        if hi is not None:
            out = out.filter(F.col(date_col) <= F.lit(as_date(hi)))
    return out
