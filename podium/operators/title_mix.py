"""Choose a sponsor's games so that the prize money spreads over as many countries as evenly as possible."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.money import CENT_SUM
from podium.session import materialize

WHOLE = "decimal(38,0)"


def _game_totals(game_country_rows: DataFrame) -> DataFrame:
    """``GameId, total, countries`` in cents: one row per game with its country prizes above 0."""
    prizes = game_country_rows.filter("GameId IS NOT NULL").groupBy("GameId", "CountryCode").agg(F.sum("prize_usd").alias("prize"))
    prizes = prizes.filter("prize > 0").select("GameId", "CountryCode", (F.col("prize") * 100).cast(WHOLE).alias("cents"))
    return prizes.groupBy("GameId").agg(
        F.sum("cents").cast(WHOLE).alias("total"), F.array_sort(F.collect_list(F.struct("CountryCode", "cents"))).alias("countries")
    )


def _best_addition(games: DataFrame, mix: dict[str, int], chosen: list[int]):
    """The game that gives the mix its lowest concentration, with that figure; None when no game is left.

    Adding g to a country that holds m raises the sum of squares by g * (g + 2m).
    Doubles leave only the games that tie for the lowest figure within their
    error, one for each set of equal figures, and whole fractions decide.
    """
    held = F.map_from_arrays(F.lit(list(mix)), F.lit([Decimal(v) for v in mix.values()]).cast(f"array<{WHOLE}>"))
    zero = F.lit(0).cast(WHOLE)
    more = lambda c: c["cents"] * (c["cents"] + 2 * F.coalesce(F.try_element_at(held, c["CountryCode"]), zero))
    raised = F.aggregate("countries", zero, lambda done, c: (done + more(c)).cast(WHOLE))
    squares = F.lit(Decimal(sum(v * v for v in mix.values()))).cast(WHOLE) + raised
    total = F.lit(Decimal(sum(mix.values()))).cast(WHOLE) + F.col("total")
    figures = games.filter(~F.col("GameId").isin(chosen)).select("GameId", "countries", squares.alias("squares"), total.alias("total"))
    figures = figures.groupBy("squares", "total").agg(F.min(F.struct("GameId", "countries")).alias("game"))
    figures = figures.withColumn("hhi", F.col("squares").cast("double") / F.col("total").cast("double") / F.col("total").cast("double"))
    lowest = F.min("hhi").over(Window.partitionBy())  # over games, whose number does not grow with the payouts
    close = figures.withColumn("lowest", lowest).filter(F.col("hhi") <= F.col("lowest") * (1 + 1e-9)).collect()
    exact = [(Fraction(int(r["squares"]), int(r["total"]) ** 2), r["game"]["GameId"], r["game"]["countries"]) for r in close]
    return min(exact, key=lambda r: r[:2], default=None)


def sponsor_title_mix(game_country_rows: DataFrame) -> DataFrame:
    """``step, GameId, prize_usd, countries, hhi``: the game added at each step, and the mix after it.

    The first game is the one with most prize. Each later one lowers the
    Herfindahl-Hirschman index of the mix's country prizes the most, and the mix
    is complete when none lowers it; ties go to the smaller id. Rows without a
    game, and country prizes that are missing or not above 0, do not count. Every
    step is a small job over one row per game; only the mix's prize per country
    is kept between steps.
    """
    spark = game_country_rows.sparkSession
    games = materialize(_game_totals(game_country_rows), "title_mix")
    first = games.orderBy(F.desc("total"), "GameId").first()
    mix: dict[str, int] = {}
    chosen: list[int] = []
    steps = []
    best = first and (None, first["GameId"], first["countries"])
    while best:
        _, game, countries = best
        for code, cents in countries:
            mix[code] = mix.get(code, 0) + int(cents)
        chosen.append(game)
        total = sum(mix.values())
        hhi = Fraction(sum(v * v for v in mix.values()), total**2)
        steps.append((len(chosen), game, Decimal(total).scaleb(-2), len(mix), float(hhi)))
        best = _best_addition(games, mix, chosen)
        if best and best[0] >= hhi:
            break
    return spark.createDataFrame(steps, f"step int, GameId long, prize_usd {CENT_SUM}, countries long, hhi double")
