"""Reports over the clean fact: scope, leaders, mixes, trends and scorecards.

Each report aggregates the fact first; rankings, windows and small joins then
run on the aggregated rows (games, countries, months), whose count does not
grow with the payouts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.money import CENT_SUM, safe_ratio
from podium.functions.text import UNKNOWN_COUNTRY
from podium.operators import measures
from podium.operators.cleaning import gather
from podium.operators.views import GAME, known_country, velocity_periods


def scope_summary(fact: DataFrame) -> DataFrame:
    """Payout rows, distinct tournaments, games and known countries, first and last date."""
    return fact.agg(
        F.count(F.lit(1)).cast("bigint").alias("payout_rows"),
        F.count_distinct("TournamentId").cast("bigint").alias("tournaments"),
        F.count_distinct("GameId").cast("bigint").alias("games"),
        F.count_distinct(F.when(known_country(), F.col("CountryCode"))).cast("bigint").alias("countries"),
        F.min("EndDate").alias("first_date"),
        F.max("EndDate").alias("last_date"),
    )


def prize_per_tournament(fact: DataFrame, by=("GameId",)) -> DataFrame:
    """Summed player payouts over tournaments with payouts; published pools are not used."""
    return fact.groupBy(*by).agg(
        F.sum("PrizeUSD").cast(CENT_SUM).alias("prize"),
        F.count_distinct("TournamentId").cast("bigint").alias("tournaments"),
    ).withColumn("prize_per_tournament", safe_ratio(F.col("prize"), F.col("tournaments")))


def top_games_share(fact: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` games with most prize, their shares and the running combined share."""
    games = fact.groupBy("GameId").agg(F.sum("PrizeUSD").cast(CENT_SUM).alias("prize"))
    everything = Window.partitionBy(F.lit(1))
    order = Window.orderBy(F.col("prize").desc_nulls_last(), F.col("GameId").asc_nulls_last())
    ranked = games.withColumns(
        {"_total": F.sum("prize").over(everything), "rank": F.row_number().over(order).cast("int")}
    ).filter(F.col("rank") <= n)
    ranked = ranked.withColumn("share", safe_ratio(F.col("prize"), F.col("_total")))
    running = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranked.select(
        "rank", "GameId", "prize", "share", F.sum("share").over(running).alias("cumulative_share")
    )


def top_countries(fact: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` known countries with most prize, plus one unranked row for ZZ."""
    per = fact.groupBy("CountryCode").agg(
        F.sum("PrizeUSD").cast(CENT_SUM).alias("prize"), F.count(F.lit(1)).cast("bigint").alias("payouts")
    )
    order = Window.orderBy(F.col("prize").desc_nulls_last(), F.col("CountryCode").asc())
    known = per.filter(known_country()).withColumn("rank", F.row_number().over(order).cast("int"))
    top = known.filter(F.col("rank") <= n)
    zz = per.filter(F.col("CountryCode") == UNKNOWN_COUNTRY).withColumn("rank", F.lit(None).cast("int"))
    return top.unionByName(zz).select("rank", "CountryCode", "prize", "payouts")


def dominant_country(fact: DataFrame, by=("GameId",)) -> DataFrame:
    """The leading known country of each group and its share of the group's known prize."""
    per = measures.country_prizes(fact, by)
    group = Window.partitionBy(*by)
    lead = per.withColumns(
        {
            "_rn": F.row_number().over(group.orderBy(F.col("prize").desc_nulls_last(), F.col("CountryCode"))),
            "_known": F.sum("prize").over(group),
        }
    ).filter(F.col("_rn") == 1)
    return lead.select(*by, "CountryCode", "prize", safe_ratio(F.col("prize"), F.col("_known")).alias("share"))


def format_mix(fact: DataFrame) -> DataFrame:
    """Team and solo prize and the team share, per game and for all games together."""
    zero = F.lit(0).cast(CENT_SUM)
    team = F.coalesce(F.sum(F.when(F.col("Teamplay") == 1, F.col("PrizeUSD"))).cast(CENT_SUM), zero)
    solo = F.coalesce(F.sum(F.when(F.col("Teamplay") == 0, F.col("PrizeUSD"))).cast(CENT_SUM), zero)
    out = fact.rollup("GameId").agg(
        team.alias("team_prize"), solo.alias("solo_prize"), (F.grouping("GameId") == 1).alias("is_total")
    )
    # The total is a row even over no rows.
    nothing = fact.sparkSession.range(1).select(zero.alias("team_prize"), zero.alias("solo_prize"), F.lit(True).alias("is_total"))
    out = out.unionByName(nothing, allowMissingColumns=True).groupBy("GameId", "is_total")
    out = out.agg(F.sum("team_prize").cast(CENT_SUM).alias("team_prize"), F.sum("solo_prize").cast(CENT_SUM).alias("solo_prize"))
    return out.select(
        "GameId",
        "is_total",
        "team_prize",
        "solo_prize",
        safe_ratio(F.col("team_prize"), F.col("team_prize") + F.col("solo_prize")).alias("team_share"),
    )


def country_lens(fact: DataFrame, country: str) -> DataFrame:
    """One country's games ranked by prize, with its total and each game's share."""
    per = fact.filter(F.col("CountryCode") == country).groupBy("GameId").agg(
        F.sum("PrizeUSD").cast(CENT_SUM).alias("prize")
    )
    everything = Window.partitionBy(F.lit(1))
    return per.withColumns(
        {
            "rank": F.rank().over(Window.orderBy(F.col("prize").desc_nulls_last())).cast("int"),
            "country_prize": F.sum("prize").over(everything).cast(CENT_SUM),
        }
    ).select(
        "GameId", "prize", "rank", "country_prize", safe_ratio(F.col("prize"), F.col("country_prize")).alias("share")
    )


def top_events(fact: DataFrame, tournaments: DataFrame, n: int = 8) -> DataFrame:
    """The ``n`` tournaments with the largest summed payouts, with game and name.

    The top ``n`` rows are taken before the lookup, so only ``n`` rows are
    broadcast into the join with the tournament table.
    """
    per = fact.groupBy("TournamentId").agg(
        F.sum("PrizeUSD").cast(CENT_SUM).alias("prize"), F.count(F.lit(1)).cast("bigint").alias("payouts")
    )
    top = per.orderBy(F.col("prize").desc_nulls_last(), F.col("TournamentId").asc()).limit(n)
    order = Window.orderBy(F.col("prize").desc_nulls_last(), F.col("TournamentId").asc())
    top = top.withColumn("rank", F.row_number().over(order).cast("int"))
    names = tournaments.select("TournamentId", "GameId", "TournamentName").join(
        F.broadcast(top.select("TournamentId")), "TournamentId"
    )
    joined = top.join(names, "TournamentId", "left")
    return joined.select("rank", "TournamentId", "GameId", "TournamentName", "prize", "payouts")


def month_of(col: str = "EndDate") -> Column:
    return F.trunc(F.col(col), "month")


def monthly_concentration(fact: DataFrame, n: int = 5) -> DataFrame:
    """Known prize, known countries and the top-``n`` share with ties, per calendar month."""
    dated = fact.filter(F.col("EndDate").isNotNull()).withColumn("month", month_of())
    core = measures.core_measures(dated, ("month",), n)
    return core.select("month", "known_prize", "countries", "top5_share")


def monthly_rolling_prize(fact: DataFrame, months: int = 3) -> DataFrame:
    """Monthly prize per game with a trailing mean over ``months`` months.

    Idle months inside a game's active span count as zero: a month spine per
    game is built from its first and last month.
    """
    dated = fact.filter(F.col("EndDate").isNotNull()).withColumn("month", month_of())
    monthly = dated.groupBy("GameId", "month").agg(F.sum("PrizeUSD").cast(CENT_SUM).alias("_prize"))
    span = monthly.groupBy("GameId").agg(F.min("month").alias("_first"), F.max("month").alias("_last"))
    spine = span.select(
        "GameId", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    m = monthly.withColumnRenamed("GameId", "_gid").withColumnRenamed("month", "_month")
    # A NULL game id is a game of its own, so the spine meets its months null-safely.
    on = spine["GameId"].eqNullSafe(m["_gid"]) & (spine["month"] == m["_month"])
    filled = spine.join(m, on, "left").withColumn(
        "prize", F.coalesce(F.col("_prize"), F.lit(0).cast(CENT_SUM)).cast(CENT_SUM)
    )
    trail = Window.partitionBy("GameId").orderBy("month").rowsBetween(-(months - 1), Window.currentRow)
    return filled.select(
        "GameId", "month", "prize", F.avg(F.col("prize").cast("double")).over(trail).alias("rolling_3m")
    )


def region_stage_breakdown(fact: DataFrame) -> DataFrame:
    """Prize, payouts and tournaments per tagged region and stage."""
    tagged = fact.filter(F.col("ValorantRegion").isNotNull() | F.col("ValorantStage").isNotNull())
    return tagged.groupBy("ValorantRegion", "ValorantStage").agg(
        F.sum("PrizeUSD").cast(CENT_SUM).alias("prize"),
        F.count(F.lit(1)).cast("bigint").alias("payouts"),
        F.count_distinct("TournamentId").cast("bigint").alias("tournaments"),
    )


def _game_join(left: DataFrame, right: DataFrame) -> DataFrame:
    r = right.withColumnRenamed("GameId", "_gid").withColumnRenamed("GameName", "_gname")
    cond = left["GameId"].eqNullSafe(r["_gid"]) & left["GameName"].eqNullSafe(r["_gname"])
    return left.join(r, cond, "left").drop("_gid", "_gname")


def game_scorecard(market: DataFrame, breadth: DataFrame, concentration: DataFrame, velocity: DataFrame) -> DataFrame:
    """One row per game of the market view with reach, concentration and momentum.

    All four inputs are game-level views, so the joins are between small tables.
    """
    out = _game_join(market, breadth)
    out = _game_join(out, concentration)
    out = _game_join(out, velocity.select(*GAME, "d_prize", "d_tourneys", "d_countries"))
    return out.select(
        *GAME,
        "prize_usd",
        "tourneys",
        F.coalesce(F.col("countries"), F.lit(0).cast("bigint")).alias("countries"),
        "top5_country_share",
        "hhi",
        "d_prize",
        "d_tourneys",
        "d_countries",
    )


def title_screen(scorecard: DataFrame, max_hhi: float = 0.10, max_top5: float = 0.60) -> DataFrame:
    """Momentum, diversity and budget-target flags; a comparison with NULL is false."""

    def flag(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    growing = flag(F.col("d_prize") > 0)
    low_hhi = flag(F.col("hhi") < max_hhi)
    return scorecard.select(
        *GAME,
        (growing & flag(F.col("d_countries") > 0)).alias("momentum"),
        (low_hhi | flag(F.col("top5_country_share") < max_top5)).alias("diversity"),
        (growing & low_hhi).alias("budget_target"),
    )


def momentum_class(velocity: DataFrame) -> DataFrame:
    """Emerging, consolidating, accelerating, cooling or flat: the first that applies."""
    d = F.col("d_prize")
    cls = (
        F.when(F.col("prize_P0") == 0, "emerging")
        .when((d > 0) & (F.col("d_tourneys") < 0), "consolidating")
        .when(d > 0, "accelerating")
        .when(d < 0, "cooling")
        .otherwise("flat")
    )
    return velocity.select(*GAME, cls.alias("class"))


def rising_country_share(fact: DataFrame, velocity: DataFrame, as_of, days: int = 180) -> DataFrame:
    """Countries whose share of a growing game's known prize rose from the previous period."""
    (_, p1_start, p1_end), (_, p0_start, p0_end) = velocity_periods(as_of, days)
    d = F.col("EndDate")
    in_p1 = (d >= F.lit(p1_start)) & (d < F.lit(p1_end))
    in_p0 = (d >= F.lit(p0_start)) & (d < F.lit(p0_end))
    rows = fact.filter(known_country() & (d >= F.lit(p0_start)) & (d < F.lit(p1_end)))
    per = rows.groupBy(*GAME, "CountryCode").agg(
        F.sum(F.when(in_p1, F.col("PrizeUSD"))).alias("_c1"),
        F.sum(F.when(in_p0, F.col("PrizeUSD"))).alias("_c0"),
    )
    growing = velocity.filter(F.col("d_prize") > 0).select(
        F.col("GameId").alias("_gid"), F.col("GameName").alias("_gname")
    )
    cond = per["GameId"].eqNullSafe(growing["_gid"]) & per["GameName"].eqNullSafe(growing["_gname"])
    per = per.join(growing, cond, "left_semi")
    game = Window.partitionBy(*GAME)
    per = per.withColumns({"_g1": F.sum("_c1").over(game), "_g0": F.sum("_c0").over(game)})

    def share(c: str, g: str) -> Column:
        return F.coalesce(safe_ratio(F.coalesce(F.col(c), F.lit(0)), F.col(g)), F.lit(0.0))

    out = per.select(*GAME, "CountryCode", share("_c0", "_g0").alias("share_P0"), share("_c1", "_g1").alias("share_P1"))
    return out.filter(F.col("share_P1") > F.col("share_P0"))


def approx_reach(fact: DataFrame, by=("GameId",), rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players and known countries per group (HyperLogLog++).

    With a relative standard deviation of 1%, a 5% error is five standard
    deviations; small counts are exact in the sketch's sparse mode.
    """
    return fact.groupBy(*by).agg(
        F.approx_count_distinct("PlayerId", rsd).cast("double").alias("players_est"),
        F.approx_count_distinct(F.when(known_country(), F.col("CountryCode")), rsd).cast("double").alias(
            "countries_est"
        ),
    )


def unknown_exposure(fact: DataFrame, by=GAME) -> DataFrame:
    """Payout rows and prize paid to the unknown country (ZZ) per group, with their shares.

    Unknown roster slots carry ZZ, so this sizes how much of each game the
    country measures cannot place. One aggregation over the fact.
    """
    unknown = F.col("CountryCode") == UNKNOWN_COUNTRY
    zero = F.lit(0).cast(CENT_SUM)
    out = fact.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("payouts"),
        F.count(F.when(unknown, F.lit(1))).cast("bigint").alias("unknown_payouts"),
        F.sum("PrizeUSD").cast(CENT_SUM).alias("prize"),
        F.coalesce(F.sum(F.when(unknown, F.col("PrizeUSD"))).cast(CENT_SUM), zero).alias("unknown_prize"),
    )
    return out.withColumns(
        {
            "unknown_payout_share": safe_ratio(F.col("unknown_payouts"), F.col("payouts")),
            "unknown_prize_share": safe_ratio(F.col("unknown_prize"), F.col("prize")),
        }
    )


def _player_totals(paid: DataFrame) -> DataFrame:
    """Prize, payouts, distinct tournaments and games per player, from groups that all start with the player."""
    per = paid.groupBy("PlayerId", "TournamentId", "GameId").agg(F.sum("PrizeUSD").alias("usd"), F.count(F.lit(1)).alias("n"))
    # Prize and payouts stand on the tournament's entry, so each counts once.
    tournament = F.struct(F.lit("t").alias("kind"), F.col("TournamentId").alias("id"), "usd", "n")
    game = F.struct(F.lit("g").alias("kind"), F.col("GameId").alias("id"), F.lit(None).alias("usd"), F.lit(0).cast("long").alias("n"))
    entries = per.select("PlayerId", F.explode(F.array(tournament, game)).alias("e")).select("PlayerId", "e.*")
    ids = entries.groupBy("PlayerId", "kind", "id").agg(F.sum("usd").alias("usd"), F.sum("n").alias("n"))
    count = lambda kind: F.count(F.when(F.col("kind") == kind, F.col("id"))).cast("bigint")
    return ids.groupBy("PlayerId").agg(
        F.sum("usd").cast(CENT_SUM).alias("prize"), F.sum("n").alias("payouts"), count("t").alias("tournaments"), count("g").alias("games")
    )


def player_leaders(fact: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` named players with most prize, with their main country, payouts, tournaments and games.

    Payouts are gathered by player once, and the distinct tournaments and games
    are counted where they are. The main country is the
    player's known country with most prize (ties by code; ZZ only when no
    other is known); it is computed for the ``n`` leaders alone, by a
    broadcast semi-join of their ``n`` ids into the fact.
    """
    players = fact.filter(F.col("PlayerId").isNotNull())
    paid = players.select("PlayerId", "TournamentId", "GameId", "PrizeUSD")
    totals = reduce(DataFrame.unionByName, [_player_totals(part) for part in gather(paid, paid, "PlayerId") if part is not None])
    order = [F.col("prize").desc_nulls_last(), F.col("PlayerId").asc()]
    top = totals.orderBy(*order).limit(n)
    top = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    per_country = (
        players.join(F.broadcast(top.select("PlayerId")), "PlayerId", "left_semi")
        .groupBy("PlayerId", "CountryCode")
        .agg(F.sum("PrizeUSD").alias("_cprize"))
    )
    unplaced = F.col("CountryCode").isNull() | (F.col("CountryCode") == UNKNOWN_COUNTRY)
    pick = Window.partitionBy("PlayerId").orderBy(
        unplaced.asc(), F.col("_cprize").desc_nulls_last(), F.col("CountryCode").asc()
    )
    main = per_country.withColumn("_rn", F.row_number().over(pick)).filter(F.col("_rn") == 1)
    out = top.join(main.select("PlayerId", "CountryCode"), "PlayerId", "left")
    return out.select("position", "PlayerId", "CountryCode", "prize", "payouts", "tournaments", "games")


def venue_mix(fact: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Prize won online and on site per game, by the location of each payout's tournament.

    A location that holds the word "online", in any case, is online; a payout
    without a tournament row, or whose tournament has no location, is unknown.
    Payouts are summed per tournament before they meet the tournament table.
    """
    place = F.trim("Location")
    venue = F.when(place.rlike(r"(?i)\bonline\b"), "online").when(place != "", "on_site")
    paid = fact.groupBy("GameId", "TournamentId").agg(F.sum("PrizeUSD").alias("prize"))
    placed = paid.join(tournaments.select("TournamentId", venue.alias("venue")), "TournamentId", "left")
    mix = placed.groupBy("GameId", F.coalesce("venue", F.lit("unknown")).alias("venue")).agg(
        F.count("TournamentId").alias("tournaments"),
        F.coalesce(F.sum("prize"), F.lit(0)).cast(CENT_SUM).alias("prize_usd"),
    )
    total = F.sum("prize_usd").over(Window.partitionBy("GameId"))
    return mix.select(
        "GameId", "venue", "tournaments", "prize_usd",
        safe_ratio(F.col("prize_usd"), F.col("tournaments")).alias("prize_per_tournament"),
        safe_ratio(F.col("prize_usd"), total).alias("prize_share"),
    )
