"""From landed responses to per-player payouts.

Tournament pages merge into a current-tournaments table (latest fetch wins),
game ids resolve to names, and each tournament's latest valid results become
payout rows: solo placements directly, team prizes split evenly over the
known and unknown roster slots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.functions.dates import days_before, parse_iso_date
from podium.functions.money import even_share, to_cents
from podium.functions.tags import circuit_region, circuit_stage
from podium.functions.text import UNKNOWN_COUNTRY, strip_whitespace
from podium.schemas import PAYOUT_COLUMNS
from podium.sources import responses as R

CURRENT_COLUMNS = [
    "TournamentId",
    "GameId",
    "TournamentName",
    "StartDate",
    "EndDate",
    "Location",
    "Teamplay",
    "TotalUSDPrize",
    "fetched_at",
    "response_id",
]
NAMED_COLUMNS = [
    "TournamentId",
    "GameId",
    "GameName",
    "TournamentName",
    "StartDate",
    "EndDate",
    "Location",
    "Teamplay",
    "TotalUSDPrize",
]
# Version order of a listed tournament: later fetch, then larger response id,
# then later position within the page.
VERSION = ["fetched_at", "response_id", "position"]


def tournament_page_rows(parsed: DataFrame) -> DataFrame:
    return R.flatten(R.valid(parsed, "tournaments"), R.TOURNAMENT_FIELDS)


def solo_result_rows(parsed: DataFrame) -> DataFrame:
    return R.flatten(R.valid(parsed, "solo_results"), R.SOLO_RESULT_FIELDS, request_as="TournamentId")


def team_result_rows(parsed: DataFrame) -> DataFrame:
    return R.flatten(R.valid(parsed, "team_results"), R.TEAM_RESULT_FIELDS, request_as="TournamentId")


def roster_rows(parsed: DataFrame) -> DataFrame:
    return R.flatten(R.valid(parsed, "team_players"), R.ROSTER_FIELDS, request_as="TournamentId")


STATE_COLUMNS = [*CURRENT_COLUMNS, "position"]


def empty_current(spark) -> DataFrame:
    """An empty current-tournaments table in its stored layout."""
    schema = T.StructType(
        [
            T.StructField("TournamentId", T.LongType()),
            T.StructField("GameId", T.LongType()),
            T.StructField("TournamentName", T.StringType()),
            T.StructField("StartDate", T.StringType()),
            T.StructField("EndDate", T.StringType()),
            T.StructField("Location", T.StringType()),
            T.StructField("Teamplay", T.IntegerType()),
            T.StructField("TotalUSDPrize", T.DoubleType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("response_id", T.LongType()),
            T.StructField("position", T.IntegerType()),
        ]
    )
    return spark.createDataFrame([], schema)


def upsert_latest(current: DataFrame, page_rows: DataFrame) -> DataFrame:
    """Merge listed tournaments into a current table: per id, the latest version wins.

    The merge is a grouped ``max_by`` over the union, so it is commutative and
    idempotent: merge order and batching do not matter, and merging the same
    rows again changes nothing. The stored table keeps ``position`` so ties
    within one page are decided the same way on every merge.
    """
    updates = page_rows.filter(F.col("TournamentId").isNotNull()).select(*STATE_COLUMNS)
    both = current.select(*STATE_COLUMNS).unionByName(updates)
    payload = F.struct(*[F.col(c) for c in STATE_COLUMNS if c != "TournamentId"])
    version = F.struct(*[F.col(c) for c in VERSION])
    merged = both.groupBy("TournamentId").agg(F.max_by(payload, version).alias("_v"))
    return merged.select("TournamentId", *[F.col(f"_v.{c}").alias(c) for c in STATE_COLUMNS if c != "TournamentId"])


def current_view(state: DataFrame) -> DataFrame:
    """The current-tournaments table without its internal tie-break column."""
    return state.select(*CURRENT_COLUMNS)


def _is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def game_name_lookup(page_rows: DataFrame, parsed: DataFrame) -> DataFrame:
    """One name per distinct game id seen in the pages, from its latest successful lookup.

    The first list element (or the body itself when it is an object) names the
    game: ``GameName`` when not NULL or empty, else ``Name``, else the empty
    string. A body with no object to read is a failed lookup; ids with only
    failed lookups are absent.
    """
    seen = page_rows.select(F.col("GameId").alias("request_id")).filter(F.col("request_id").isNotNull()).distinct()
    games = R.valid(parsed, "game").join(seen, "request_id", "left_semi")
    v = F.col(R.PAYLOAD)
    first = F.coalesce(F.try_variant_get(v, "$[0]", "variant"), v)
    games = games.withColumn("_first", first).filter(_is_object(F.col("_first")))
    e = F.col("_first")
    game_name = R.member(e, "GameName", "string")
    name = R.member(e, "Name", "string")
    resolved = F.when(game_name.isNotNull() & (game_name != ""), game_name).when(
        name.isNotNull() & (name != ""), name
    ).otherwise(F.lit(""))
    games = games.withColumn("_name", resolved)
    latest = games.groupBy("request_id").agg(
        F.max_by(F.col("_name"), F.struct(F.col("fetched_at"), F.col("response_id"))).alias("GameName")
    )
    return latest.select(F.col("request_id").cast("bigint").alias("GameId"), "GameName")


def attach_game_name(current: DataFrame, lookup: DataFrame) -> DataFrame:
    """Set each tournament's game name from the lookup; a miss gives the empty string.

    The lookup has one row per game id seen, a number bounded by the game
    catalogue, not by the tournaments; adaptive execution broadcasts it.
    """
    lk = lookup.select(F.col("GameId").alias("_gid"), F.col("GameName").alias("_gname"))
    joined = current.join(lk, current["GameId"] == lk["_gid"], "left")
    return joined.withColumn("GameName", F.coalesce(F.col("_gname"), F.lit(""))).select(*NAMED_COLUMNS)


def reference_date(df: DataFrame) -> Column:
    """End date text unless NULL or empty, else start date text, parsed as ISO."""
    end = F.col("EndDate")
    text = F.when(end.isNull() | (end == ""), F.col("StartDate")).otherwise(end)
    return parse_iso_date(text)


def recent_filter(df: DataFrame, as_of, days: int = 365) -> DataFrame:
    """Rows whose reference date is on or after ``as_of - days``; unparseable dates drop the row."""
    return df.filter(reference_date(df) >= F.lit(days_before(as_of, days)))


def allowlist_filter(df: DataFrame, names=()) -> DataFrame:
    """Rows whose game name, stripped and lower-cased, equals a listed name; empty list keeps all."""
    names = [n.strip().lower() for n in names]
    if not names:
        return df
    key = F.lower(strip_whitespace("GameName"))
    return df.filter((key != "") & key.isin(names))


def tournament_tags(named: DataFrame) -> DataFrame:
    return named.select(
        "TournamentId",
        "TournamentName",
        circuit_region("TournamentName").alias("ValorantRegion"),
        circuit_stage("TournamentName").alias("ValorantStage"),
    )


def coerce_dates(named: DataFrame) -> DataFrame:
    """Start and end dates parsed (invalid text to NULL) and the year of the end date."""
    return named.select(
        "TournamentId",
        parse_iso_date("StartDate").alias("StartDate"),
        parse_iso_date("EndDate").alias("EndDate"),
        F.year(parse_iso_date("EndDate")).cast("int").alias("Year"),
    )


def _tournament_side(named: DataFrame) -> DataFrame:
    """Columns each payout row takes from its tournament."""
    return named.select(
        "TournamentId",
        "GameId",
        "GameName",
        "TournamentName",
        parse_iso_date("EndDate").alias("EndDate"),
        "Teamplay",
        circuit_region("TournamentName").alias("ValorantRegion"),
        circuit_stage("TournamentName").alias("ValorantStage"),
    )


def _latest_rows(rows: DataFrame, parsed: DataFrame, kind: str) -> DataFrame:
    """Rows of each tournament's latest valid response of a kind."""
    latest = R.latest_response_per_request(R.valid(parsed), kind).select("response_id")
    return rows.join(latest, "response_id", "left_semi")


def fallback_prize(prize_usd: Column, prize: Column) -> Column:
    """``PrizeUSD`` unless NULL or 0, else ``Prize``, else 0."""
    return F.coalesce(F.when(prize_usd != 0, prize_usd), prize, F.lit(0.0))


def _payout_layout(df: DataFrame, extra=()) -> DataFrame:
    return df.select(
        F.col("TournamentId").cast("bigint"),
        F.col("GameId").cast("bigint"),
        "GameName",
        "TournamentName",
        "EndDate",
        F.col("PlayerId").cast("bigint"),
        F.col("CountryCode").cast("string"),
        F.col("PrizeUSD").cast("decimal(14,2)"),
        F.col("Teamplay").cast("tinyint"),
        "ValorantRegion",
        "ValorantStage",
        *extra,
    )


def solo_payouts(named: DataFrame, parsed: DataFrame) -> DataFrame:
    """One payout per placed player of each solo (or unflagged) tournament."""
    side = _tournament_side(named).filter(F.col("Teamplay").isNull() | (F.col("Teamplay") == 0))
    rows = _latest_rows(solo_result_rows(parsed), parsed, "solo_results")
    joined = rows.join(side.drop("Teamplay"), "TournamentId")
    return _payout_layout(
        joined.withColumns(
            {
                "PrizeUSD": to_cents(fallback_prize(F.col("PrizeUSD"), F.col("Prize"))),
                "Teamplay": F.lit(0),
            }
        )
    )


def _team_results(parsed: DataFrame) -> DataFrame:
    """Team results of each tournament's latest valid response, keyed by team and result position."""
    return _latest_rows(team_result_rows(parsed), parsed, "team_results").select(
        "TournamentId",
        "TournamentTeamId",
        F.col("position").alias("_result"),
        fallback_prize(F.col("PrizeUSD"), F.col("Prize")).alias("_prize"),
        F.coalesce(F.col("UnknownPlayerCount"), F.lit(0)).cast("bigint").alias("_u"),
    )


def _team_side(named: DataFrame) -> DataFrame:
    return _tournament_side(named).filter(F.col("Teamplay").isNotNull() & (F.col("Teamplay") != 0))


def team_payout_rows(named: DataFrame, parsed: DataFrame, extra=()) -> DataFrame:
    """Every payout row of the team tournaments, known and unknown slots together.

    The slots of a team are its latest roster's players (``_known`` true) plus
    ``UnknownPlayerCount`` generated unknown slots. Roster sizes ``k`` come
    from an aggregation, which combines map-side, so even a team holding a
    large share of all slots is never gathered into one task; the one-row-per-
    result share is then joined to the roster and copied into the unknown
    slots. Each slot is paid ``prize / (k + u)``; teams with ``k + u = 0`` pay
    nothing, rostered teams without a result give nothing, and a NULL prize
    pays 0.
    """
    team = ["TournamentId", "TournamentTeamId"]
    side = _team_side(named)
    roster = _latest_rows(roster_rows(parsed), parsed, "team_players").select(
        *team, "PlayerId", F.col("CountryCode").cast("string"), F.lit(True).alias("_known")
    )
    sizes = roster.groupBy(*team).agg(F.count(F.lit(1)).cast("bigint").alias("_k"))
    slots_n = F.col("_k") + F.col("_u")
    results = (
        _team_results(parsed)
        .join(sizes, team, "left")
        .withColumn("_k", F.coalesce(F.col("_k"), F.lit(0).cast("bigint")))
        .filter(slots_n > 0)
        .withColumn("_share", even_share(F.col("_prize"), slots_n))
    )
    known = roster.join(results, team)
    # array_repeat gives an empty array for 0, so a team without unknown slots adds none.
    unknown = results.filter(F.col("_u") > 0).select(
        "*",
        F.lit(None).cast("bigint").alias("PlayerId"),
        F.lit(UNKNOWN_COUNTRY).alias("CountryCode"),
        F.lit(False).alias("_known"),
        F.explode(F.array_repeat(F.lit(1), F.col("_u").cast("int"))).alias("_slot"),
    ).drop("_slot")
    joined = known.unionByName(unknown).join(side.drop("Teamplay"), "TournamentId")
    return _payout_layout(
        joined.withColumns({"PrizeUSD": F.col("_share"), "Teamplay": F.lit(1)}), extra=["_known", *extra]
    )


def team_split_audit(named: DataFrame, parsed: DataFrame) -> DataFrame:
    """Each paid team result beside what its slots were paid.

    One row per team result of a team tournament: the team prize in cents,
    the known (rostered) and unknown slots, the summed slot payouts, the gap
    and a flag when the gap exceeds half a cent per slot (or anything at all
    when the team has no slot to pay). Result rows and their paid slots are
    stacked and folded by team key, so a NULL team id is kept as its own team
    and no join pairs them.
    """
    keys = ["TournamentId", "TournamentTeamId", "_result"]
    side = _team_side(named).select("TournamentId", "GameId", "GameName")
    results = _team_results(parsed).join(side, "TournamentId").select(
        *keys,
        "GameId",
        "GameName",
        to_cents(F.col("_prize")).alias("prize_usd"),
        F.col("_u").alias("unknown_slots"),
        F.lit(True).alias("_is_result"),
    )
    paid = (
        team_payout_rows(named, parsed, extra=["TournamentTeamId", "_result"])
        .groupBy(*keys)
        .agg(
            F.sum(F.col("_known").cast("bigint")).alias("known_slots"),
            F.sum("PrizeUSD").cast("decimal(24,2)").alias("paid_usd"),
        )
    )
    folded = (
        results.unionByName(paid, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.max("GameId").alias("GameId"),
            F.max("GameName").alias("GameName"),
            F.max("prize_usd").alias("prize_usd"),
            F.max("unknown_slots").alias("unknown_slots"),
            F.max("known_slots").alias("known_slots"),
            F.max("paid_usd").alias("paid_usd"),
            F.max("_is_result").alias("_is_result"),
        )
        .filter(F.col("_is_result"))
    )
    zero = F.lit(0).cast("decimal(24,2)")
    known = F.coalesce(F.col("known_slots"), F.lit(0).cast("bigint"))
    paid_usd = F.coalesce(F.col("paid_usd"), zero)
    gap = (paid_usd - F.col("prize_usd")).cast("decimal(25,2)")
    slots = known + F.col("unknown_slots")
    return folded.select(
        "TournamentId",
        "GameId",
        "GameName",
        "TournamentTeamId",
        F.col("_result").alias("position"),
        "prize_usd",
        known.alias("known_slots"),
        "unknown_slots",
        paid_usd.alias("paid_usd"),
        gap.alias("gap_usd"),
        (F.abs(gap) > slots.cast("decimal(20,0)") * F.lit(0.005).cast("decimal(4,3)")).alias("flagged"),
    )


def team_prize_split(named: DataFrame, parsed: DataFrame) -> DataFrame:
    """One payout per known rostered player of each paid team."""
    return team_payout_rows(named, parsed).filter(F.col("_known")).drop("_known")


def unknown_slot_rows(named: DataFrame, parsed: DataFrame) -> DataFrame:
    """``u`` payouts per paid team, with no player, country ZZ and the same share."""
    return team_payout_rows(named, parsed).filter(~F.col("_known")).drop("_known")


def assemble_payouts(named: DataFrame, parsed: DataFrame) -> DataFrame:
    """Solo payouts, team shares and unknown slots in the 11-column payout layout."""
    return (
        solo_payouts(named, parsed)
        .unionByName(team_payout_rows(named, parsed).drop("_known"))
        .select(*PAYOUT_COLUMNS)
    )


def extracted_tournaments(named: DataFrame, as_of, days: int = 365, names=()) -> DataFrame:
    """Recent, allowlisted current tournaments with parsed dates and year."""
    kept = allowlist_filter(recent_filter(named, as_of, days), names)
    return kept.select(
        "TournamentId",
        "GameId",
        "TournamentName",
        parse_iso_date("StartDate").alias("StartDate"),
        parse_iso_date("EndDate").alias("EndDate"),
        "Location",
        "Teamplay",
        "TotalUSDPrize",
        "GameName",
        F.year(parse_iso_date("EndDate")).cast("int").alias("Year"),
    )


