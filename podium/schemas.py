"""Declared schemas and column layouts; no input schema is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# Staged tables as a results pull lands them (snake_case, text where the pull writes text).
STAGED_TOURNAMENTS = T.StructType(
    [
        T.StructField("tournament_id", T.LongType()),
        T.StructField("game_id", T.LongType()),
        T.StructField("tournament_name", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("teamplay", T.StringType()),
        T.StructField("total_usd_prize", T.DoubleType()),
        T.StructField("game_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
)

STAGED_GAMES = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("game_name", T.StringType()),
    ]
)

STAGED_PLAYER_RESULTS = T.StructType(
    [
        T.StructField("tournament_id", T.LongType()),
        T.StructField("game_id", T.LongType()),
        T.StructField("game_name", T.StringType()),
        T.StructField("tournament_name", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("player_id", T.DoubleType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("prize_usd", T.DoubleType()),
        T.StructField("teamplay", T.StringType()),
        T.StructField("valorant_region", T.StringType()),
        T.StructField("valorant_stage", T.StringType()),
    ]
)

LANDED_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Model column layouts of the typed and curated tables.
TOURNAMENT_COLUMNS = [
    "TournamentId",
    "GameId",
    "TournamentName",
    "StartDate",
    "EndDate",
    "Location",
    "Teamplay",
    "TotalUSDPrize",
    "GameName",
    "Year",
]
PAYOUT_COLUMNS = [
    "TournamentId",
    "GameId",
    "GameName",
    "TournamentName",
    "EndDate",
    "PlayerId",
    "CountryCode",
    "PrizeUSD",
    "Teamplay",
    "ValorantRegion",
    "ValorantStage",
]
GAME_COLUMNS = ["GameId", "GameName"]
# The staging unique key of payouts.
PAYOUT_KEY = ["TournamentId", "PlayerId", "GameId", "ValorantStage"]

# Typed payout layout as written to and read back from CSV folders.
PAYOUT_CSV = T.StructType(
    [
        T.StructField("TournamentId", T.LongType()),
        T.StructField("GameId", T.LongType()),
        T.StructField("GameName", T.StringType()),
        T.StructField("TournamentName", T.StringType()),
        T.StructField("EndDate", T.DateType()),
        T.StructField("PlayerId", T.LongType()),
        T.StructField("CountryCode", T.StringType()),
        T.StructField("PrizeUSD", T.DecimalType(14, 2)),
        T.StructField("Teamplay", T.ByteType()),
        T.StructField("ValorantRegion", T.StringType()),
        T.StructField("ValorantStage", T.StringType()),
    ]
)
TOURNAMENT_CSV = T.StructType(
    [
        T.StructField("TournamentId", T.LongType()),
        T.StructField("GameId", T.LongType()),
        T.StructField("TournamentName", T.StringType()),
        T.StructField("StartDate", T.DateType()),
        T.StructField("EndDate", T.DateType()),
        T.StructField("Location", T.StringType()),
        T.StructField("Teamplay", T.IntegerType()),
        T.StructField("TotalUSDPrize", T.DoubleType()),
        T.StructField("GameName", T.StringType()),
        T.StructField("Year", T.IntegerType()),
    ]
)
GAME_CSV = T.StructType(
    [
        T.StructField("GameId", T.LongType()),
        T.StructField("GameName", T.StringType()),
    ]
)
