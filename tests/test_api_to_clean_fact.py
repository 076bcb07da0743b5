"""The end-to-end run from landed responses equals the staged-table chain run on the extract."""

from __future__ import annotations

from podium.plans import jobs
from podium.plans import reference_sql
from tests.compare import diff, duckdb_over, rows_of_duckdb, rows_of_spark

# The extract's three tables in the staged layout, from the response reference SQL.
STAGED_FROM_EXTRACT = {
    "x_tournaments": """
SELECT TournamentId AS tournament_id, GameId AS game_id, TournamentName AS tournament_name,
       CAST(StartDate AS VARCHAR) AS start_date, CAST(EndDate AS VARCHAR) AS end_date, Location AS location,
       CAST(Teamplay AS VARCHAR) AS teamplay, TotalUSDPrize AS total_usd_prize, GameName AS game_name, Year AS year
FROM extracted""",
    "x_games": "SELECT GameId AS game_id, GameName AS game_name FROM lookup",
    "x_player_results": """
SELECT TournamentId AS tournament_id, GameId AS game_id, GameName AS game_name, TournamentName AS tournament_name,
       CAST(EndDate AS VARCHAR) AS end_date, CAST(PlayerId AS DOUBLE) AS player_id, CountryCode AS country_code,
       CAST(PrizeUSD AS DOUBLE) AS prize_usd, CAST(Teamplay AS VARCHAR) AS teamplay,
       ValorantRegion AS valorant_region, ValorantStage AS valorant_stage
FROM extract_payouts""",
}


def test_api_to_clean_fact_matches_chain(spark, mid_dir):
    con = duckdb_over(mid_dir)
    for name, select in STAGED_FROM_EXTRACT.items():
        con.execute(f"CREATE TABLE {name} AS WITH {reference_sql.RESPONSE_CTES.strip()} {select}")
    for staged in ("tournaments", "games", "player_results"):
        con.execute(f"DROP VIEW {staged}")
        con.execute(f"CREATE VIEW {staged} AS SELECT * FROM x_{staged}")
    want = rows_of_duckdb(con, reference_sql.CLEAN_PAYOUT_FACT_SQL, blank_is_null=True)
    got = rows_of_spark(jobs.api_to_clean_fact(spark, mid_dir), blank_is_null=True)
    assert sum(want.values()) > 0
    only_spark, only_ref = diff(got, want)
    assert not only_spark and not only_ref, f"spark-only {only_spark}\nreference-only {only_ref}"
