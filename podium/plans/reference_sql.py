"""Reference SQL (DuckDB dialect) stating what the staged-table queries return.

Each constant is a complete query over views named ``tournaments``,
``player_results`` and ``games``; the tests run them with DuckDB and compare
with the Spark jobs. They share one chain of CTEs that types, deduplicates,
cleans and reconciles the staged tables. Load order is the scan order of each
table, numbered with ``row_number() OVER ()``.
"""

from __future__ import annotations

_DATE = "CASE WHEN regexp_full_match(trim({c}, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(trim({c}, ' '), '%Y-%m-%d') AS DATE) END"
_CENTS = "CAST(round(TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(14,2))"
_FLAG = "CAST(CASE WHEN lower(trim({c}, ' ')) IN ('1','true','yes','y') THEN 1 WHEN lower(trim({c}, ' ')) IN ('0','false','no','n') THEN 0 END AS TINYINT)"


def _d(c: str) -> str:
    return _DATE.format(c=c)


def _m(c: str) -> str:
    return _CENTS.format(c=c)


def _f(c: str) -> str:
    return _FLAG.format(c=c)


STAGED_CTES = f"""
t_raw AS (SELECT *, row_number() OVER () AS _rn FROM tournaments),
t_typed AS (
  SELECT CAST(tournament_id AS BIGINT) AS TournamentId, CAST(game_id AS BIGINT) AS GameId,
         tournament_name AS TournamentName, {_d('start_date')} AS StartDate, {_d('end_date')} AS EndDate,
         location AS Location, teamplay AS Teamplay, {_m('total_usd_prize')} AS TotalUSDPrize,
         game_name AS GameName, CAST(year AS INTEGER) AS Year, _rn
  FROM t_raw),
g_raw AS (SELECT *, row_number() OVER () AS _rn FROM games),
games_clean AS (
  SELECT CAST(game_id AS BIGINT) AS GameId, trim(game_name, ' ') AS GameName FROM g_raw
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY _rn) = 1),
t_first AS (SELECT * FROM t_typed QUALIFY row_number() OVER (PARTITION BY TournamentId ORDER BY _rn) = 1),
t_clean AS (
  SELECT t.TournamentId, t.GameId, trim(t.TournamentName, ' ') AS TournamentName, t.StartDate, t.EndDate,
         CASE WHEN lower(trim(t.Location, ' ')) = 'online' THEN 'Online' ELSE trim(t.Location, ' ') END AS Location,
         {_f('t.Teamplay')} AS Teamplay, t.TotalUSDPrize,
         CASE WHEN (t.GameName IS NULL OR trim(t.GameName, ' ') = '') AND g.GameName IS NOT NULL THEN g.GameName
              ELSE trim(t.GameName, ' ') END AS GameName,
         CAST(coalesce(year(t.EndDate), t.Year) AS INTEGER) AS Year
  FROM t_first t LEFT JOIN games_clean g ON t.GameId = g.GameId),
p_raw AS (SELECT *, row_number() OVER () AS row_id FROM player_results),
p_typed AS (
  SELECT CAST(tournament_id AS BIGINT) AS TournamentId, CAST(game_id AS BIGINT) AS GameId, game_name AS GameName,
         tournament_name AS TournamentName, {_d('end_date')} AS EndDate, CAST(player_id AS BIGINT) AS PlayerId,
         country_code AS CountryCode, {_m('prize_usd')} AS PrizeUSD, teamplay AS Teamplay,
         valorant_region AS ValorantRegion, valorant_stage AS ValorantStage, CAST(row_id AS BIGINT) AS row_id
  FROM p_raw),
p_exact AS (
  SELECT TournamentId, GameId, GameName, TournamentName, EndDate, PlayerId, CountryCode, PrizeUSD, Teamplay,
         ValorantRegion, ValorantStage, min(row_id) AS row_id
  FROM p_typed GROUP BY ALL),
p_pref AS (
  SELECT * FROM p_exact
  QUALIFY row_number() OVER (
    PARTITION BY TournamentId, PlayerId, GameId, ValorantStage
    ORDER BY coalesce(PrizeUSD, -1) DESC,
             CASE WHEN CountryCode IS NULL THEN 0 WHEN upper(CountryCode) = 'ZZ' THEN 1 ELSE 2 END DESC,
             EndDate DESC NULLS LAST,
             CASE {_f('Teamplay')} WHEN 1 THEN 2 WHEN 0 THEN 1 ELSE 0 END DESC,
             row_id DESC) = 1),
p_clean AS (
  SELECT TournamentId, GameId, trim(GameName, ' ') AS GameName, trim(TournamentName, ' ') AS TournamentName,
         EndDate, PlayerId,
         CASE WHEN upper(trim(CountryCode, ' ')) IS NULL OR upper(trim(CountryCode, ' ')) IN ('', 'NA', 'UNK', 'XX')
              THEN 'ZZ' ELSE upper(trim(CountryCode, ' ')) END AS CountryCode,
         nullif(PrizeUSD, 0) AS PrizeUSD, {_f('Teamplay')} AS Teamplay, ValorantRegion, ValorantStage
  FROM p_pref),
fact_tournament AS (SELECT * FROM t_clean WHERE TournamentId IS NOT NULL),
fact_player_result AS (SELECT * FROM p_clean WHERE TournamentId IS NOT NULL),
dim_game AS (SELECT GameId, GameName FROM games_clean WHERE GameId IN (SELECT GameId FROM t_clean WHERE GameId IS NOT NULL)),
paid AS (SELECT TournamentId, CAST(round(sum(PrizeUSD), 2) AS DECIMAL(24,2)) AS prize_players FROM fact_player_result GROUP BY 1),
recon AS (
  SELECT t.TournamentId, t.GameName, t.TournamentName, t.TotalUSDPrize AS prize_tournament, p.prize_players,
         CAST(p.prize_players - t.TotalUSDPrize AS DECIMAL(25,2)) AS delta_abs,
         CASE WHEN t.TotalUSDPrize <> 0 THEN CAST(p.prize_players - t.TotalUSDPrize AS DOUBLE) / CAST(t.TotalUSDPrize AS DOUBLE) END AS delta_pct
  FROM fact_tournament t LEFT JOIN paid p ON t.TournamentId = p.TournamentId),
triage AS (SELECT * FROM recon WHERE delta_pct IS NOT NULL AND abs(delta_abs) > 0.05 * abs(prize_tournament)),
clean AS (SELECT * FROM fact_player_result WHERE TournamentId NOT IN (SELECT TournamentId FROM triage)),
recent AS (SELECT * FROM clean WHERE EndDate >= DATE '2024-09-07'),
gc AS (
  SELECT GameId, GameName, CountryCode, CAST(sum(PrizeUSD) AS DECIMAL(24,2)) AS prize_usd
  FROM recent WHERE CountryCode IS NOT NULL AND CountryCode <> 'ZZ' GROUP BY ALL),
periods AS (
  SELECT *, CASE WHEN EndDate >= DATE '2025-03-11' AND EndDate < DATE '2025-09-07' THEN 'P1'
                 WHEN EndDate >= DATE '2024-09-12' AND EndDate < DATE '2025-03-11' THEN 'P0' END AS period
  FROM clean),
pga AS (
  SELECT period, GameId, GameName, CAST(sum(PrizeUSD) AS DECIMAL(24,2)) AS prize,
         count(DISTINCT TournamentId) AS tourneys,
         count(DISTINCT CASE WHEN CountryCode <> 'ZZ' THEN CountryCode END) AS countries
  FROM periods WHERE period IS NOT NULL GROUP BY ALL),
velocity AS (
  SELECT GameId, GameName,
         coalesce(max(prize) FILTER (WHERE period = 'P1'), 0) AS prize_P1,
         coalesce(max(prize) FILTER (WHERE period = 'P0'), 0) AS prize_P0,
         coalesce(max(tourneys) FILTER (WHERE period = 'P1'), 0) AS t_P1,
         coalesce(max(tourneys) FILTER (WHERE period = 'P0'), 0) AS t_P0,
         coalesce(max(countries) FILTER (WHERE period = 'P1'), 0) AS c_P1,
         coalesce(max(countries) FILTER (WHERE period = 'P0'), 0) AS c_P0
  FROM pga GROUP BY ALL),
velocity_final AS (
  SELECT GameId, GameName, prize_P1, prize_P0, prize_P1 - prize_P0 AS d_prize, t_P1, t_P0, t_P1 - t_P0 AS d_tourneys,
         c_P1, c_P0, c_P1 - c_P0 AS d_countries
  FROM velocity WHERE prize_P1 > 0 OR prize_P0 > 0)
"""


def _with(select: str) -> str:
    return "WITH " + STAGED_CTES.strip() + "\n" + select.strip()


def _with_extra(extra_ctes: str, select: str) -> str:
    return "WITH " + STAGED_CTES.strip() + ",\n" + extra_ctes.strip() + "\n" + select.strip()


TOURNAMENTS_TYPED_LOAD_SQL = _with(
    "SELECT TournamentId, GameId, TournamentName, StartDate, EndDate, Location, Teamplay, TotalUSDPrize, GameName, Year FROM t_typed"
)
PLAYER_RESULTS_TYPED_LOAD_SQL = _with(
    "SELECT * EXCLUDE (row_id) FROM p_typed"
)
PAYOUT_ROW_IDS_SQL = _with("SELECT * FROM p_typed")
PAYOUTS_EXACT_DEDUP_SQL = _with("SELECT * EXCLUDE (row_id) FROM p_exact")
PAYOUTS_PREFERRED_DEDUP_SQL = _with("SELECT * EXCLUDE (row_id) FROM p_pref")
PAYOUTS_CLEANED_SQL = _with("SELECT * FROM p_clean")
TOURNAMENTS_CLEANED_SQL = _with("SELECT * FROM t_clean")
GAMES_CLEANED_SQL = _with("SELECT * FROM games_clean")
STAGING_ROW_COUNTS_SQL = _with(
    """
SELECT 'stg_tournaments' AS table_name, count(DISTINCT TournamentId) AS row_count FROM t_typed
UNION ALL SELECT 'stg_games', count(DISTINCT game_id) FROM games
UNION ALL SELECT 'stg_player_results', count(*) FROM player_results
"""
)
STAGING_PREVIEW_SQL = _with(
    "SELECT * EXCLUDE (_rn) FROM t_first ORDER BY TournamentId LIMIT 10"
)
BAD_DATE_TOURNAMENTS_SQL = _with(
    "SELECT * FROM t_clean WHERE EndDate IS NULL OR (StartDate IS NOT NULL AND EndDate < StartDate)"
)
DUPLICATE_TOURNAMENT_IDS_SQL = _with(
    "SELECT TournamentId, count(*) AS cnt FROM t_typed GROUP BY 1 HAVING count(*) > 1"
)
PAYOUT_KEY_VIOLATIONS_SQL = _with(
    """
SELECT TournamentId, PlayerId, GameId, ValorantStage, count(*) AS cnt FROM p_typed
WHERE TournamentId IS NOT NULL AND PlayerId IS NOT NULL AND GameId IS NOT NULL AND ValorantStage IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""
)
DIM_GAME_SQL = _with("SELECT * FROM dim_game")
DIM_COUNTRY_SQL = _with("SELECT DISTINCT CountryCode FROM p_clean")
FACT_TOURNAMENT_SQL = _with("SELECT * FROM fact_tournament")
FACT_PLAYER_RESULT_SQL = _with("SELECT * FROM fact_player_result")
DIM_DATE_SQL = _with(
    """
SELECT CAST(d AS DATE) AS Date, CAST(year(d) AS INTEGER) AS Year, strftime(d, '%B') AS Month,
       CAST(month(d) AS INTEGER) AS MonthNumber, CAST(year(d) * 100 + month(d) AS INTEGER) AS YearMonth
FROM (SELECT unnest(generate_series(min(EndDate), max(EndDate), INTERVAL 1 DAY)) AS d FROM fact_player_result)
"""
)
STAR_SLICE_SQL = _with(
    "SELECT * FROM clean WHERE CountryCode IN ('US', 'KR', 'DE', 'BR') AND EndDate BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'"
)
ORPHAN_GAME_REFERENCES_SQL = _with(
    """
SELECT 'fact_tournament' AS source, GameId, count(*) AS rows FROM fact_tournament
WHERE GameId IS NOT NULL AND GameId NOT IN (SELECT GameId FROM dim_game) GROUP BY GameId
UNION ALL
SELECT 'fact_player_result', GameId, count(*) FROM fact_player_result
WHERE GameId IS NOT NULL AND GameId NOT IN (SELECT GameId FROM dim_game) GROUP BY GameId
"""
)
PAYOUTS_WITHOUT_TOURNAMENT_SQL = _with(
    """
SELECT TournamentId, count(*) AS payouts, CAST(sum(PrizeUSD) AS DECIMAL(24,2)) AS prize_usd FROM fact_player_result
WHERE TournamentId NOT IN (SELECT TournamentId FROM fact_tournament) GROUP BY 1
"""
)
PRIZE_RECONCILIATION_SQL = _with("SELECT * FROM recon")
RECONCILIATION_TRIAGE_SQL = _with("SELECT * FROM triage ORDER BY abs(delta_pct) DESC, TournamentId")
CLEAN_PAYOUT_FACT_SQL = _with("SELECT * FROM clean")
STAR_SCHEMA_REFRESH_SQL = CLEAN_PAYOUT_FACT_SQL
MISMATCH_SUMMARY_SQL = _with(
    """
SELECT t AS threshold, count(*) AS tournaments,
       count(*) FILTER (WHERE delta_pct IS NOT NULL AND abs(delta_abs) > CAST(t AS DECIMAL(4,2)) * abs(prize_tournament)) AS above,
       count(*) FILTER (WHERE delta_pct IS NOT NULL AND abs(delta_abs) > CAST(t AS DECIMAL(4,2)) * abs(prize_tournament)) / count(*) AS share
FROM recon, (SELECT unnest([0.05, 0.20]) AS t) GROUP BY t
"""
)
GAME_COUNTRY_PRIZE_SQL = _with("SELECT * FROM gc")
GAME_MARKET_SIZE_SQL = _with(
    """
SELECT GameId, GameName, CAST(sum(PrizeUSD) AS DECIMAL(24,2)) AS prize_usd, count(DISTINCT TournamentId) AS tourneys
FROM recent GROUP BY ALL
"""
)
GAME_CONCENTRATION_SQL = _with_extra(
    """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY GameId ORDER BY prize_usd DESC NULLS LAST, CountryCode, GameName) AS rn,
         sum(prize_usd) OVER (PARTITION BY GameId) AS total
  FROM gc)
""",
    """
SELECT GameId, GameName,
       CASE WHEN any_value(total) <> 0 THEN CAST(coalesce(sum(prize_usd) FILTER (WHERE rn <= 5), 0) AS DOUBLE) / CAST(any_value(total) AS DOUBLE) END AS top5_country_share,
       CASE WHEN any_value(total) <> 0 THEN coalesce(sum(power(CAST(prize_usd AS DOUBLE) / CAST(total AS DOUBLE), 2)), 0) END AS hhi
FROM ranked GROUP BY GameId, GameName
""",
)
GAME_BREADTH_SQL = _with("SELECT GameId, GameName, count(*) AS countries FROM gc GROUP BY ALL")
PERIOD_GAME_AGGREGATE_SQL = _with("SELECT * FROM pga")
GAME_VELOCITY_SQL = _with("SELECT * FROM velocity_final")
GAME_VELOCITY_MATCHED_SQL = _with(
    """
SELECT a.GameId, a.GameName, a.prize AS prize_P1, b.prize AS prize_P0, a.prize - b.prize AS d_prize,
       a.tourneys AS t_P1, b.tourneys AS t_P0, a.tourneys - b.tourneys AS d_tourneys,
       a.countries AS c_P1, b.countries AS c_P0, a.countries - b.countries AS d_countries
FROM pga a JOIN pga b ON a.GameId IS NOT DISTINCT FROM b.GameId AND a.GameName IS NOT DISTINCT FROM b.GameName
WHERE a.period = 'P1' AND b.period = 'P0'
"""
)
MOMENTUM_RANKING_SQL = _with(
    """
SELECT CAST(row_number() OVER (ORDER BY d_countries DESC NULLS LAST, d_prize DESC NULLS LAST, GameId, GameName) AS INTEGER) AS position,
       GameId, GameName, d_countries, d_prize, prize_P1, prize_P0
FROM velocity_final
"""
)
MOMENTUM_CLASS_SQL = _with(
    """
SELECT GameId, GameName,
       CASE WHEN prize_P0 = 0 THEN 'emerging' WHEN d_prize > 0 AND d_tourneys < 0 THEN 'consolidating'
            WHEN d_prize > 0 THEN 'accelerating' WHEN d_prize < 0 THEN 'cooling' ELSE 'flat' END AS class
FROM velocity_final
"""
)

_CORE = """
, known AS (SELECT {keys_sel}, CountryCode, sum(PrizeUSD) AS prize FROM {src} WHERE CountryCode <> 'ZZ' GROUP BY ALL),
ranked AS (SELECT *, rank() OVER ({part} ORDER BY prize DESC NULLS LAST) AS rnk FROM known),
conc AS (SELECT {keys_sel}, CAST(sum(prize) AS DECIMAL(24,2)) AS known_prize, count(*) AS countries,
                CAST(sum(prize) FILTER (WHERE rnk <= 5) AS DECIMAL(24,2)) AS top5_prize,
                sum(CAST(prize AS DOUBLE) * CAST(prize AS DOUBLE)) AS sq
         FROM ranked GROUP BY ALL),
totals AS (SELECT {keys_sel}, CAST(sum(PrizeUSD) AS DECIMAL(24,2)) AS total_prize, count(DISTINCT TournamentId) AS tournaments
           FROM {src} GROUP BY ALL)
SELECT {keys_out} total_prize, known_prize, tournaments, coalesce(countries, 0) AS countries, top5_prize,
       CASE WHEN known_prize <> 0 THEN CAST(top5_prize AS DOUBLE) / CAST(known_prize AS DOUBLE) END AS top5_share,
       CASE WHEN known_prize <> 0 THEN sq / (CAST(known_prize AS DOUBLE) * CAST(known_prize AS DOUBLE)) END AS hhi
FROM totals t LEFT JOIN conc c ON {join}
"""


def _core(keys: list[str], src: str) -> str:
    if keys:
        keys_sel = ", ".join(keys)
        part = "PARTITION BY " + keys_sel
        keys_out = ", ".join(f"t.{k}" for k in keys) + ","
        join = " AND ".join(f"t.{k} IS NOT DISTINCT FROM c.{k}" for k in keys)
    else:
        keys_sel, part, keys_out, join = "1 AS _all", "", "", "t._all = c._all"
    return _CORE.format(keys_sel=keys_sel, part=part, keys_out=keys_out, join=join, src=src)


def _core_query(keys: list[str], src: str, pre: str = "") -> str:
    body = _core(keys, src).strip()
    head, _, select = body.partition("\nSELECT ")
    ctes = head.lstrip(", ")
    if pre:
        ctes = pre.strip() + ",\n" + ctes
    return _with_extra(ctes, "SELECT " + select)


KPI_BY_GAME_SQL = _core_query(["GameId"], "clean")
KPI_GRAND_TOTAL_SQL = _core_query([], "clean")
KPI_BY_MONTH_SQL = _core_query(
    ["YearMonth"],
    "monthly",
    "monthly AS (SELECT *, CAST(year(EndDate) * 100 + month(EndDate) AS INTEGER) AS YearMonth FROM clean WHERE EndDate IS NOT NULL)",
)
MONTHLY_CONCENTRATION_SQL = (
    "SELECT month, known_prize, countries, top5_share FROM ("
    + _core_query(
        ["month"],
        "bymonth",
        "bymonth AS (SELECT *, CAST(date_trunc('month', EndDate) AS DATE) AS month FROM clean WHERE EndDate IS NOT NULL)",
    )
    + ")"
)
WINDOW_MOMENTUM_BY_GAME_SQL = _with(
    """
SELECT GameId,
       CAST(sum(PrizeUSD) FILTER (WHERE CountryCode <> 'ZZ' AND EndDate BETWEEN DATE '2025-03-12' AND DATE '2025-09-07') AS DECIMAL(24,2)) AS prize_last,
       CAST(sum(PrizeUSD) FILTER (WHERE CountryCode <> 'ZZ' AND EndDate BETWEEN DATE '2024-09-13' AND DATE '2025-03-11') AS DECIMAL(24,2)) AS prize_prev,
       CASE WHEN prize_last IS NULL AND prize_prev IS NULL THEN NULL ELSE coalesce(prize_last, 0) - coalesce(prize_prev, 0) END AS delta_prize,
       count(DISTINCT CountryCode) FILTER (WHERE CountryCode <> 'ZZ' AND EndDate BETWEEN DATE '2025-03-12' AND DATE '2025-09-07') AS countries_last,
       count(DISTINCT CountryCode) FILTER (WHERE CountryCode <> 'ZZ' AND EndDate BETWEEN DATE '2024-09-13' AND DATE '2025-03-11') AS countries_prev,
       countries_last - countries_prev AS delta_countries
FROM clean GROUP BY GameId
"""
)
PRIZE_BY_COUNTRY_SQL = _with(
    "SELECT CountryCode, CAST(sum(PrizeUSD) AS DECIMAL(24,2)) AS prize FROM clean WHERE CountryCode <> 'ZZ' GROUP BY 1"
)


def _pareto(keys: list[str]) -> str:
    ks = ", ".join(keys)
    sel = (ks + ", ") if keys else ""
    part = ("PARTITION BY " + ks) if keys else ""
    return _with_extra(
        f"""
cp AS (SELECT {sel}CountryCode, CAST(sum(PrizeUSD) AS DECIMAL(24,2)) AS prize FROM clean WHERE CountryCode <> 'ZZ' GROUP BY ALL),
tot AS (SELECT *, sum(prize) OVER ({part}) AS known FROM cp),
rk AS (SELECT *, CAST(dense_rank() OVER ({part} ORDER BY prize DESC) AS INTEGER) AS rank FROM tot WHERE prize > 0)
""",
        f"""
SELECT {sel}CountryCode, prize, rank,
       CAST(sum(prize) OVER ({part} ORDER BY rank RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(24,2)) AS cumulative,
       CASE WHEN known <> 0 THEN CAST(sum(prize) OVER ({part} ORDER BY rank RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / CAST(known AS DOUBLE) END AS cumulative_share
FROM rk
""",
    )


COUNTRY_PARETO_SQL = _pareto([])
COUNTRY_PARETO_BY_GAME_SQL = _pareto(["GameId"])
SCOPE_SUMMARY_SQL = _with(
    """
SELECT count(*) AS payout_rows, count(DISTINCT TournamentId) AS tournaments, count(DISTINCT GameId) AS games,
       count(DISTINCT CASE WHEN CountryCode <> 'ZZ' THEN CountryCode END) AS countries,
       min(EndDate) AS first_date, max(EndDate) AS last_date
FROM clean
"""
)
PRIZE_PER_TOURNAMENT_SQL = _with(
    """
SELECT GameId, CAST(sum(PrizeUSD) AS DECIMAL(24,2)) AS prize, count(DISTINCT TournamentId) AS tournaments,
       CAST(sum(PrizeUSD) AS DOUBLE) / count(DISTINCT TournamentId) AS prize_per_tournament
FROM clean GROUP BY GameId
"""
)
TOP_GAMES_SHARE_SQL = _with_extra(
    """
g AS (SELECT GameId, CAST(sum(PrizeUSD) AS DECIMAL(24,2)) AS prize FROM clean GROUP BY GameId),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY prize DESC NULLS LAST, GameId NULLS LAST) AS INTEGER) AS rank,
             CAST(prize AS DOUBLE) / CAST(sum(prize) OVER () AS DOUBLE) AS share FROM g)
""",
    "SELECT rank, GameId, prize, share, sum(share) OVER (ORDER BY rank) AS cumulative_share FROM r WHERE rank <= 5",
)
TOP_COUNTRIES_SQL = _with_extra(
    """
c AS (SELECT CountryCode, CAST(sum(PrizeUSD) AS DECIMAL(24,2)) AS prize, count(*) AS payouts FROM clean GROUP BY 1)
""",
    """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY prize DESC NULLS LAST, CountryCode) AS INTEGER) AS rank, CountryCode, prize, payouts
               FROM c WHERE CountryCode <> 'ZZ') WHERE rank <= 5
UNION ALL SELECT NULL, CountryCode, prize, payouts FROM c WHERE CountryCode = 'ZZ'
""",
)
DOMINANT_COUNTRY_SQL = _with_extra(
    """
c AS (SELECT GameId, CountryCode, CAST(sum(PrizeUSD) AS DECIMAL(24,2)) AS prize FROM clean WHERE CountryCode <> 'ZZ' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY GameId ORDER BY prize DESC NULLS LAST, CountryCode) AS rn,
             sum(prize) OVER (PARTITION BY GameId) AS known FROM c)
""",
    "SELECT GameId, CountryCode, prize, CASE WHEN known <> 0 THEN CAST(prize AS DOUBLE) / CAST(known AS DOUBLE) END AS share FROM r WHERE rn = 1",
)
FORMAT_MIX_SQL = _with(
    """
SELECT CASE WHEN grouping(GameId) = 1 THEN NULL ELSE GameId END AS GameId, grouping(GameId) = 1 AS is_total,
       CAST(coalesce(sum(PrizeUSD) FILTER (WHERE Teamplay = 1), 0) AS DECIMAL(24,2)) AS team_prize,
       CAST(coalesce(sum(PrizeUSD) FILTER (WHERE Teamplay = 0), 0) AS DECIMAL(24,2)) AS solo_prize,
       CASE WHEN team_prize + solo_prize <> 0 THEN CAST(team_prize AS DOUBLE) / CAST(team_prize + solo_prize AS DOUBLE) END AS team_share
FROM clean GROUP BY ROLLUP (GameId)
"""
)
COUNTRY_LENS_SQL = _with_extra(
    "g AS (SELECT GameId, CAST(sum(PrizeUSD) AS DECIMAL(24,2)) AS prize FROM clean WHERE CountryCode = 'US' GROUP BY GameId)",
    """
SELECT GameId, prize, CAST(rank() OVER (ORDER BY prize DESC NULLS LAST) AS INTEGER) AS rank,
       CAST(sum(prize) OVER () AS DECIMAL(24,2)) AS country_prize,
       CASE WHEN sum(prize) OVER () <> 0 THEN CAST(prize AS DOUBLE) / CAST(sum(prize) OVER () AS DOUBLE) END AS share
FROM g
""",
)
TOP_EVENTS_SQL = _with_extra(
    """
e AS (SELECT TournamentId, CAST(sum(PrizeUSD) AS DECIMAL(24,2)) AS prize, count(*) AS payouts FROM clean GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY prize DESC NULLS LAST, TournamentId) AS INTEGER) AS rank FROM e)
""",
    """
SELECT r.rank, r.TournamentId, t.GameId, t.TournamentName, r.prize, r.payouts
FROM r LEFT JOIN fact_tournament t ON r.TournamentId = t.TournamentId WHERE r.rank <= 8
""",
)
MONTHLY_ROLLING_PRIZE_SQL = _with_extra(
    """
m AS (SELECT GameId, CAST(date_trunc('month', EndDate) AS DATE) AS month, sum(PrizeUSD) AS prize FROM clean WHERE EndDate IS NOT NULL GROUP BY ALL),
span AS (SELECT GameId, min(month) AS lo, max(month) AS hi FROM m GROUP BY GameId),
spine AS (SELECT GameId, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
f AS (SELECT s.GameId, s.month, CAST(coalesce(m.prize, 0) AS DECIMAL(24,2)) AS prize FROM spine s LEFT JOIN m
      ON s.GameId IS NOT DISTINCT FROM m.GameId AND s.month = m.month)
""",
    "SELECT GameId, month, prize, avg(CAST(prize AS DOUBLE)) OVER (PARTITION BY GameId ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3m FROM f",
)
REGION_STAGE_BREAKDOWN_SQL = _with(
    """
SELECT ValorantRegion, ValorantStage, CAST(sum(PrizeUSD) AS DECIMAL(24,2)) AS prize, count(*) AS payouts,
       count(DISTINCT TournamentId) AS tournaments
FROM clean WHERE ValorantRegion IS NOT NULL OR ValorantStage IS NOT NULL GROUP BY ALL
"""
)
APPROX_REACH_BY_GAME_EXACT_SQL = _with(
    """
SELECT GameId, CAST(count(DISTINCT PlayerId) AS DOUBLE) AS players_est,
       CAST(count(DISTINCT CASE WHEN CountryCode <> 'ZZ' THEN CountryCode END) AS DOUBLE) AS countries_est
FROM clean GROUP BY GameId
"""
)



def _jint(e: str, member: str) -> str:
    return f"CAST(TRY_CAST(json_extract_string({e}, '$.{member}') AS DOUBLE) AS BIGINT)"


def _jdbl(e: str, member: str) -> str:
    return f"TRY_CAST(json_extract_string({e}, '$.{member}') AS DOUBLE)"


def _jstr(e: str, member: str) -> str:
    return f"json_extract_string({e}, '$.{member}')"


def _tag(labels) -> str:
    whens = " ".join(f"WHEN contains(upper(TournamentName), '{lab.upper()}') THEN '{lab}'" for lab in labels)
    gate = "(contains(upper(TournamentName), 'VALORANT') OR contains(upper(TournamentName), 'VCT'))"
    return f"CASE WHEN {gate} THEN CASE {whens} END END"


_REGIONS = ("EMEA", "Americas", "Pacific", "China")
_STAGES = ("Kickoff", "Masters", "Champions", "Challengers", "Ascension", "Game Changers")

# Per game over the last 365 days: payouts and prize paid to the unknown country, with shares.
UNKNOWN_COUNTRY_EXPOSURE_SQL = _with_extra(
    """ux AS (
  SELECT GameId, GameName, count(*) AS payouts, count(*) FILTER (WHERE CountryCode = 'ZZ') AS unknown_payouts,
         CAST(sum(PrizeUSD) AS DECIMAL(24,2)) AS prize,
         CAST(coalesce(sum(PrizeUSD) FILTER (WHERE CountryCode = 'ZZ'), 0) AS DECIMAL(24,2)) AS unknown_prize
  FROM recent GROUP BY ALL)""",
    """SELECT *, CASE WHEN payouts <> 0 THEN unknown_payouts / payouts END AS unknown_payout_share,
       CASE WHEN prize <> 0 THEN CAST(unknown_prize AS DOUBLE) / CAST(prize AS DOUBLE) END AS unknown_prize_share
FROM ux""",
)

# The 25 named players with most prize; main country = known country with most prize.
PLAYER_EARNINGS_LEADERS_SQL = _with_extra(
    """per_player AS (
  SELECT PlayerId, CAST(sum(PrizeUSD) AS DECIMAL(24,2)) AS prize, count(*) AS payouts,
         count(DISTINCT TournamentId) AS tournaments, count(DISTINCT GameId) AS games
  FROM clean WHERE PlayerId IS NOT NULL GROUP BY ALL),
leaders AS (
  SELECT *, CAST(row_number() OVER (ORDER BY prize DESC NULLS LAST, PlayerId) AS INTEGER) AS position
  FROM per_player QUALIFY position <= 25),
player_country AS (
  SELECT PlayerId, CountryCode, sum(PrizeUSD) AS cprize FROM clean
  WHERE PlayerId IN (SELECT PlayerId FROM leaders) GROUP BY ALL),
main_country AS (
  SELECT PlayerId, CountryCode FROM player_country
  QUALIFY row_number() OVER (PARTITION BY PlayerId
                             ORDER BY (CountryCode IS NULL OR CountryCode = 'ZZ'), cprize DESC NULLS LAST, CountryCode) = 1)""",
    """SELECT position, l.PlayerId, m.CountryCode, prize, payouts, tournaments, games
FROM leaders l LEFT JOIN main_country m ON m.PlayerId = l.PlayerId""",
)

# Splits a prize over n slots in integer micro-dollars, rounding half away from zero to cents.
_SHARE = (
    "CAST(sign(P6) * ((abs(P6) + n * 5000) // (n * 10000)) AS DECIMAL(18,0)) / 100"
)

RESPONSE_CTES = f"""
r AS (SELECT * FROM api_responses QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY fetched_at) = 1),
q AS (
  SELECT response_id, kind, request_id, fetched_at, body,
         CASE WHEN NOT coalesce(json_valid(body), false) THEN 'not_json'
              WHEN json_type(body) = 'OBJECT' AND json_extract(body, '$.ErrorCode') IS NOT NULL THEN 'api_error' END AS reason
  FROM r),
quarantine AS (
  SELECT response_id, kind, request_id, fetched_at, reason,
         CASE WHEN reason = 'api_error' THEN {_jint('body', 'ErrorCode')} END AS error_code,
         CASE WHEN reason = 'api_error' THEN {_jstr('body', 'Error')} END AS error
  FROM q WHERE reason IS NOT NULL),
good AS (SELECT * FROM q WHERE reason IS NULL),
el AS (
  SELECT response_id, kind, request_id, fetched_at,
         CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') ELSE [CAST(body AS JSON)] END AS elems
  FROM good),
items AS (
  SELECT response_id, kind, request_id, fetched_at, unnest(elems) AS e,
         CAST(unnest(range(len(elems))) AS INTEGER) AS position
  FROM el),
page_rows AS (
  SELECT response_id, position, fetched_at, {_jint('e', 'TournamentId')} AS TournamentId, {_jint('e', 'GameId')} AS GameId,
         {_jstr('e', 'TournamentName')} AS TournamentName, {_jstr('e', 'StartDate')} AS StartDate,
         {_jstr('e', 'EndDate')} AS EndDate, {_jstr('e', 'Location')} AS Location,
         CAST({_jint('e', 'Teamplay')} AS INTEGER) AS Teamplay, {_jdbl('e', 'TotalUSDPrize')} AS TotalUSDPrize
  FROM items WHERE kind = 'tournaments'),
solo_rows AS (
  SELECT response_id, position, fetched_at, request_id AS TournamentId, {_jint('e', 'PlayerId')} AS PlayerId,
         {_jstr('e', 'CountryCode')} AS CountryCode, {_jdbl('e', 'PrizeUSD')} AS PrizeUSD, {_jdbl('e', 'Prize')} AS Prize
  FROM items WHERE kind = 'solo_results'),
team_rows AS (
  SELECT response_id, position, fetched_at, request_id AS TournamentId, {_jint('e', 'TournamentTeamId')} AS TournamentTeamId,
         {_jdbl('e', 'PrizeUSD')} AS PrizeUSD, {_jdbl('e', 'Prize')} AS Prize,
         CAST({_jint('e', 'UnknownPlayerCount')} AS INTEGER) AS UnknownPlayerCount
  FROM items WHERE kind = 'team_results'),
roster AS (
  SELECT response_id, position, fetched_at, request_id AS TournamentId, {_jint('e', 'TournamentTeamId')} AS TournamentTeamId,
         {_jint('e', 'PlayerId')} AS PlayerId, {_jstr('e', 'CountryCode')} AS CountryCode
  FROM items WHERE kind = 'team_players'),
state AS (
  SELECT * FROM page_rows WHERE TournamentId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TournamentId ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1),
game_first AS (
  SELECT request_id, fetched_at, response_id,
         CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[0]') ELSE CAST(body AS JSON) END AS f
  FROM good
  WHERE kind = 'game' AND request_id IN (SELECT GameId FROM page_rows WHERE GameId IS NOT NULL)),
lookup AS (
  SELECT CAST(request_id AS BIGINT) AS GameId,
         CASE WHEN nullif({_jstr('f', 'GameName')}, '') IS NOT NULL THEN {_jstr('f', 'GameName')}
              ELSE coalesce(nullif({_jstr('f', 'Name')}, ''), '') END AS GameName
  FROM game_first WHERE json_type(f) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, response_id DESC) = 1),
named AS (
  SELECT s.TournamentId, s.GameId, coalesce(l.GameName, '') AS GameName, s.TournamentName, s.StartDate, s.EndDate,
         s.Location, s.Teamplay, s.TotalUSDPrize
  FROM state s LEFT JOIN lookup l ON s.GameId = l.GameId),
side AS (
  SELECT TournamentId, GameId, GameName, TournamentName, {_d('EndDate')} AS EndDate, Teamplay,
         {_tag(_REGIONS)} AS ValorantRegion, {_tag(_STAGES)} AS ValorantStage
  FROM named),
latest AS (
  SELECT kind, request_id, response_id FROM good
  QUALIFY row_number() OVER (PARTITION BY kind, request_id ORDER BY fetched_at DESC, response_id DESC) = 1),
solo_payouts AS (
  SELECT s.TournamentId, s.GameId, s.GameName, s.TournamentName, s.EndDate, r.PlayerId, r.CountryCode,
         {_m("coalesce(CASE WHEN r.PrizeUSD <> 0 THEN r.PrizeUSD END, r.Prize, 0.0)")} AS PrizeUSD,
         CAST(0 AS TINYINT) AS Teamplay, s.ValorantRegion, s.ValorantStage
  FROM solo_rows r JOIN latest l ON l.kind = 'solo_results' AND r.response_id = l.response_id
  JOIN side s ON s.TournamentId = r.TournamentId
  WHERE s.Teamplay IS NULL OR s.Teamplay = 0),
roster_latest AS (
  SELECT r.* FROM roster r JOIN latest l ON l.kind = 'team_players' AND r.response_id = l.response_id),
sizes AS (SELECT TournamentId, TournamentTeamId, count(*) AS k FROM roster_latest GROUP BY ALL),
teams AS (
  SELECT t.TournamentId, t.TournamentTeamId,
         CAST(round(TRY_CAST(CAST(coalesce(CASE WHEN t.PrizeUSD <> 0 THEN t.PrizeUSD END, t.Prize, 0.0) AS VARCHAR) AS DECIMAL(38,10)), 6) * 1000000 AS HUGEINT) AS P6,
         coalesce(z.k, 0) AS k, coalesce(t.UnknownPlayerCount, 0) AS u, coalesce(z.k, 0) + coalesce(t.UnknownPlayerCount, 0) AS n
  FROM team_rows t JOIN latest l ON l.kind = 'team_results' AND t.response_id = l.response_id
  LEFT JOIN sizes z ON z.TournamentId = t.TournamentId AND z.TournamentTeamId = t.TournamentTeamId),
shares AS (
  SELECT t.*, CAST({_SHARE} AS DECIMAL(14,2)) AS share, s.GameId, s.GameName, s.TournamentName, s.EndDate,
         s.ValorantRegion, s.ValorantStage
  FROM teams t JOIN side s ON s.TournamentId = t.TournamentId
  WHERE s.Teamplay IS NOT NULL AND s.Teamplay <> 0 AND t.n > 0),
team_split AS (
  SELECT h.TournamentId, h.GameId, h.GameName, h.TournamentName, h.EndDate, r.PlayerId, r.CountryCode, h.share AS PrizeUSD,
         CAST(1 AS TINYINT) AS Teamplay, h.ValorantRegion, h.ValorantStage
  FROM shares h JOIN roster_latest r ON r.TournamentId = h.TournamentId AND r.TournamentTeamId = h.TournamentTeamId),
unknown_slots AS (
  SELECT TournamentId, GameId, GameName, TournamentName, EndDate, CAST(NULL AS BIGINT) AS PlayerId, 'ZZ' AS CountryCode,
         share AS PrizeUSD, CAST(1 AS TINYINT) AS Teamplay, ValorantRegion, ValorantStage
  FROM (SELECT *, unnest(range(u)) AS slot FROM shares WHERE u > 0)),
assembly AS (SELECT * FROM solo_payouts UNION ALL SELECT * FROM team_split UNION ALL SELECT * FROM unknown_slots),
recent_t AS (
  SELECT * FROM named
  WHERE {_d("CASE WHEN EndDate IS NULL OR EndDate = '' THEN StartDate ELSE EndDate END")} >= DATE '2024-09-07'),
extracted AS (
  SELECT TournamentId, GameId, TournamentName, {_d('StartDate')} AS StartDate, {_d('EndDate')} AS EndDate, Location,
         Teamplay, TotalUSDPrize, GameName, CAST(year({_d('EndDate')}) AS INTEGER) AS Year
  FROM recent_t),
extract_payouts AS (SELECT * FROM assembly WHERE TournamentId IN (SELECT TournamentId FROM extracted))
"""


def _resp(select: str) -> str:
    return "WITH " + RESPONSE_CTES.strip() + "\n" + select.strip()


RESPONSE_QUARANTINE_SQL = _resp("SELECT * FROM quarantine")
TOURNAMENT_PAGE_ROWS_SQL = _resp("SELECT * FROM page_rows")
SOLO_RESULT_ROWS_SQL = _resp("SELECT * FROM solo_rows")
TEAM_RESULT_ROWS_SQL = _resp("SELECT * FROM team_rows")
ROSTER_ROWS_SQL = _resp("SELECT * FROM roster")
GAME_NAME_LOOKUP_SQL = _resp("SELECT * FROM lookup")
TOURNAMENT_STATE_UPSERT_SQL = _resp(
    "SELECT TournamentId, GameId, TournamentName, StartDate, EndDate, Location, Teamplay, TotalUSDPrize, fetched_at, response_id FROM state"
)
TOURNAMENT_STREAM_UPSERT_SQL = TOURNAMENT_STATE_UPSERT_SQL
TOURNAMENTS_NAMED_SQL = _resp("SELECT * FROM named")
RECENT_TOURNAMENTS_SQL = _resp("SELECT * FROM recent_t")
ALLOWLISTED_TOURNAMENTS_SQL = _resp(
    """
SELECT * FROM named
WHERE lower(regexp_replace(GameName, '^\\s+|\\s+$', '', 'g')) IN ('tactical valor', 'kōgen strike', 'décima liga fútbol')
"""
)
TOURNAMENT_TAGS_SQL = _resp(
    f"SELECT TournamentId, TournamentName, {_tag(_REGIONS)} AS ValorantRegion, {_tag(_STAGES)} AS ValorantStage FROM named"
)
TOURNAMENT_DATES_COERCED_SQL = _resp(
    f"SELECT TournamentId, {_d('StartDate')} AS StartDate, {_d('EndDate')} AS EndDate, CAST(year({_d('EndDate')}) AS INTEGER) AS Year FROM named"
)
SOLO_PAYOUTS_SQL = _resp("SELECT * FROM solo_payouts")
TEAM_PRIZE_SPLIT_SQL = _resp("SELECT * FROM team_split")
UNKNOWN_SLOT_ROWS_SQL = _resp("SELECT * FROM unknown_slots")
PAYOUT_ASSEMBLY_SQL = _resp("SELECT * FROM assembly")
EXTRACTED_TOURNAMENTS_SQL = _resp("SELECT * FROM extracted")
API_PAYOUT_EXTRACT_SQL = _resp("SELECT * FROM extract_payouts")
PAYOUT_CSV_ROUNDTRIP_SQL = API_PAYOUT_EXTRACT_SQL
RESPONSE_STREAM_INGEST_SQL = _resp(
    """
SELECT response_id, kind, request_id, fetched_at, reason IS NULL AS valid,
       CASE WHEN reason IS NULL THEN CAST(CASE WHEN json_type(body) = 'ARRAY' THEN json_array_length(body) ELSE 1 END AS INTEGER) END AS elements
FROM q
"""
)
GAME_PRIZE_STREAM_TOTALS_SQL = _resp(
    "SELECT GameId, count(*) AS payouts, CAST(sum(PrizeUSD) AS DECIMAL(24,2)) AS prize_usd FROM assembly GROUP BY GameId"
)
HOURLY_RESPONSE_COUNTS_SQL = _resp(
    """
SELECT CAST(date_trunc('hour', fetched_at) AS TIMESTAMP) AS window_start, kind, count(*) AS responses,
       count(*) FILTER (WHERE reason IS NOT NULL) AS invalid
FROM q GROUP BY ALL
"""
)

# Each team result of a team tournament beside what its slots were paid.
TEAM_SPLIT_AUDIT_SQL = _resp(
    f"""
, team_latest AS (
  SELECT t.* FROM team_rows t JOIN latest l ON l.kind = 'team_results' AND t.response_id = l.response_id),
audit AS (
  SELECT t.TournamentId, s.GameId, s.GameName, t.TournamentTeamId, t.position,
         {_CENTS.format(c="coalesce(CASE WHEN t.PrizeUSD <> 0 THEN t.PrizeUSD END, t.Prize, 0.0)")} AS prize_usd,
         coalesce(z.k, 0) AS known_slots, CAST(coalesce(t.UnknownPlayerCount, 0) AS BIGINT) AS unknown_slots,
         CAST(round(TRY_CAST(CAST(coalesce(CASE WHEN t.PrizeUSD <> 0 THEN t.PrizeUSD END, t.Prize, 0.0) AS VARCHAR) AS DECIMAL(38,10)), 6) * 1000000 AS HUGEINT) AS P6,
         coalesce(z.k, 0) + coalesce(t.UnknownPlayerCount, 0) AS n
  FROM team_latest t JOIN side s ON s.TournamentId = t.TournamentId
  LEFT JOIN sizes z ON z.TournamentId = t.TournamentId AND z.TournamentTeamId = t.TournamentTeamId
  WHERE s.Teamplay IS NOT NULL AND s.Teamplay <> 0),
paid AS (
  SELECT *, CASE WHEN n > 0 THEN CAST(n * {_SHARE} AS DECIMAL(24,2)) ELSE CAST(0 AS DECIMAL(24,2)) END AS paid_usd FROM audit)
SELECT TournamentId, GameId, GameName, TournamentTeamId, position, prize_usd, known_slots, unknown_slots, paid_usd,
       CAST(paid_usd - prize_usd AS DECIMAL(25,2)) AS gap_usd, abs(paid_usd - prize_usd) > n * 0.005 AS flagged
FROM paid
"""
)

REPORT_SLICE_CUBE_SQL = _with(
    """
SELECT GameId, CountryCode, YearMonth, grouping(GameId) = 1 AS all_games, grouping(CountryCode) = 1 AS all_countries,
       grouping(YearMonth) = 1 AS all_months, count(*) AS payouts, sum(PrizeUSD) AS prize_usd, count(DISTINCT TournamentId) AS tournaments,
       count(DISTINCT PlayerId) AS players, count(DISTINCT CountryCode) FILTER (WHERE CountryCode <> 'ZZ') AS countries
FROM (SELECT *, CAST(year(EndDate) * 100 + month(EndDate) AS INTEGER) AS YearMonth FROM clean)
GROUP BY CUBE (GameId, CountryCode, YearMonth)"""
)
SEASON_REPORT_SQL = _with(
    """
SELECT season, GameId, CAST(coalesce(sum(PrizeUSD) FILTER (WHERE now), 0) AS DECIMAL(24,2)) AS prize_usd,
       CAST(coalesce(sum(PrizeUSD) FILTER (WHERE before), 0) AS DECIMAL(24,2)) AS prize_before,
       CASE WHEN sum(PrizeUSD) FILTER (WHERE before) > 0
            THEN CAST(coalesce(sum(PrizeUSD) FILTER (WHERE now), 0) - sum(PrizeUSD) FILTER (WHERE before) AS DOUBLE)
                 / CAST(sum(PrizeUSD) FILTER (WHERE before) AS DOUBLE) END AS growth,
       count(DISTINCT TournamentId) FILTER (WHERE now) AS tournaments, count(DISTINCT TournamentId) FILTER (WHERE before) AS tournaments_before,
       count(DISTINCT CountryCode) FILTER (WHERE now AND CountryCode <> 'ZZ') AS countries,
       count(DISTINCT CountryCode) FILTER (WHERE before AND CountryCode <> 'ZZ') AS countries_before
FROM (SELECT c.*, season, EndDate BETWEEN a AND b AS now, EndDate BETWEEN a - INTERVAL 1 YEAR AND b - INTERVAL 1 YEAR AS before
      FROM clean c, (VALUES ('last_365_days', DATE '2024-09-08', DATE '2025-09-07'), ('last_90_days', DATE '2025-06-10', DATE '2025-09-07'),
                            ('year_to_date', DATE '2025-01-01', DATE '2025-09-07'), ('spring', DATE '2025-03-01', DATE '2025-05-31')) s(season, a, b))
WHERE now OR before
GROUP BY season, GameId"""
)
TOURNAMENT_VERSION_HISTORY_SQL = f"""
WITH {RESPONSE_CTES.strip()},
seen AS (
  SELECT *, lag((GameId, TournamentName, StartDate, EndDate, Location, Teamplay, TotalUSDPrize)) OVER w AS b, row_number() OVER w AS k
  FROM page_rows WHERE TournamentId IS NOT NULL
  WINDOW w AS (PARTITION BY TournamentId ORDER BY fetched_at, response_id, position)),
firsts AS (
  SELECT * FROM seen
  WHERE k = 1 OR b IS DISTINCT FROM (GameId, TournamentName, StartDate, EndDate, Location, Teamplay, TotalUSDPrize))
SELECT TournamentId, CAST(row_number() OVER v AS INTEGER) AS version, GameId, TournamentName, StartDate, EndDate, Location, Teamplay,
       TotalUSDPrize, fetched_at AS valid_from, lead(fetched_at) OVER v AS valid_to
FROM firsts WINDOW v AS (PARTITION BY TournamentId ORDER BY k)"""


def all_queries() -> dict[str, str]:
    """Every reference query by the name of the job it states."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str) and not name.startswith("_"):
            key = name[: -len("_SQL")].lower()
            if key.endswith("_exact"):
                continue
            out[key] = value
    return out
