"""Ready-made jobs: each takes a session and the folder holding the tables.

The folder holds ``tournaments``, ``player_results``, ``games`` and
``api_responses`` as Parquet (``<root>/<name>.parquet``). Reports use the
report date 2025-09-07 (``REPORT_DATE``) unless told otherwise; nothing reads
the clock. Jobs that publish tables write them under the session's shared
checkpoint folder, one fresh snapshot per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import session
from podium.operators import cleaning, cube, history, ingest, measures, quality, reports, seasons, star, title_mix, views
from podium.plans import history_merge
from podium.plans.responses import REPORT_DATE, ResponseBuild, csv_roundtrip, write_extract
from podium.plans.star import PublishedStar, StarBuild, new_star_root, publish_star
from podium.schemas import PAYOUT_COLUMNS, TOURNAMENT_COLUMNS
from podium.sources.keyed import KeyedTable
from podium.sources.staged import StagedTables, drop_load_position, read_responses

# Game names of the default allowlist, as a results pull is usually configured.
DEFAULT_ALLOWLIST = ("tactical valor", "kōgen strike", "décima liga fútbol")
# Report slicer defaults: four countries and the first half of 2025.
SLICE_COUNTRIES = ("US", "KR", "DE", "BR")
SLICE_DATES = ("2025-01-01", "2025-06-30")
# Seasons of the report: name, first and last day.
SEASONS = (
    ("last_365_days", "2024-09-08", "2025-09-07"),
    ("last_90_days", "2025-06-10", "2025-09-07"),
    ("year_to_date", "2025-01-01", "2025-09-07"),
    ("spring", "2025-03-01", "2025-05-31"),
)


def _star(spark: SparkSession, root: str) -> StarBuild:
    return StarBuild(StagedTables(spark, root))


def _facts(spark: SparkSession, root: str) -> StarBuild:
    """A star build whose facts and clean fact are computed once and checkpointed."""
    return StarBuild(StagedTables(spark, root), materialize=True)


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return _facts(spark, root).clean_fact()


def _responses(spark: SparkSession, root: str, **kw) -> ResponseBuild:
    kw.setdefault("materialize", True)
    return ResponseBuild(read_responses(spark, root), **kw)


# ---- staged loads, deduplication and cleaning -------------------------------------


def tournaments_typed_load(spark, root):
    return drop_load_position(_star(spark, root).tournaments_typed)


def player_results_typed_load(spark, root):
    return drop_load_position(_star(spark, root).payouts_typed)


def payout_row_ids(spark, root):
    return _star(spark, root).payout_row_ids


def payouts_exact_dedup(spark, root):
    return _star(spark, root).payouts_exact.select(*PAYOUT_COLUMNS)


def payouts_preferred_dedup(spark, root):
    return _star(spark, root).payouts_preferred.select(*PAYOUT_COLUMNS)


def payouts_cleaned(spark, root):
    return _star(spark, root).payouts_clean.select(*PAYOUT_COLUMNS)


def tournaments_cleaned(spark, root):
    return _star(spark, root).tournaments_clean


def games_cleaned(spark, root):
    return _star(spark, root).games_clean


def staging_row_counts(spark, root):
    b = _star(spark, root)
    return quality.table_row_counts(
        [
            ("stg_tournaments", b.tournaments_typed, "TournamentId"),
            ("stg_games", b.games_typed, "GameId"),
            ("stg_player_results", b.payouts_typed, None),
        ]
    )


def staging_preview(spark, root):
    b = _star(spark, root)
    first = cleaning.first_in_load_order(b.tournaments_typed, ["TournamentId"], TOURNAMENT_COLUMNS)
    return quality.preview(first, 10, [F.col("TournamentId").asc()])


def bad_date_tournaments(spark, root):
    return _star(spark, root).bad_dates()


def duplicate_tournament_ids(spark, root):
    return _star(spark, root).duplicate_tournament_ids()


def payout_key_violations(spark, root):
    return _star(spark, root).payout_key_violations()


# ---- star schema -------------------------------------------------------------------


def dim_game(spark, root):
    return _star(spark, root).dim_game


def dim_country(spark, root):
    return _star(spark, root).dim_country


def fact_tournament(spark, root):
    return _star(spark, root).fact_tournament


def fact_player_result(spark, root):
    return _star(spark, root).fact_player_result


def dim_date(spark, root):
    return star.dim_date_for(_star(spark, root).fact_player_result)


def star_slice(spark, root, countries=SLICE_COUNTRIES, dates=SLICE_DATES):
    return star.star_slice(_fact(spark, root), countries=countries, dates=dates)


def orphan_game_references(spark, root):
    return _facts(spark, root).orphan_game_references()


def payouts_without_tournament(spark, root):
    b = _facts(spark, root)
    return quality.payouts_without_tournament(b.fact_player_result, b.fact_tournament)


def prize_reconciliation(spark, root):
    return _facts(spark, root).reconciliation()


def reconciliation_triage(spark, root, tolerance=0.05):
    return quality.reconciliation_triage(_facts(spark, root).reconciliation(), tolerance)


def clean_payout_fact(spark, root):
    return _fact(spark, root)


def mismatch_summary(spark, root):
    return quality.mismatch_summary(_facts(spark, root).reconciliation(), (0.05, 0.20))


def star_schema_refresh(spark, root):
    """Build and publish the star schema; return the published clean fact."""
    return publish_star(_star(spark, root)).clean_fact()


# ---- analysis views ------------------------------------------------------------------


def game_country_prize(spark, root, as_of=REPORT_DATE):
    return views.game_country(_fact(spark, root), as_of, 365)


def game_market_size(spark, root, as_of=REPORT_DATE):
    return views.game_total(_fact(spark, root), as_of, 365)


def game_concentration(spark, root, as_of=REPORT_DATE):
    return views.game_concentration(views.game_country(_fact(spark, root), as_of, 365))


def game_breadth(spark, root, as_of=REPORT_DATE):
    return views.game_breadth(views.game_country(_fact(spark, root), as_of, 365))


def period_game_aggregate(spark, root, as_of=REPORT_DATE):
    return views.period_aggregate(_fact(spark, root), views.velocity_periods(as_of, 180))


def game_velocity_matched(spark, root, as_of=REPORT_DATE):
    return views.game_velocity_matched(_fact(spark, root), as_of, 180)


def game_velocity(spark, root, as_of=REPORT_DATE):
    return views.game_velocity(_fact(spark, root), as_of, 180)


def momentum_order():
    return [F.col("d_countries").desc_nulls_last(), F.col("d_prize").desc_nulls_last()]


def momentum_ranking(spark, root, as_of=REPORT_DATE):
    ranked = views.leaderboard(views.game_velocity(_fact(spark, root), as_of, 180), momentum_order(), None)
    return ranked.select("position", "GameId", "GameName", "d_countries", "d_prize", "prize_P1", "prize_P0")


def analysis_listings(fact: DataFrame, as_of=REPORT_DATE, n: int = 10) -> DataFrame:
    """Register the analysis views and return their four top-``n`` game listings."""
    gc = views.game_country(fact, as_of, 365)
    market = views.game_total(fact, as_of, 365)
    conc = views.game_concentration(gc)
    breadth = views.game_breadth(gc)
    velocity = views.game_velocity(fact, as_of, 180)
    for name, df in {
        "game_country": gc,
        "game_total": market,
        "game_concentration": conc,
        "game_breadth": breadth,
        "game_velocity": velocity,
    }.items():
        df.createOrReplaceTempView(name)

    def listing(name, df, col, second=None):
        order = [F.col(col).desc_nulls_last()] + ([F.col(second).desc_nulls_last()] if second else [])
        top = views.leaderboard(df, order, n)
        return top.select(
            F.lit(name).alias("listing"),
            "position",
            "GameId",
            "GameName",
            F.col(col).cast("double").alias("value"),
            (F.col(second).cast("double") if second else F.lit(None).cast("double")).alias("value2"),
        )

    return (
        listing("market", market, "prize_usd")
        .unionByName(listing("concentration", conc, "hhi"))
        .unionByName(listing("breadth", breadth, "countries"))
        .unionByName(listing("momentum", velocity, "d_countries", "d_prize"))
    )


def analysis_views_refresh(spark, root, as_of=REPORT_DATE):
    """Publish the star, then list the top games of each analysis view over its clean fact."""
    snap = publish_star(_star(spark, root))
    return analysis_listings(snap.clean_fact(), as_of)


# ---- report measures ------------------------------------------------------------------


def kpi_by_game(spark, root):
    return measures.core_measures(_fact(spark, root), ("GameId",))


def kpi_grand_total(spark, root):
    return measures.core_measures(_fact(spark, root), ())


def kpi_by_month(spark, root):
    fact = _fact(spark, root).filter(F.col("EndDate").isNotNull())
    fact = fact.withColumn("YearMonth", (F.year("EndDate") * 100 + F.month("EndDate")).cast("int"))
    return measures.core_measures(fact, ("YearMonth",))


def report_slice_cube(spark, root):
    """The report's measures for every choice of game, country and month, so that a dashboard only looks them up."""
    return cube.report_slice_cube(_fact(spark, root))


def window_momentum_by_game(spark, root, anchor=REPORT_DATE):
    return measures.window_momentum(_fact(spark, root), ("GameId",), anchor, 180)


def prize_by_country(spark, root):
    return measures.prize_by_country(_fact(spark, root), ())


def country_pareto(spark, root):
    return measures.pareto(_fact(spark, root), ())


def country_pareto_by_game(spark, root):
    return measures.pareto(_fact(spark, root), ("GameId",))


def kpi_report_refresh(spark, root, anchor=REPORT_DATE):
    """Materialise the clean fact once, then compute every measure per game from it."""
    return measures.report_dataset(_fact(spark, root), ("GameId",), anchor, 180)


# ---- reports ------------------------------------------------------------------------------


def scope_summary(spark, root):
    return reports.scope_summary(_fact(spark, root))


def prize_per_tournament(spark, root):
    return reports.prize_per_tournament(_fact(spark, root), ("GameId",))


def top_games_share(spark, root):
    return reports.top_games_share(_fact(spark, root), 5)


def top_countries(spark, root):
    return reports.top_countries(_fact(spark, root), 5)


def dominant_country(spark, root):
    return reports.dominant_country(_fact(spark, root), ("GameId",))


def format_mix(spark, root):
    return reports.format_mix(_fact(spark, root))


def country_lens(spark, root, country="US"):
    return reports.country_lens(_fact(spark, root), country)


def top_events(spark, root):
    b = _facts(spark, root)
    return reports.top_events(b.clean_fact(), b.fact_tournament, 8)


def monthly_concentration(spark, root):
    return reports.monthly_concentration(_fact(spark, root), 5)


def monthly_rolling_prize(spark, root):
    return reports.monthly_rolling_prize(_fact(spark, root), 3)


def region_stage_breakdown(spark, root):
    return reports.region_stage_breakdown(_fact(spark, root))


def scorecard(fact: DataFrame, as_of=REPORT_DATE) -> DataFrame:
    gc = views.game_country(fact, as_of, 365)
    return reports.game_scorecard(
        views.game_total(fact, as_of, 365),
        views.game_breadth(gc),
        views.game_concentration(gc),
        views.game_velocity(fact, as_of, 180),
    )


def game_scorecard(spark, root, as_of=REPORT_DATE):
    return scorecard(_fact(spark, root), as_of)


def title_screen(spark, root, as_of=REPORT_DATE):
    return reports.title_screen(scorecard(_fact(spark, root), as_of), 0.10, 0.60)


def sponsor_title_mix(spark, root, as_of=REPORT_DATE):
    """The games a sponsor should back together, so that the prize money spreads over countries best."""
    return title_mix.sponsor_title_mix(views.game_country(_fact(spark, root), as_of, 365))


def season_report(spark, root, periods=SEASONS):
    """Each game's seasons against the same days a year earlier, so that the event calendar does not pass for growth."""
    return seasons.season_report(_fact(spark, root), periods)


def momentum_class(spark, root, as_of=REPORT_DATE):
    return reports.momentum_class(views.game_velocity(_fact(spark, root), as_of, 180))


def rising_country_share(spark, root, as_of=REPORT_DATE):
    fact = _fact(spark, root)
    return reports.rising_country_share(fact, views.game_velocity(fact, as_of, 180), as_of, 180)


def approx_reach_by_game(spark, root):
    return reports.approx_reach(_fact(spark, root), ("GameId",))


# ---- landed responses -------------------------------------------------------------------


def response_quarantine(spark, root):
    return _responses(spark, root).quarantine


def tournament_page_rows(spark, root):
    return _responses(spark, root).page_rows


def solo_result_rows(spark, root):
    return ingest.solo_result_rows(_responses(spark, root).parsed)


def team_result_rows(spark, root):
    return ingest.team_result_rows(_responses(spark, root).parsed)


def roster_rows(spark, root):
    return ingest.roster_rows(_responses(spark, root).parsed)


def game_name_lookup(spark, root):
    return _responses(spark, root).lookup


def tournament_state_upsert(spark, root, folder=None):
    """Merge every landed page into the table of current tournaments under ``folder`` and return it.

    A later run with the same folder goes on from there, reading and writing only
    the buckets of the tournaments that its pages list. Without a folder the pages
    found a table of their own.
    """
    folder = folder or session.new_run_dir(spark, "current_tournaments")
    table = KeyedTable(spark, folder, ingest.empty_current(spark).schema, "TournamentId")
    table.merge(_responses(spark, root).page_rows, ingest.upsert_latest)
    return ingest.current_view(table.read())


def tournament_version_history(spark, root, folder=None):
    """Every published version of each tournament, with its period of validity.

    It tells why a figure was what it was before a pool or date was corrected. The
    landed pages are merged into the history under ``folder``, in any order and as
    often as wanted; without a folder they found one of their own.
    """
    table = KeyedTable(spark, folder or session.new_run_dir(spark, "tournament_history"), history.LISTINGS, "TournamentId")
    table.merge(_responses(spark, root).page_rows, history.merge_listings)
    return history.version_history(table.read())


def tournaments_named(spark, root):
    return _responses(spark, root).named


def recent_tournaments(spark, root, as_of=REPORT_DATE):
    return _responses(spark, root, as_of=as_of).recent()


def allowlisted_tournaments(spark, root, names=DEFAULT_ALLOWLIST):
    return _responses(spark, root).allowlisted(names)


def tournament_tags(spark, root):
    return ingest.tournament_tags(_responses(spark, root).named)


def tournament_dates_coerced(spark, root):
    return ingest.coerce_dates(_responses(spark, root).named)


def solo_payouts(spark, root):
    b = _responses(spark, root)
    return ingest.solo_payouts(b.named, b.parsed)


def team_prize_split(spark, root):
    b = _responses(spark, root)
    return ingest.team_prize_split(b.named, b.parsed)


def unknown_slot_rows(spark, root):
    b = _responses(spark, root)
    return ingest.unknown_slot_rows(b.named, b.parsed)


def payout_assembly(spark, root):
    return _responses(spark, root).payouts


def extracted_tournaments(spark, root, as_of=REPORT_DATE):
    return _responses(spark, root, as_of=as_of).extracted_tournaments


def api_payout_extract(spark, root, as_of=REPORT_DATE, days=365, names=(), folder=None):
    """Write the extract's CSV folders under ``folder``; return the payouts read back from them.

    ``names`` keeps the tournaments of the named games only (none: all), and
    ``days`` those that ended so many days before ``as_of`` at most.
    """
    build = _responses(spark, root, as_of=as_of, days=days, names=names, materialize=True)
    return write_extract(build, folder).payouts()


def payout_csv_roundtrip(spark, root, as_of=REPORT_DATE):
    return csv_roundtrip(_responses(spark, root, as_of=as_of).extract_payouts)


def api_to_clean_fact(spark, root, as_of=REPORT_DATE):
    """Extract to CSV folders, load them as the staged tables, and publish the star."""
    build = _responses(spark, root, as_of=as_of, materialize=True)
    folders = write_extract(build)
    staged = StagedTables(spark, folders.root, fmt="csv")
    return publish_star(StarBuild(staged)).clean_fact()


def history_merge_refresh(spark, root, folder=None, as_of=REPORT_DATE, go_on=False):
    """Merge the landed pull into the staged history and publish one star over both; return its clean fact.

    The star, the merged staged tables and the quarantined responses are published
    together under ``folder``, where ``PublishedStar.latest`` opens them from any
    session and a rerun takes their place. With ``go_on`` the history is what was
    merged there last, instead of the staged tables.
    """
    build = _responses(spark, root, as_of=as_of)
    pull = history_merge.typed(StagedTables(spark, write_extract(build).root, fmt="csv"))
    before = history_merge.merged_history(spark, folder) if go_on else history_merge.typed(StagedTables(spark, root))
    snapshot = new_star_root(spark, folder)
    merged = history_merge.store_merged(history_merge.merge_pull(before, pull), snapshot)
    build.quarantine.write.mode("errorifexists").parquet(f"{snapshot}/quarantine")
    return publish_star(StarBuild(merged), folder, snapshot).clean_fact()


def concentration_leaders(spark, root, as_of=REPORT_DATE, n=10):
    """The ``n`` games whose prize is most concentrated in few countries (highest HHI)."""
    conc = views.game_concentration(views.game_country(_fact(spark, root), as_of, 365))
    top = views.leaderboard(conc, [F.col("hhi").desc_nulls_last()], n)
    return top.select("position", "GameId", "GameName", "top5_country_share", "hhi")


def unknown_country_exposure(spark, root, as_of=REPORT_DATE, days=365):
    """Per game over the last ``days`` days, payout rows and prize paid to the unknown country (ZZ).

    The window is the one the country views use, so the shares say how much
    of each game's prize those views cannot place.
    """
    return reports.unknown_exposure(views.since(_fact(spark, root), as_of, days))


def player_earnings_leaders(spark, root, n=25):
    """The players with most prize in the clean fact, with main country, tournaments and games."""
    return reports.player_leaders(_fact(spark, root), n)


def team_split_audit(spark, root):
    """Each team result of the API responses beside the sum its slots were paid."""
    b = _responses(spark, root)
    return ingest.team_split_audit(b.named, b.parsed)


def venue_mix(spark, root):
    """How much prize money each game pays online and on site."""
    b = _facts(spark, root)
    return reports.venue_mix(b.clean_fact(), b.fact_tournament)


def reconciliation_causes(spark, root):
    """Tournaments whose payouts miss the pool, each with a likely cause, for the monthly quality review."""
    b = _facts(spark, root)
    return quality.reconciliation_causes(b.reconciliation(), b.fact_tournament, b.fact_player_result, b.payouts_typed)


def payout_attrition(spark, root):
    """What each step from the staged payouts to the reported market removes, per game."""
    b = _facts(spark, root)
    dated = b.clean_fact().filter("EndDate IS NOT NULL")
    recent = dated.filter(F.col("EndDate") >= F.date_sub(F.lit(REPORT_DATE).cast("date"), 365))
    kept = b.payouts_judged
    # The distinct payouts of a key are its preferred one and those that it outranked.
    prize = F.coalesce("PrizeUSD", F.lit(0)) + F.col("outranked_usd")
    distinct = kept.select("GameId", (F.col("outranked") + 1).alias("payouts"), prize.alias("PrizeUSD"))
    return quality.payout_attrition(
        [
            ("loaded", b.payouts_typed), ("exact_dedup", distinct), ("preferred_dedup", kept),
            ("fact", b.fact_player_result), ("reconciled", b.clean_fact()), ("dated", dated), ("last_365_days", recent),
        ]
    )
