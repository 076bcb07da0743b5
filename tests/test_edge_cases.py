"""Hand-computed cases for the operators' rules, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.functions.dates import parse_iso_date
from podium.functions.money import even_share, to_cents
from podium.functions.tags import circuit_region, circuit_stage
from podium.functions.text import normalize_country, normalize_flag
from podium.operators import cleaning, ingest, measures, quality, reports, views
from podium.schemas import PAYOUT_COLUMNS
from podium.sources import responses as R

D = dt.date


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_iso_dates(spark):
    df = one_col(spark, [" 2024-09-07 ", "TBD", "31/12/2024", "0000-00-00", "2025-13-45", "", None, "2025-02-30"])
    got = [r[0] for r in df.select(parse_iso_date("v")).collect()]
    assert got == [D(2024, 9, 7), None, None, None, None, None, None, None]


def test_cents_round_half_up(spark):
    df = one_col(spark, [333.3333333333333, 0.0, 2.675, None, -1.005], "double")
    got = [r[0] for r in df.select(to_cents(F.col("v"))).collect()]
    assert got == [Decimal("333.33"), Decimal("0.00"), Decimal("2.68"), None, Decimal("-1.01")]


def test_even_share(spark):
    df = spark.createDataFrame([(100.0, 3), (90.0, 2), (1000.0, 5)], "p double, n int")
    got = [r[0] for r in df.select(even_share(F.col("p"), F.col("n"))).collect()]
    assert got == [Decimal("33.33"), Decimal("45.00"), Decimal("200.00")]


def test_country_and_flag(spark):
    df = one_col(spark, [" de ", "", None, "na", "unk", "xx", "Zz", "us"])
    assert [r[0] for r in df.select(normalize_country("v")).collect()] == ["DE", "ZZ", "ZZ", "ZZ", "ZZ", "ZZ", "ZZ", "US"]
    flags = one_col(spark, ["Yes", "N", "t", "2", " 1", "FALSE", "", None, "?"])
    assert [r[0] for r in flags.select(normalize_flag("v")).collect()] == [1, 0, None, None, 1, 0, None, None, None]


def test_circuit_tags(spark):
    names = ["vct china americas kickoff", "Valorant Game Changers Championship", "EMEA Masters", None]
    df = one_col(spark, names)
    got = [(r[0], r[1]) for r in df.select(circuit_region("v"), circuit_stage("v")).collect()]
    assert got == [("Americas", "Kickoff"), (None, "Champions"), (None, None), (None, None)]


def payouts(spark, rows):
    schema = T.StructType(
        [
            T.StructField("TournamentId", T.LongType()),
            T.StructField("GameId", T.LongType()),
            T.StructField("GameName", T.StringType()),
            T.StructField("TournamentName", T.StringType()),
            T.StructField("EndDate", T.DateType()),
            T.StructField("PlayerId", T.LongType()),
            T.StructField("CountryCode", T.StringType()),
            T.StructField("PrizeUSD", T.DecimalType(14, 2)),
            T.StructField("Teamplay", T.StringType()),
            T.StructField("ValorantRegion", T.StringType()),
            T.StructField("ValorantStage", T.StringType()),
            T.StructField("row_id", T.LongType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def test_preferred_dedup_example(spark):
    base = (1, 7, "G", "T", D(2025, 9, 1), 5, None, None, "1", None, None)

    def row(prize, country, rid):
        r = list(base)
        r[6] = country
        r[7] = None if prize is None else Decimal(prize)
        return (*r, rid)

    df = payouts(spark, [row("100", "de", 1), row("200", "zz", 2), row("200", "fr", 3), row(None, "us", 4)])
    out = cleaning.dedup_by_preference(df, order="row_id").collect()
    assert len(out) == 1 and out[0]["CountryCode"] == "fr" and out[0]["PrizeUSD"] == Decimal("200.00")


def test_preferred_dedup_later_row_breaks_ties(spark):
    base = (1, 7, "G", "T", D(2025, 9, 1), 5, "us", Decimal("10"), "1", None, None)
    df = payouts(spark, [(*base[:6], "us", *base[7:], 1), (*base[:6], "kr", *base[7:], 2)])
    assert cleaning.dedup_by_preference(df, order="row_id").collect()[0]["CountryCode"] == "kr"


def test_exact_dedup_collapses_unknown_slots(spark):
    slot = (1, 7, "G", "T", D(2025, 9, 1), None, "ZZ", Decimal("200"), "1", None, None)
    df = payouts(spark, [(*slot, i) for i in range(1, 3)] + [(1, 7, "G", "T", D(2025, 9, 1), 5, "ZZ", Decimal("200"), "1", None, None, 3)])
    out = cleaning.dedup_exact(df, order="row_id").collect()
    assert len(out) == 2
    assert {r["row_id"] for r in out} == {1, 3}


def recon_inputs(spark, pools_and_payouts):
    t_rows, p_rows = [], []
    for i, (pool, paid) in enumerate(pools_and_payouts, start=1):
        t_rows.append((i, "G", "T", None if pool is None else Decimal(pool)))
        if paid is not None:
            p_rows.append((i, Decimal(paid)))
    t = spark.createDataFrame(t_rows, "TournamentId bigint, GameName string, TournamentName string, TotalUSDPrize decimal(14,2)")
    p = spark.createDataFrame(p_rows, "TournamentId bigint, PrizeUSD decimal(14,2)")
    return t, p


def test_reconciliation_tolerance_edges(spark):
    t, p = recon_inputs(
        spark,
        [("1000", "1050.00"), ("1000", "1050.01"), ("1000", "950.00"), ("1000", "949.99"), ("0", "5"), (None, "5"), ("1000", None), ("1000", "800")],
    )
    recon = quality.prize_reconciliation(t, p)
    flagged = sorted(r["TournamentId"] for r in quality.unreconciled(recon).collect())
    assert flagged == [2, 4, 8]
    r8 = recon.filter("TournamentId = 8").collect()[0]
    assert r8["delta_abs"] == Decimal("-200.00") and r8["delta_pct"] == pytest.approx(-0.2)
    nulls = {r["TournamentId"] for r in recon.filter(F.col("delta_pct").isNull()).collect()}
    assert nulls == {5, 6, 7}
    summary = {r["threshold"]: (r["tournaments"], r["above"]) for r in quality.mismatch_summary(recon).collect()}
    assert summary == {0.05: (8, 3), 0.2: (8, 0)}


def clean_fact(spark, rows):
    """Rows of (GameId, CountryCode, prize, EndDate[, TournamentId])."""
    full = []
    for i, r in enumerate(rows):
        game, country, prize, end = r[:4]
        tid = r[4] if len(r) > 4 else i
        full.append((tid, game, f"G{game}", "T", end, i, country, None if prize is None else Decimal(prize), 1, None, None))
    schema = "TournamentId bigint, GameId bigint, GameName string, TournamentName string, EndDate date, PlayerId bigint, CountryCode string, PrizeUSD decimal(14,2), Teamplay tinyint, ValorantRegion string, ValorantStage string"
    return spark.createDataFrame(full, schema).select(*PAYOUT_COLUMNS)


AS_OF = D(2025, 9, 7)


def test_concentration_example(spark):
    prizes = [("AA", "40"), ("BB", "20"), ("CC", "10"), ("DD", "10"), ("EE", "10"), ("FF", "10"), ("ZZ", "25")]
    fact = clean_fact(spark, [(1, c, p, D(2025, 8, 1)) for c, p in prizes])
    conc = views.game_concentration(views.game_country(fact, AS_OF)).collect()[0]
    assert conc["top5_country_share"] == pytest.approx(0.90)
    assert conc["hhi"] == pytest.approx(0.24)
    kpi = measures.core_measures(fact, ("GameId",)).collect()[0]
    assert kpi["top5_share"] == pytest.approx(1.00)
    assert kpi["hhi"] == pytest.approx(0.24)
    assert kpi["total_prize"] == Decimal("125.00") and kpi["known_prize"] == Decimal("100.00")


def test_window_edges(spark):
    dates = [D(2024, 9, 6), D(2024, 9, 7), D(2025, 9, 8)]
    fact = clean_fact(spark, [(1, "AA", "1", d) for d in dates])
    assert views.game_country(fact, AS_OF).collect()[0]["prize_usd"] == Decimal("2.00")
    p_dates = [D(2025, 9, 7), D(2025, 3, 11), D(2025, 3, 10), D(2024, 9, 12), D(2024, 9, 11)]
    fact = clean_fact(spark, [(1, "AA", str(10 ** i), d) for i, d in enumerate(p_dates)])
    agg = {r["period"]: r["prize"] for r in views.period_aggregate(fact, views.velocity_periods(AS_OF)).collect()}
    assert agg == {"P1": Decimal("10.00"), "P0": Decimal("1100.00")}
    k_dates = [D(2025, 9, 7), D(2025, 3, 12), D(2025, 3, 11), D(2024, 9, 13), D(2024, 9, 12)]
    fact = clean_fact(spark, [(1, "AA", str(10 ** i), d) for i, d in enumerate(k_dates)])
    m = measures.window_momentum(fact, ("GameId",), AS_OF).collect()[0]
    assert m["prize_last"] == Decimal("11.00") and m["prize_prev"] == Decimal("1100.00")
    assert m["delta_prize"] == Decimal("-1089.00")


def test_velocity_missing_period(spark):
    fact = clean_fact(spark, [(1, "AA", "100", D(2025, 6, 1)), (2, "AA", "5", D(2025, 6, 1)), (2, "BB", "7", D(2024, 12, 1))])
    matched = {r["GameId"] for r in views.game_velocity_matched(fact, AS_OF).collect()}
    assert matched == {2}
    v = {r["GameId"]: r for r in views.game_velocity(fact, AS_OF).collect()}
    assert v[1]["prize_P0"] == 0 and v[1]["t_P0"] == 0 and v[1]["c_P0"] == 0 and v[1]["d_prize"] == Decimal("100.00")
    assert reports.momentum_class(views.game_velocity(fact, AS_OF)).filter("GameId = 1").collect()[0]["class"] == "emerging"


def test_pareto_ties(spark):
    fact = clean_fact(spark, [(1, c, p, D(2025, 1, 1)) for c, p in [("AA", "50"), ("BB", "20"), ("CC", "20"), ("DD", "10")]])
    rng = {r["CountryCode"]: (r["rank"], r["cumulative"]) for r in measures.pareto(fact, ()).collect()}
    assert rng == {"AA": (1, 50), "BB": (2, 90), "CC": (2, 90), "DD": (3, 100)}
    topn = {r["CountryCode"]: r["cumulative"] for r in measures.pareto(fact, (), mode="topn").collect()}
    assert topn == {"AA": 50, "BB": 90, "CC": 90, "DD": 90}
    last = max(measures.pareto(fact, ()).collect(), key=lambda r: r["rank"])
    assert last["cumulative_share"] == pytest.approx(1.0)


def test_rolling_mean_counts_idle_months(spark):
    fact = clean_fact(spark, [(1, "AA", "30", D(2025, 1, 15)), (1, "AA", "60", D(2025, 3, 2))])
    got = [r["rolling_3m"] for r in reports.monthly_rolling_prize(fact).orderBy("month").collect()]
    assert got == pytest.approx([30.0, 15.0, 30.0])


def test_title_flags_never_null(spark):
    sc = spark.createDataFrame(
        [(1, "G", None, None, None), (2, "H", 0.05, 0.7, Decimal("5"))],
        "GameId bigint, GameName string, hhi double, top5_country_share double, d_prize decimal(25,2)",
    ).withColumn("d_countries", F.lit(1).cast("bigint"))
    got = {r["GameId"]: (r["momentum"], r["diversity"], r["budget_target"]) for r in reports.title_screen(sc).collect()}
    assert got == {1: (False, False, False), 2: (True, True, True)}


def responses(spark, rows):
    ts = dt.datetime(2025, 8, 10)
    data = [(i, kind, req, body, ts + dt.timedelta(minutes=i)) for i, (kind, req, body) in enumerate(rows, start=1)]
    return spark.createDataFrame(data, "response_id bigint, kind string, request_id bigint, body string, fetched_at timestamp")


def test_quarantine_and_flatten(spark):
    # Made-up landed bodies: an object, an empty page, an API error, HTML and truncated JSON.
    df = responses(
        spark,
        [
            ("solo_results", 1, '{"PlayerId": 5001.0, "CountryCode": "de", "PrizeUSD": 0, "Prize": 50}'),
            ("solo_results", 2, "[]"),
            ("solo_results", 3, '{"ErrorCode": 404, "Error": "Not found"}'),
            ("solo_results", 4, "<html>busy</html>"),
            ("solo_results", 5, '[{"PlayerId": 1,'),
            ("solo_results", 6, '{"ErrorCode": null}'),
        ],
    )
    parsed = R.parse_responses(df)
    q = {r["response_id"]: (r["reason"], r["error_code"], r["error"]) for r in R.quarantine(parsed).collect()}
    assert q == {3: ("api_error", 404, "Not found"), 4: ("not_json", None, None), 5: ("not_json", None, None), 6: ("api_error", None, None)}
    rows = ingest.solo_result_rows(parsed).collect()
    assert [(r["TournamentId"], r["position"], r["PlayerId"], r["PrizeUSD"], r["Prize"]) for r in rows] == [(1, 0, 5001, 0.0, 50.0)]


def named(spark, rows):
    return spark.createDataFrame(
        rows,
        "TournamentId bigint, GameId bigint, GameName string, TournamentName string, StartDate string, EndDate string, Location string, Teamplay int, TotalUSDPrize double",
    )


def test_team_split_and_unknown_slots(spark):
    t = named(
        spark,
        [
            (1, 7, "G", "Cup", None, "2025-09-01", "Online", 1, 1000.0),
            (2, 7, "G", "Cup", None, "2025-09-01", "Online", 1, 300.0),
            (3, 7, "G", "Solo Cup", None, "2025-09-01", "Online", 0, 70.0),
        ],
    )
    # Made-up results: team 10 with 3 known and 2 unknown slots, team 11 with 3 known,
    # team 12 with only 2 unknown slots, team 13 with nobody, and a solo placement.
    body_results_1 = '[{"TournamentTeamId": 10, "PrizeUSD": 1000, "UnknownPlayerCount": 2}]'
    body_results_2 = (
        '[{"TournamentTeamId": 11, "PrizeUSD": 0, "Prize": 100}, {"TournamentTeamId": 12, "PrizeUSD": 90, "UnknownPlayerCount": 2},'
        ' {"TournamentTeamId": 13, "PrizeUSD": 90}]'
    )
    roster_1 = "[" + ", ".join(f'{{"TournamentTeamId": 10, "PlayerId": {p}, "CountryCode": "de"}}' for p in (1, 2, 3)) + "]"
    roster_2 = "[" + ", ".join(f'{{"TournamentTeamId": 11, "PlayerId": {p}, "CountryCode": "us"}}' for p in (4, 5, 6)) + "]"
    df = responses(
        spark,
        [
            ("team_results", 1, body_results_1),
            ("team_players", 1, roster_1),
            ("team_results", 2, body_results_2),
            ("team_players", 2, roster_2),
            ("solo_results", 3, '[{"PlayerId": 9, "CountryCode": "kr", "PrizeUSD": 70}]'),
        ],
    )
    parsed = R.parse_responses(df)
    known = ingest.team_prize_split(t, parsed).collect()
    unknown = ingest.unknown_slot_rows(t, parsed).collect()
    by_t = {}
    for r in known + unknown:
        by_t.setdefault(r["TournamentId"], []).append((r["PlayerId"], r["CountryCode"], r["PrizeUSD"]))
    assert sorted(by_t[1], key=str) == sorted([(1, "de", Decimal("200.00")), (2, "de", Decimal("200.00")), (3, "de", Decimal("200.00")), (None, "ZZ", Decimal("200.00")), (None, "ZZ", Decimal("200.00"))], key=str)
    assert sorted(by_t[2], key=str) == sorted([(4, "us", Decimal("33.33")), (5, "us", Decimal("33.33")), (6, "us", Decimal("33.33")), (None, "ZZ", Decimal("45.00")), (None, "ZZ", Decimal("45.00"))], key=str)
    allp = ingest.assemble_payouts(t, parsed).collect()
    assert {r["TournamentId"]: r["Teamplay"] for r in allp} == {1: 1, 2: 1, 3: 0}
    assert len(allp) == 11


def test_latest_page_version_wins_in_any_order(spark):
    page_schema = "response_id bigint, position int, fetched_at timestamp, TournamentId bigint, GameId bigint, TournamentName string, StartDate string, EndDate string, Location string, Teamplay int, TotalUSDPrize double"
    t0 = dt.datetime(2025, 8, 10)
    rows = [
        (1, 0, t0, 100, 7, "A", None, "2025-08-01", "Online", 0, 10.0),
        (2, 0, t0 + dt.timedelta(days=3), 100, 7, "A", None, "2025-08-02", "Online", 0, 20.0),
        (3, 0, t0 + dt.timedelta(days=3), 100, 7, "A", None, "2025-08-03", "Online", 0, 30.0),
        (3, 1, t0 + dt.timedelta(days=3), 100, 7, "A", None, "2025-08-04", "Online", 0, 40.0),
    ]
    empty = ingest.empty_current(spark)
    for order in ([0, 1, 2, 3], [3, 2, 1, 0], [1, 3, 0, 2]):
        state = empty
        for i in order:
            state = ingest.upsert_latest(state, spark.createDataFrame([rows[i]], page_schema))
        got = state.collect()
        assert len(got) == 1 and got[0]["TotalUSDPrize"] == 40.0 and got[0]["response_id"] == 3
    twice = ingest.upsert_latest(ingest.upsert_latest(empty, spark.createDataFrame(rows, page_schema)), spark.createDataFrame(rows, page_schema))
    assert twice.count() == 1 and twice.collect()[0]["TotalUSDPrize"] == 40.0


def test_recent_and_allowlist(spark):
    t = named(
        spark,
        [
            (1, 7, " Tactical Valor ", "x", None, "2024-09-07", "", 0, 1.0),
            (2, 7, "Tactical  Valor", "x", None, "2024-09-06", "", 0, 1.0),
            (3, 7, "", "x", "2025-09-01", None, "", 0, 1.0),
            (4, 7, "KŌGEN STRIKE", "x", "2025-09-01", "junk", "", 0, 1.0),
            (5, 7, "Kogen Strike", "x", "2025-09-01", "", "", 0, 1.0),
        ],
    )
    assert sorted(r[0] for r in ingest.recent_filter(t, AS_OF).collect()) == [1, 3, 5]
    kept = sorted(r[0] for r in ingest.allowlist_filter(t, ["tactical valor", "kōgen strike"]).collect())
    assert kept == [1, 4]
    assert ingest.allowlist_filter(t, []).count() == 5


def test_game_lookup_rules(spark):
    pages = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "GameId bigint")
    df = responses(
        spark,
        [
            ("game", 1, '[{"GameName": "", "Name": "Alpha"}]'),
            ("game", 2, '{"GameName": " Beta "}'),
            ("game", 3, '{"ErrorCode": 404, "Error": "Game not found"}'),
            ("game", 4, "[]"),
            ("game", 1, '[{"Name": "Alpha 2"}]'),
            ("game", 9, '{"GameName": "Unused"}'),
        ],
    )
    got = {r["GameId"]: r["GameName"] for r in ingest.game_name_lookup(pages, R.parse_responses(df)).collect()}
    assert got == {1: "Alpha 2", 2: " Beta "}


def test_cleaning_is_idempotent(spark, small_dir):
    from podium.plans.star import StarBuild
    from podium.sources.staged import StagedTables

    b = StarBuild(StagedTables(spark, small_dir))
    once = b.payouts_clean
    twice = cleaning.clean_payouts(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_repartitioning_changes_no_result(spark, small_dir):
    from podium.plans.star import StarBuild
    from podium.sources.staged import StagedTables

    a = StarBuild(StagedTables(spark, small_dir)).clean_fact()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = StarBuild(StagedTables(spark, small_dir)).clean_fact()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


FACT_SCHEMA = (
    "TournamentId bigint, GameId bigint, GameName string, TournamentName string, EndDate date, PlayerId bigint, "
    "CountryCode string, PrizeUSD decimal(14,2), Teamplay tinyint, ValorantRegion string, ValorantStage string"
)


def player_fact(spark, rows):
    """Rows of (TournamentId, GameId, PlayerId, CountryCode, prize)."""
    full = [
        (t, g, f"G{g}", "T", D(2025, 8, 1), p, c, None if prize is None else Decimal(prize), 0, None, None)
        for t, g, p, c, prize in rows
    ]
    return spark.createDataFrame(full, FACT_SCHEMA)


def test_unknown_exposure(spark):
    fact = player_fact(
        spark,
        [(1, 1, 1, "US", "10"), (1, 1, None, "ZZ", "30"), (2, 1, None, "ZZ", "0"), (3, 2, 2, "DE", "5"), (3, 2, 3, "DE", None)],
    )
    got = {r["GameId"]: r.asDict() for r in reports.unknown_exposure(fact).collect()}
    assert (got[1]["payouts"], got[1]["unknown_payouts"], got[1]["prize"], got[1]["unknown_prize"]) == (3, 2, Decimal("40.00"), Decimal("30.00"))
    assert got[1]["unknown_prize_share"] == pytest.approx(0.75)
    assert got[1]["unknown_payout_share"] == pytest.approx(2 / 3)
    assert (got[2]["unknown_payouts"], got[2]["unknown_prize"], got[2]["unknown_prize_share"]) == (0, Decimal("0.00"), 0.0)


def test_player_leaders_main_country_and_ties(spark):
    fact = player_fact(
        spark,
        [
            # Player 1 earns most under ZZ, but a known country wins the main-country pick.
            (1, 1, 1, "US", "50"), (2, 2, 1, "ZZ", "100"),
            # Players 2 and 4 tie on prize; the lower id ranks first. Player 2 ties DE/FR.
            (3, 1, 2, "FR", "30"), (4, 1, 2, "DE", "30"),
            (5, 3, 4, "KR", "60"),
            (6, 1, 3, "ZZ", "5"),
            # Unknown slots have no player and never lead.
            (7, 1, None, "ZZ", "500"),
        ],
    )
    got = [tuple(r) for r in reports.player_leaders(fact, 3).orderBy("position").collect()]
    assert got == [
        (1, 1, "US", Decimal("150.00"), 2, 2, 2),
        (2, 2, "DE", Decimal("60.00"), 2, 2, 1),
        (3, 4, "KR", Decimal("60.00"), 1, 1, 1),
    ]
    only_zz = {r["PlayerId"]: r["CountryCode"] for r in reports.player_leaders(fact, 10).collect()}
    assert only_zz[3] == "ZZ" and len(only_zz) == 4


def test_team_split_audit(spark):
    t = named(
        spark,
        [
            (1, 7, "G", "Cup", None, "2025-09-01", "Online", 1, 1000.0),
            (2, 7, "G", "Cup", None, "2025-09-01", "Online", 1, 300.0),
            (3, 7, "G", "Solo Cup", None, "2025-09-01", "Online", 0, 70.0),
        ],
    )
    # Made-up results: team 10 fully paid, team 11 split in thirds, team 12 only unknown slots,
    # team 13 with nobody to pay, a result without a team id, and a solo event that is not audited.
    body_1 = '[{"TournamentTeamId": 10, "PrizeUSD": 1000, "UnknownPlayerCount": 2}]'
    body_2 = (
        '[{"TournamentTeamId": 11, "PrizeUSD": 0, "Prize": 100}, {"TournamentTeamId": 12, "PrizeUSD": 90, "UnknownPlayerCount": 2},'
        ' {"TournamentTeamId": 13, "PrizeUSD": 90}, {"PrizeUSD": 10, "UnknownPlayerCount": 1}]'
    )
    roster_1 = "[" + ", ".join(f'{{"TournamentTeamId": 10, "PlayerId": {p}, "CountryCode": "de"}}' for p in (1, 2, 3)) + "]"
    roster_2 = "[" + ", ".join(f'{{"TournamentTeamId": 11, "PlayerId": {p}, "CountryCode": "us"}}' for p in (4, 5, 6)) + "]"
    df = responses(
        spark,
        [
            ("team_results", 1, body_1),
            ("team_players", 1, roster_1),
            ("team_results", 2, body_2),
            ("team_players", 2, roster_2),
            ("solo_results", 3, '[{"PlayerId": 9, "CountryCode": "kr", "PrizeUSD": 70}]'),
        ],
    )
    audit = ingest.team_split_audit(t, R.parse_responses(df))
    got = {
        (r["TournamentId"], r["TournamentTeamId"]): (r["prize_usd"], r["known_slots"], r["unknown_slots"], r["paid_usd"], r["gap_usd"], r["flagged"])
        for r in audit.collect()
    }
    assert got == {
        (1, 10): (Decimal("1000.00"), 3, 2, Decimal("1000.00"), Decimal("0.00"), False),
        (2, 11): (Decimal("100.00"), 3, 0, Decimal("99.99"), Decimal("-0.01"), False),
        (2, 12): (Decimal("90.00"), 0, 2, Decimal("90.00"), Decimal("0.00"), False),
        (2, 13): (Decimal("90.00"), 0, 0, Decimal("0.00"), Decimal("-90.00"), True),
        (2, None): (Decimal("10.00"), 0, 1, Decimal("10.00"), Decimal("0.00"), False),
    }


def test_csv_load_position_per_file(spark, tmp_path):
    from podium.sources.staged import LOAD_FILE, LOAD_POS, read_csv_table

    folder = tmp_path / "csv"
    folder.mkdir()
    # Three made-up files; one value holds a quoted line break, which must not split a row.
    (folder / "a.csv").write_text('k,v\n1,x\n2,"two\nlines"\n3,z\n')
    (folder / "b.csv").write_text("k,v\n10,p\n11,q\n")
    (folder / "c.csv").write_text("k,v\n")
    df = read_csv_table(spark, str(folder), "k int, v string")
    got = sorted((r[LOAD_FILE].rsplit("/", 1)[-1], r[LOAD_POS], r["k"]) for r in df.collect())
    assert got == [("a.csv", 0, 1), ("a.csv", 1, 2), ("a.csv", 2, 3), ("b.csv", 0, 10), ("b.csv", 1, 11)]
