"""Each staged-table job equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from podium.plans import jobs
from podium.plans import reference_sql
from podium.streaming import jobs as streams
from tests.compare import diff, duckdb_over, rows_of_duckdb, rows_of_spark

QUERIES = sorted(reference_sql.all_queries())
# Results whose row order is part of their meaning are compared in order too.
ORDERED = {"reconciliation_triage", "staging_preview"}
# Results read back from CSV, where an empty string and NULL are the same.
FROM_CSV = {"payout_csv_roundtrip", "api_payout_extract"}


def job(name):
    return getattr(jobs, name, None) or getattr(streams, name)


@pytest.fixture(scope="module")
def con(mid_dir):
    return duckdb_over(mid_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference(spark, mid_dir, con, name):
    sql = reference_sql.all_queries()[name]
    df = job(name)(spark, mid_dir)
    blank = name in FROM_CSV
    got = rows_of_spark(df, blank_is_null=blank)
    want = rows_of_duckdb(con, sql, blank_is_null=blank)
    assert sum(want.values()) > 0, "the reference returns no rows"
    only_spark, only_ref = diff(got, want)
    assert not only_spark and not only_ref, f"spark-only {only_spark}\nreference-only {only_ref}"
    if name in ORDERED:
        spark_ids = [r["TournamentId"] for r in df.collect()]
        ref_ids = [r[0] for r in con.execute(sql).fetchall()]
        assert spark_ids == ref_ids


def test_approx_reach_within_error(spark, mid_dir, con):
    exact = {r[0]: (r[1], r[2]) for r in con.execute(reference_sql.APPROX_REACH_BY_GAME_EXACT_SQL).fetchall()}
    est = {r["GameId"]: (r["players_est"], r["countries_est"]) for r in jobs.approx_reach_by_game(spark, mid_dir).collect()}
    assert set(exact) == set(est)
    for gid, (players, countries) in exact.items():
        p_est, c_est = est[gid]
        assert abs(p_est - players) <= 0.05 * players
        assert abs(c_est - countries) <= 0.05 * countries


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    """The same comparison over tables full of NULLs, repeated rows and repeated keys."""
    con = duckdb_over(odd_dir)
    blank = name in FROM_CSV
    got = rows_of_spark(job(name)(spark, odd_dir), blank_is_null=blank)
    want = rows_of_duckdb(con, reference_sql.all_queries()[name], blank_is_null=blank)
    only_spark, only_ref = diff(got, want)
    assert not only_spark and not only_ref, f"spark-only {only_spark}\nreference-only {only_ref}"
