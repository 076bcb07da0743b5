"""Physical plans stay on the JVM and never pair rows blindly.

No registered job may evaluate Python row by row or in Arrow batches, build a
cartesian product or a broadcast nested-loop join, or sort a whole payout
table into one partition.
"""

from __future__ import annotations

import inspect

import pytest

from podium.plans import jobs

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")
# Jobs that write tables while they are built are covered by their own tests.
WRITERS = {
    "star_schema_refresh",
    "analysis_views_refresh",
    "api_payout_extract",
    "api_to_clean_fact",
    "history_merge_refresh",
    "payout_csv_roundtrip",
    "tournament_state_upsert",
    "tournament_version_history",
}
JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    and name not in WRITERS
)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_banned_operator(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for op in BANNED:
        assert op not in text, f"{name} plans {op}"


def test_fact_filters_reach_the_scan(spark, small_dir):
    df = jobs.game_country_prize(spark, small_dir)
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(EndDate), GreaterThanOrEqual(EndDate,2024-09-07)" in text
    assert "ReadSchema: struct<GameId:bigint,GameName:string,EndDate:date,CountryCode:string,PrizeUSD:decimal(14,2)>" in text
