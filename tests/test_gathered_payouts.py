"""Payouts are moved once for all steps by tournament, however large a tournament is."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from podium.operators import cleaning, quality, reports
from podium.plans.star import CLEAN, StarBuild
from podium.schemas import PAYOUT_COLUMNS
from podium.sources.staged import StagedTables


def test_payouts_are_shuffled_once(spark, small_dir):
    build = StarBuild(StagedTables(spark, small_dir))
    plan = build.payouts_judged._jdf.queryExecution().executedPlan().toString()
    # Only a shuffle of payouts has their prize, their region or the chosen row behind it.
    exchanges = re.findall(r"Exchange (\w+\([^\n]*)", plan)
    assert sum("REPARTITION_BY" in e for e in exchanges) == 1
    assert not [e for e in exchanges if "PlayerId" in e]


@pytest.mark.parametrize("keep_unknown_slots", [False, True])
def test_tournaments_too_large_for_a_task(spark, small_dir, keep_unknown_slots):
    def rows(**kw):
        build = StarBuild(StagedTables(spark, small_dir), keep_unknown_slots=keep_unknown_slots, **kw)
        return sorted(map(str, build.payouts_judged.collect())), build

    usual, build = rows()
    assert rows(task_rows=30)[0] == usual
    assert rows(task_rows=1)[0] == usual
    # The verdicts are those of the reconciliation.
    fact = build.payouts_clean.filter("TournamentId IS NOT NULL").select(*PAYOUT_COLUMNS)
    clean = quality.exclude_unreconciled(fact, quality.prize_reconciliation(build.fact_tournament, fact))
    kept = build.payouts_judged.filter(F.col("fate") == CLEAN).select(*PAYOUT_COLUMNS)
    assert sorted(map(str, kept.collect())) == sorted(map(str, clean.collect()))


def test_tasks_read_no_more_payouts_than_they_can_sort(spark, small_dir, tmp_path):
    for name in ("games", "tournaments"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    payouts = spark.read.parquet(f"{small_dir}/player_results.parquet")
    payouts.repartition(23).write.parquet(f"{tmp_path}/player_results.parquet")
    build = StarBuild(StagedTables(spark, str(tmp_path)), materialize=True, task_rows=payouts.count() // 100)
    spark.sparkContext.setJobGroup("judged", "payouts are judged")
    assert build.payouts_judged.count() > 0
    spark.sparkContext.setJobGroup("other", "other jobs")
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("judged") for s in tracker.getJobInfo(job).stageIds]
    assert 23 in [stage.numTasks for stage in stages if stage]
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_gather_sets_large_keys_apart(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,), (None,)], "TournamentId long")
    usual, large = cleaning.gather(df, df, rows=2)
    assert [r[0] for r in usual.collect()] == [2]
    assert sorted(str(r[0]) for r in large.collect()) == ["1", "1", "1", "None", "None", "None"]
    assert cleaning.gather(df, df, rows=3)[1] is None


def test_gather_gives_no_task_too_many_rows(spark):
    df = spark.range(4000).select(F.col("id").alias("TournamentId"))
    usual, large = cleaning.gather(df, df, rows=1000)
    tasks = usual.groupBy(F.spark_partition_id()).count().collect()
    assert large is None and sum(t["count"] for t in tasks) == 4000
    assert max(t["count"] for t in tasks) <= 1000


def test_player_totals_repeat_no_payouts(spark):
    columns = "PlayerId long, TournamentId long, GameId long, CountryCode string, PrizeUSD decimal(14,2)"
    fact = spark.createDataFrame([(5, 1, 7, "US", None), (5, 1, 8, "US", None), (5, None, 7, "US", None)], columns)
    leaders = reports.player_leaders(fact, 3)
    assert [tuple(r) for r in leaders.collect()] == [(1, 5, "US", None, 3, 1, 2)]
    assert "Expand" not in leaders._jdf.queryExecution().executedPlan().toString()
