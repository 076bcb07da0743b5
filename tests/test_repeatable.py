"""Whole bodies, tables stored as folders, outputs that are replaced, and totals over nothing."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from podium.operators import measures, reports
from podium.plans import jobs
from podium.plans.responses import ExtractFolders
from podium.schemas import LANDED_RESPONSES
from podium.sources.responses import parse_responses
from podium.streaming import jobs as streams
from tests.compare import rows_of_spark

DAY = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)


def responses(spark, bodies):
    """Bodies made up for the test, as landed solo results of one tournament."""
    fields = {"response_id": 0, "kind": "solo_results", "request_id": 7, "body": "", "fetched_at": DAY}
    rows = [{**fields, "response_id": i, "body": b, "fetched_at": DAY + dt.timedelta(hours=i)} for i, b in enumerate(bodies)]
    return spark.createDataFrame([tuple(r[f] for f in LANDED_RESPONSES.names) for r in rows], LANDED_RESPONSES)


def test_only_one_whole_json_value_is_valid(spark):
    good = ['{"PlayerId":1}', "[]", " [1, 2] ", "null", "3", '"x"', '[{"a":[1]}]']
    bad = ["503 Service Unavailable", "[] trailing", '{"PlayerId":1} <html>', "", "  ", "1,2", "1],[2", "]", '1],"b":[2', "<html>", '{"a":']
    found = parse_responses(responses(spark, good + bad)).orderBy("response_id").collect()
    assert [r["reason"] for r in found] == [None] * len(good) + ["not_json"] * len(bad)


@pytest.mark.parametrize(
    "job", [streams.hourly_response_counts, streams.response_stream_ingest, streams.tournament_stream_upsert, streams.game_prize_stream_totals]
)
def test_streams_read_tables_stored_as_folders(spark, small_dir, job):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{small_dir}/api_responses.parquet").repartition(3).write.parquet(f"{folder}/api_responses.parquet")
    shutil.copy(f"{small_dir}/games.parquet", folder)
    whole = rows_of_spark(job(spark, small_dir))
    assert whole and rows_of_spark(job(spark, folder)) == whole


def test_extract_rerun_replaces_the_earlier_one(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = jobs.api_payout_extract(spark, small_dir, folder=folder).count()
    second = jobs.api_payout_extract(spark, small_dir, days=60, folder=folder).count()
    assert 0 < second < first
    latest = ExtractFolders.latest(spark.newSession(), folder)
    assert latest.payouts().count() == second
    assert spark.read.option("header", True).csv(latest.quarantine_path).count() == jobs.response_quarantine(spark, small_dir).count()


def test_upsert_into_existing_table_changes_nothing_twice(spark, small_dir):
    part, table = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    landed = spark.read.parquet(f"{small_dir}/api_responses.parquet")
    landed.filter(F.col("response_id") % 2 == 0).write.parquet(f"{part}/api_responses.parquet")
    whole = rows_of_spark(jobs.tournament_state_upsert(spark, small_dir))
    assert jobs.tournament_state_upsert(spark, part, folder=table).count()
    for _ in range(2):
        assert rows_of_spark(jobs.tournament_state_upsert(spark.newSession(), small_dir, folder=table)) == whole


def test_totals_over_an_empty_fact(spark, small_dir):
    empty = jobs.clean_payout_fact(spark, small_dir).filter("false")
    total = measures.core_measures(empty).collect()
    assert len(total) == 1 and total[0]["tournaments"] == 0 and total[0]["total_prize"] is None
    mix = reports.format_mix(empty).collect()
    assert len(mix) == 1 and mix[0]["is_total"] and mix[0]["team_prize"] == 0
