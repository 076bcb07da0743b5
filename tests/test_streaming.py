"""Streaming jobs survive restarts and late, repeated arrivals.

The landed responses are split into four files by row position, so re-landed
copies and late rows fall into different micro-batches. The first run sees two
files, a restart sees all four, and a third run sees nothing new. Each final
result must equal the batch job over the whole table.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from podium.sources import responses as R
from podium.plans import jobs
from podium.plans.responses import ResponseBuild
from podium.sources.staged import read_responses
from podium.streaming import jobs as streams
from podium.streaming.batches import response_stream
from tests.compare import diff, rows_of_spark

PARTS = 4


@pytest.fixture(scope="module")
def feed(mid_dir):
    table = pq.read_table(os.path.join(mid_dir, "api_responses.parquet"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = []
    for i in range(PARTS):
        idx = list(range(i, table.num_rows, PARTS))
        staged.append(table.take(idx))
    return folder, staged


def land(folder, staged, upto):
    for i in range(upto):
        path = os.path.join(folder, f"api_responses-{i:04d}.parquet")
        if not os.path.exists(path):
            pq.write_table(staged[i], path)


def run_in_stages(spark, job_cls, feed, name):
    source, staged = feed
    folder = tempfile.mkdtemp(prefix=f"run-{name}-", dir="/tmp")
    stream_dir = os.path.join(folder, "landing")
    os.makedirs(stream_dir)
    job = job_cls(spark, os.path.join(folder, "job"))
    land(stream_dir, staged, 2)
    job.run(response_stream(spark, stream_dir, "api_responses-*.parquet", max_files_per_trigger=1))
    first = job.result().count()
    land(stream_dir, staged, PARTS)
    restarted = job_cls(spark, os.path.join(folder, "job"))
    restarted.run(response_stream(spark, stream_dir, "api_responses-*.parquet", max_files_per_trigger=1))
    final = rows_of_spark(restarted.result())
    restarted.run(response_stream(spark, stream_dir, "api_responses-*.parquet", max_files_per_trigger=1))
    again = rows_of_spark(restarted.result())
    assert again == final
    return first, final


def assert_same(got, want):
    only_a, only_b = diff(got, want)
    assert not only_a and not only_b, f"stream-only {only_a}\nbatch-only {only_b}"


def test_ingest_restart(spark, mid_dir, feed):
    first, final = run_in_stages(spark, streams.ResponseIngest, feed, "ingest")
    want = rows_of_spark(streams.response_stream_ingest(spark, mid_dir))
    assert 0 < first < sum(want.values())
    assert_same(final, want)


def test_upsert_restart(spark, mid_dir, feed):
    _, final = run_in_stages(spark, streams.TournamentStreamUpsert, feed, "upsert")
    assert_same(final, rows_of_spark(jobs.tournament_state_upsert(spark, mid_dir)))


def test_game_totals_restart(spark, mid_dir, feed):
    _, final = run_in_stages(spark, streams.GamePrizeStreamTotals, feed, "totals")
    build = ResponseBuild(read_responses(spark, mid_dir))
    from pyspark.sql import functions as F

    want = build.payouts.groupBy("GameId").agg(
        F.count(F.lit(1)).cast("bigint").alias("payouts"), F.sum("PrizeUSD").cast("decimal(24,2)").alias("prize_usd")
    )
    assert_same(final, rows_of_spark(want))


def test_hourly_counts_restart(spark, mid_dir, feed):
    _, final = run_in_stages(spark, streams.HourlyResponseCounts, feed, "hourly")
    assert_same(final, rows_of_spark(streams.hourly_response_counts(spark, mid_dir)))


def test_ingest_sinks(spark, mid_dir):
    folder = tempfile.mkdtemp(prefix="run-sinks-", dir="/tmp")
    job = streams.ResponseIngest(spark, folder).run(response_stream(spark, mid_dir))
    q = rows_of_spark(job.quarantine_table())
    assert q == rows_of_spark(jobs.response_quarantine(spark, mid_dir))
    kinds = {r["kind"] for r in job.valid_table().select("kind").distinct().collect()}
    assert kinds == {"tournaments", "game", "solo_results", "team_results", "team_players"}
    parsed = ResponseBuild(read_responses(spark, mid_dir)).parsed
    assert job.valid_table("tournaments").count() == R.valid(parsed, "tournaments").count()


def test_neighbouring_tables_are_not_read(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = pq.read_table(os.path.join(small_dir, "api_responses.parquet"))
    pq.write_table(table, os.path.join(folder, "api_responses.parquet"))
    pq.write_table(table.slice(0, 3), os.path.join(folder, "api_responses_old.parquet"))
    assert_same(rows_of_spark(streams.hourly_response_counts(spark, folder)), rows_of_spark(streams.hourly_response_counts(spark, small_dir)))
    assert response_stream(spark, folder).isStreaming
