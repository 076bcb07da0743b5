"""Versions of tournaments, worked out by hand, and a keyed table merged into in any order."""

from __future__ import annotations

import datetime as dt
import itertools
import tempfile

import pytest

from podium.operators import history
from podium.sources.keyed import KeyedTable
from tests.compare import rows_of_spark

PAGE_ROWS = "response_id long, position int, fetched_at timestamp, TournamentId long, GameId long, TournamentName string, " \
    "StartDate string, EndDate string, Location string, Teamplay int, TotalUSDPrize double"


def day(n):
    return dt.datetime(2025, 8, n)


def listed(response, n, tournament, pool, place=0):
    return (response, place, day(n), tournament, 1, "Cup", None, "2025-09-01", "Online", 0, pool)


def table(spark):
    return KeyedTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), history.LISTINGS, "TournamentId", buckets=3)


def versions(stored):
    rows = history.version_history(stored.read()).orderBy("TournamentId", "version").collect()
    local = lambda t: t and t.day
    return [(r["TournamentId"], r["version"], r["TotalUSDPrize"], local(r["valid_from"]), local(r["valid_to"])) for r in rows]


def merge(spark, stored, *rows):
    stored.merge(spark.createDataFrame(list(rows), PAGE_ROWS), history.merge_listings)
    return versions(stored)


def test_late_listings_split_and_join_versions(spark):
    stored = table(spark)
    assert versions(stored) == []
    first = merge(spark, stored, listed(1, 1, 5, 100.0), listed(2, 3, 5, 100.0), listed(3, 5, 5, 120.0), listed(4, 7, 5, 100.0), listed(9, 2, 6, None))
    assert first == [(5, 1, 100.0, 1, 5), (5, 2, 120.0, 5, 7), (5, 3, 100.0, 7, None), (6, 1, None, 2, None)]
    # Fetched on the 2nd but landed last: the first version is split.
    assert merge(spark, stored, listed(5, 2, 5, 90.0))[:3] == [(5, 1, 100.0, 1, 2), (5, 2, 90.0, 2, 3), (5, 3, 100.0, 3, 5)]
    # The same response once more, and a null pool that stays null.
    again = merge(spark, stored, listed(5, 2, 5, 90.0), listed(10, 4, 6, None))
    assert len(again) == 6 and again[-1] == (6, 1, None, 2, None)
    assert merge(spark, stored, (11, 0, day(9), None, *listed(0, 1, 0, 1.0)[4:])) == again


@pytest.mark.parametrize("order", list(itertools.permutations(range(3)))[1::2])
def test_order_of_merges_does_not_matter(spark, order):
    rows = [listed(i, 1 + i * 7 % 11, i % 4, float(i * 5 % 3), place=i % 2) for i in range(36)]
    whole, parts = table(spark), table(spark)
    merge(spark, whole, *rows)
    for k in order:
        merge(spark, parts, *rows[k::3])
    assert versions(parts) == versions(whole)


def test_merge_reads_and_writes_only_touched_buckets(spark):
    stored = table(spark)
    merge(spark, stored, *[listed(i, 1, i, 1.0) for i in range(40)])
    before = {r["bucket"]: r["path"] for r in stored._state()}
    merge(spark, stored, listed(99, 2, 7, 2.0))
    after = {r["bucket"]: r["path"] for r in stored._state()}
    assert len(before) == 3 and sum(before[b] != after[b] for b in before) == 1
    # A merge that failed before it was named leaves the table as it was and can be repeated.
    rows = rows_of_spark(stored.read())
    with pytest.raises(ZeroDivisionError):
        stored.merge(spark.createDataFrame([listed(100, 3, 7, 3.0)], PAGE_ROWS), lambda old, new: 1 / 0)
    assert rows_of_spark(stored.read()) == rows
    assert (7, 3, 3.0, 3, None) in merge(spark, stored, listed(100, 3, 7, 3.0))
