"""A pull merged into the history: by hand, against SQL over merged tables, and published for other readers."""

from __future__ import annotations

import tempfile

from podium.plans import jobs, reference_sql
from podium.plans.star import PublishedStar
from tests.compare import diff, duckdb_over, rows_of_duckdb, rows_of_spark
from tests.test_api_to_clean_fact import STAGED_FROM_EXTRACT


def content(merged):
    return {name: sorted(map(tuple, df.collect()), key=str) for name, df in merged.by_name.items()}


def test_published_merge_equals_sql_and_can_go_on(spark, small_dir):
    con = duckdb_over(small_dir)
    for name, select in STAGED_FROM_EXTRACT.items():
        con.execute(f"CREATE TABLE {name} AS WITH {reference_sql.RESPONSE_CTES.strip()} {select}")
    for name, key, (first, second) in (
        ("tournaments", "tournament_id", ("x_{0}", "{0}")),
        ("player_results", "tournament_id", ("x_{0}", "{0}")),
        ("games", "game_id", ("{0}", "x_{0}")),
    ):
        first, second = first.format(name), second.format(name)
        con.execute(
            f"CREATE TABLE m_{name} AS SELECT * FROM {first} UNION ALL BY NAME "
            f"SELECT * FROM {second} s WHERE NOT EXISTS (SELECT 1 FROM {first} f WHERE f.{key} = s.{key})"
        )
    for name in ("tournaments", "player_results", "games"):
        con.execute(f"DROP VIEW {name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM m_{name}")
    want = rows_of_duckdb(con, reference_sql.CLEAN_PAYOUT_FACT_SQL, blank_is_null=True)

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = rows_of_spark(jobs.history_merge_refresh(spark, small_dir, folder), blank_is_null=True)
    only_spark, only_sql = diff(got, want)
    assert got and not only_spark and not only_sql, f"spark-only {only_spark}\nsql-only {only_sql}"

    again = jobs.history_merge_refresh(spark, small_dir, folder, go_on=True)
    assert rows_of_spark(again, blank_is_null=True) == got
    other = spark.newSession()
    assert rows_of_spark(PublishedStar.latest(other, folder).clean_fact(), blank_is_null=True) == got
    # Without this library: the last line of the text files names the newest tables.
    lines = other.read.option("header", True).csv(f"{folder}/versions").collect()
    newest = max((int(r["version"]), r["path"]) for r in lines)[1]
    assert len(lines) == 2 and other.read.parquet(f"{newest}/clean_payout_fact").count() == sum(got.values())
    assert other.read.parquet(f"{newest}/quarantine").filter("reason = 'api_error'").count() > 0
