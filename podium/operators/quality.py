"""Load checks, key audits and reconciliation of payouts against prize pools."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from podium.functions.money import CENT_DIFF, CENT_SUM, CENTS, safe_ratio

RECON_COLUMNS = [
    "TournamentId",
    "GameName",
    "TournamentName",
    "prize_tournament",
    "prize_players",
    "delta_abs",
    "delta_pct",
]


def table_row_counts(tables) -> DataFrame:
    """One ``(table_name, row_count)`` row per table.

    ``tables`` is a list of ``(name, df, key)``; with a key, the count is of
    distinct keys, as a keyed staging table keeps one row per key.
    """
    parts = []
    for name, df, key in tables:
        if key is None:
            agg = df.agg(F.count(F.lit(1)).alias("row_count"))
        else:
            agg = df.select(key).distinct().agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(agg.select(F.lit(name).alias("table_name"), F.col("row_count").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview(df: DataFrame, n: int = 10, order_by=None) -> DataFrame:
    """The first ``n`` rows; ordered, so the preview is repeatable."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def bad_date_rows(tournaments: DataFrame) -> DataFrame:
    """Rows with no end date, or an end date before a known start date."""
    return tournaments.filter(
        F.col("EndDate").isNull() | (F.col("StartDate").isNotNull() & (F.col("EndDate") < F.col("StartDate")))
    )


def duplicate_keys(df: DataFrame, keys) -> DataFrame:
    """Keys occurring more than once, with ``cnt``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt")).filter(F.col("cnt") > 1)


def key_violations(df: DataFrame, keys, kind: str = "unique") -> DataFrame:
    """Audit a key constraint.

    ``unique`` ignores keys with a NULL part, as a unique index does;
    ``primary`` also reports keys with a NULL part, with their count.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))
    any_null = None
    for k in keys:
        any_null = F.col(k).isNull() if any_null is None else (any_null | F.col(k).isNull())
    if kind == "unique":
        return counts.filter(~any_null & (F.col("cnt") > 1))
    if kind == "primary":
        return counts.filter(any_null | (F.col("cnt") > 1))
    raise ValueError(f"unknown constraint kind {kind!r}")


def repeated_keys(df: DataFrame, keys, rows: str) -> DataFrame:
    """``key_violations`` of a unique key from a table with one row per key that counts its ``rows``."""
    return df.filter(F.col(rows) > 1).dropna(subset=list(keys)).select(*keys, F.col(rows).alias("cnt"))


def orphan_keys(child: DataFrame, parent: DataFrame, key: str, source: str) -> DataFrame:
    """Non-NULL child keys with no parent row, and how many child rows carry each.

    The child is aggregated per key before the anti join, so only one row per
    distinct key meets the parent.
    """
    per_key = child.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    missing = per_key.join(parent.select(key).distinct(), key, "left_anti")
    return missing.select(F.lit(source).alias("source"), F.col(key), F.col("rows").cast("bigint"))


def payouts_without_tournament(fact_payouts: DataFrame, fact_tournaments: DataFrame) -> DataFrame:
    """Payout tournament ids with no tournament row, with their count and prize."""
    per_tournament = fact_payouts.groupBy("TournamentId").agg(
        F.count(F.lit(1)).cast("bigint").alias("payouts"),
        F.sum("PrizeUSD").cast(CENT_SUM).alias("prize_usd"),
    )
    return per_tournament.join(fact_tournaments.select("TournamentId"), "TournamentId", "left_anti")


def prize_reconciliation(fact_tournaments: DataFrame, fact_payouts: DataFrame) -> DataFrame:
    """Per tournament: published pool, summed payouts, signed difference and its share.

    Payouts are summed per tournament before the join, so only one row per
    tournament meets the tournament table.
    """
    paid = fact_payouts.groupBy("TournamentId").agg(
        F.round(F.sum("PrizeUSD"), 2).cast(CENT_SUM).alias("prize_players")
    )
    t = fact_tournaments.select(
        "TournamentId", "GameName", "TournamentName", F.col("TotalUSDPrize").alias("prize_tournament")
    )
    return _with_delta(t.join(paid, "TournamentId", "left")).select(*RECON_COLUMNS)


def _with_delta(sums: DataFrame) -> DataFrame:
    delta = (F.col("prize_players") - F.col("prize_tournament")).cast(CENT_DIFF)
    share = F.when(F.col("prize_tournament") != 0, safe_ratio(delta, F.col("prize_tournament")))
    return sums.withColumns({"delta_abs": delta, "delta_pct": share})


def mark_unreconciled(payouts: DataFrame, fact_tournaments: DataFrame, tolerance: float = 0.05, gathered: bool = True) -> DataFrame:
    """Add ``unreconciled``: whether the payouts of the row's tournament miss its pool by more than the tolerance.

    Payouts ``gathered`` by tournament are summed where they are and not moved
    again. Otherwise they belong to few tournaments, whose verdicts are broadcast.
    """
    pools = fact_tournaments.select("TournamentId", F.col("TotalUSDPrize").alias("prize_tournament"))
    verdict = F.coalesce(_beyond(tolerance), F.lit(False)).alias("unreconciled")
    paid = F.sum("PrizeUSD")
    if gathered:
        sums = payouts.withColumn("prize_players", paid.over(Window.partitionBy("TournamentId")).cast(CENT_SUM))
        return _with_delta(sums.join(pools, "TournamentId", "left")).select(*payouts.columns, verdict)
    sums = payouts.groupBy("TournamentId").agg(paid.cast(CENT_SUM).alias("prize_players")).join(pools, "TournamentId")
    missed = _with_delta(sums).select("TournamentId", verdict)
    judged = payouts.join(F.broadcast(missed), "TournamentId", "left")
    return judged.select(*payouts.columns, F.coalesce("unreconciled", F.lit(False)).alias("unreconciled"))


def _beyond(tolerance) -> F.Column:
    """``|delta| > tolerance * |pool|`` in decimal, so exactly the tolerance passes."""
    tol = F.lit(Decimal(str(tolerance)))
    return F.col("delta_pct").isNotNull() & (F.abs(F.col("delta_abs")) > tol * F.abs(F.col("prize_tournament")))


def unreconciled(recon: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Reconciliation rows beyond the tolerance, unordered."""
    return recon.filter(_beyond(tolerance))


def reconciliation_triage(recon: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Tournaments beyond the tolerance, worst first, for review by hand."""
    return unreconciled(recon, tolerance).orderBy(F.abs(F.col("delta_pct")).desc(), F.col("TournamentId").asc())


def reconciliation_causes(
    recon: DataFrame, fact_tournaments: DataFrame, fact_payouts: DataFrame, loaded_payouts: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Tournaments beyond the tolerance with their end month and a likely cause.

    Unknown roster slots of a tournament look alike, so deduplication keeps one
    of them. ``prize_restored`` counts all slots as loaded; where that meets the
    pool, the cause is ``unknown_slots``, otherwise ``overpaid`` or ``underpaid``.
    """
    prize = F.coalesce("PrizeUSD", F.lit(0).cast(CENTS))
    slots = loaded_payouts.filter("PlayerId IS NULL").select("TournamentId", prize.alias("prize"))
    kept = fact_payouts.filter("PlayerId IS NULL").select("TournamentId", (-prize).alias("prize"))
    lost = slots.unionByName(kept).groupBy("TournamentId").agg(F.sum("prize").cast(CENT_SUM).alias("lost"))
    months = fact_tournaments.select("TournamentId", F.trunc("EndDate", "month").alias("month"))
    rows = unreconciled(recon, tolerance).join(months, "TournamentId").join(lost, "TournamentId", "left")
    restored = F.col("prize_players") + F.coalesce("lost", F.lit(0).cast(CENT_SUM))
    rows = rows.withColumn("prize_restored", restored.cast(CENT_DIFF))
    pool = F.col("prize_tournament")
    meets = F.abs(F.col("prize_restored") - pool) <= F.lit(Decimal(str(tolerance))) * F.abs(pool)
    cause = F.when(meets, "unknown_slots").when(F.col("prize_players") > pool, "overpaid").otherwise("underpaid")
    return rows.select("TournamentId", "month", "prize_tournament", "prize_players", "prize_restored", cause.alias("cause"))


def payout_attrition(stages: list[tuple[str, DataFrame]]) -> DataFrame:
    """Payout rows and prize per game after each named stage, and what the stage removed.

    Every game of the first stage has a row for every stage, with zeros once
    nothing is left; payouts without a game are a group of their own. A stage has a
    row per payout, or sums of several with their number in ``payouts``.
    """

    def totals(number: int, payouts: DataFrame) -> DataFrame:
        number_of = F.sum("payouts") if "payouts" in payouts.columns else F.count(F.lit(1))
        sums = [number_of.alias("payouts"), F.coalesce(F.sum("PrizeUSD"), F.lit(0)).cast(CENT_SUM).alias("prize_usd")]
        return payouts.groupBy("GameId").agg(*sums).select("GameId", F.lit(number).alias("stage"), "payouts", "prize_usd")

    first = totals(1, stages[0][1])
    zero = [F.lit(0).cast("long").alias("payouts"), F.lit(0).cast(CENT_SUM).alias("prize_usd")]
    rows = first.unionByName(first.select("GameId", F.explode(F.sequence(F.lit(2), F.lit(len(stages)))).alias("stage"), *zero))
    for number, (_, payouts) in enumerate(stages[1:], 2):
        rows = rows.unionByName(totals(number, payouts))
    rows = rows.groupBy("GameId", "stage").agg(F.sum("payouts").alias("payouts"), F.sum("prize_usd").cast(CENT_SUM).alias("prize_usd"))
    before = Window.partitionBy("GameId").orderBy("stage")
    names = F.array(*[F.lit(name) for name, _ in stages])
    return rows.select(
        "GameId", "stage", F.get(names, F.col("stage") - 1).alias("stage_name"), "payouts", "prize_usd",
        (F.lag("payouts").over(before) - F.col("payouts")).alias("removed_payouts"),
        (F.lag("prize_usd").over(before) - F.col("prize_usd")).cast(CENT_DIFF).alias("removed_usd"),
    )


def exclude_unreconciled(payouts: DataFrame, recon: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Drop every payout of a tournament beyond the tolerance: the clean fact.

    Tournaments with a NULL or zero pool and payouts without a tournament row are
    kept. The excluded ids are few relative to payouts; adaptive execution
    broadcasts them when their measured size allows and otherwise shuffles.
    """
    bad = unreconciled(recon, tolerance).select("TournamentId")
    return payouts.join(bad, "TournamentId", "left_anti")


def mismatch_summary(recon: DataFrame, thresholds=(0.05, 0.20)) -> DataFrame:
    """Count and share of all tournaments beyond each threshold, in one pass."""
    aggs = [F.count(F.lit(1)).alias("tournaments")]
    for i, t in enumerate(thresholds):
        aggs.append(F.count_if(_beyond(t)).alias(f"_above{i}"))
    one = recon.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.col("tournaments").cast("bigint").alias("tournaments"),
                F.col(f"_above{i}").cast("bigint").alias("above"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    out = one.select(F.inline(rows))
    return out.withColumn("share", safe_ratio(F.col("above"), F.col("tournaments")))
