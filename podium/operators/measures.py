"""Report measures as grouped aggregations.

``by`` stands in for a report's filter context: the measures are computed per
group of ``by`` columns, and ``by=()`` is the grand total. "Known" rows have a
country other than ZZ. Measures of one grain come out of one aggregation;
per-country windows run only on the aggregated group x country rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.dates import as_date
from podium.functions.money import CENT_DIFF, CENT_SUM, safe_ratio
from podium.operators.views import known_country

CORE_COLUMNS = ["total_prize", "known_prize", "tournaments", "countries", "top5_prize", "top5_share", "hhi"]
WINDOW_COLUMNS = [
    "prize_last",
    "prize_prev",
    "delta_prize",
    "countries_last",
    "countries_prev",
    "delta_countries",
]
_ALL = "_all"


def _keys(by) -> list[str]:
    return list(by) if by else [_ALL]


def _grouped(fact: DataFrame, by) -> DataFrame:
    return fact if by else fact.withColumn(_ALL, F.lit(1))


def _join_on(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Join two per-group results; a NULL group key matches itself."""
    cond = None
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, "left")
    return out.drop(*[f"_r_{k}" for k in keys])


def _stack(parts, keys) -> DataFrame:
    """Put per-group results side by side by key, without a join.

    Each input holds different columns for (a subset of) the same groups. The
    parts are stacked and folded with ``max`` per key: every column is set in
    one part only, and a NULL key is a group of its own, as with a null-safe
    outer join. A grand total (one constant key) stays a keyed aggregation
    instead of a nested-loop join of one-row tables.
    """
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    values = [c for c in out.columns if c not in keys]
    return out.groupBy(*keys).agg(*[F.max(c).alias(c) for c in values])


def country_prizes(fact: DataFrame, by=()) -> DataFrame:
    """Prize per group and known country."""
    keys = _keys(by)
    return (
        _grouped(fact, by)
        .filter(known_country())
        .groupBy(*keys, "CountryCode")
        .agg(F.sum("PrizeUSD").cast(CENT_SUM).alias("prize"))
    )


def core_measures(fact: DataFrame, by=(), n: int = 5) -> DataFrame:
    """Total and known prize, tournaments, known countries, top-``n`` share with ties, HHI.

    The top-``n`` cut counts every country whose rank (1 plus the number of
    countries with a larger prize) is at most ``n``. HHI is the sum of squared
    country prizes over the squared sum, on a 0-1 scale.
    """
    keys = _keys(by)
    g = _grouped(fact, by)
    totals = g.groupBy(*keys).agg(
        F.sum("PrizeUSD").cast(CENT_SUM).alias("total_prize"),
        F.count_distinct("TournamentId").cast("bigint").alias("tournaments"),
    )
    per_country = country_prizes(fact, by)
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.col("prize").desc_nulls_last()))
    ranked = per_country.withColumn("_rank", rank)
    p = F.col("prize").cast("double")
    conc = ranked.groupBy(*keys).agg(
        F.sum("prize").cast(CENT_SUM).alias("known_prize"),
        F.count(F.lit(1)).cast("bigint").alias("countries"),
        F.sum(F.when(F.col("_rank") <= n, F.col("prize"))).cast(CENT_SUM).alias("top5_prize"),
        F.sum(p * p).alias("_sq"),
    )
    parts = [totals, conc]
    if not by:  # the grand total is a row even over no rows
        parts.append(fact.sparkSession.range(1).select(F.lit(1).alias(_ALL), F.lit(0).cast("bigint").alias("tournaments")))
    out = _stack(parts, keys)
    out = out.select(
        *keys,
        "total_prize",
        "known_prize",
        "tournaments",
        F.coalesce(F.col("countries"), F.lit(0).cast("bigint")).alias("countries"),
        "top5_prize",
        safe_ratio(F.col("top5_prize"), F.col("known_prize")).alias("top5_share"),
        safe_ratio(F.col("_sq"), F.col("known_prize").cast("double") * F.col("known_prize").cast("double")).alias(
            "hhi"
        ),
    )
    return out if by else out.drop(_ALL)


def total_prize(fact: DataFrame, by=()) -> DataFrame:
    return core_measures(fact, by).select(*by, "total_prize")


def known_prize(fact: DataFrame, by=()) -> DataFrame:
    return core_measures(fact, by).select(*by, "known_prize")


def tournament_count(fact: DataFrame, by=()) -> DataFrame:
    return core_measures(fact, by).select(*by, "tournaments")


def country_count(fact: DataFrame, by=(), positive_only: bool = False) -> DataFrame:
    """Distinct known countries; ``positive_only`` counts only countries with prize above 0."""
    if not positive_only:
        return core_measures(fact, by).select(*by, "countries")
    keys = _keys(by)
    out = (
        country_prizes(fact, by)
        .filter(F.col("prize") > 0)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).cast("bigint").alias("countries"))
    )
    return out if by else out.drop(_ALL)


def hhi(fact: DataFrame, by=()) -> DataFrame:
    return core_measures(fact, by).select(*by, "hhi")


def top_country_share(fact: DataFrame, by=(), n: int = 5) -> DataFrame:
    return core_measures(fact, by, n).select(*by, "top5_prize", "top5_share")


def report_windows(anchor, days: int = 180):
    """Last = (anchor - days, anchor], Prev = the ``days`` before, both as inclusive date pairs."""
    a = as_date(anchor)
    last = (a - dt.timedelta(days=days - 1), a)
    prev = (a - dt.timedelta(days=2 * days - 1), a - dt.timedelta(days=days))
    return last, prev


def window_momentum(fact: DataFrame, by=("GameId",), anchor="2025-09-07", days: int = 180) -> DataFrame:
    """Known prize and known countries in the last and previous windows, and their differences."""
    keys = _keys(by)
    (l0, l1), (p0, p1) = report_windows(anchor, days)
    d = F.col("EndDate")
    known = known_country()
    in_last = known & (d >= F.lit(l0)) & (d <= F.lit(l1))
    in_prev = known & (d >= F.lit(p0)) & (d <= F.lit(p1))
    agg = _grouped(fact, by).groupBy(*keys).agg(
        F.sum(F.when(in_last, F.col("PrizeUSD"))).cast(CENT_SUM).alias("prize_last"),
        F.sum(F.when(in_prev, F.col("PrizeUSD"))).cast(CENT_SUM).alias("prize_prev"),
        F.count_distinct(F.when(in_last, F.col("CountryCode"))).cast("bigint").alias("countries_last"),
        F.count_distinct(F.when(in_prev, F.col("CountryCode"))).cast("bigint").alias("countries_prev"),
    )
    both_null = F.col("prize_last").isNull() & F.col("prize_prev").isNull()
    delta = F.coalesce(F.col("prize_last"), F.lit(0)) - F.coalesce(F.col("prize_prev"), F.lit(0))
    out = agg.select(
        *keys,
        "prize_last",
        "prize_prev",
        F.when(~both_null, delta).cast(CENT_DIFF).alias("delta_prize"),
        "countries_last",
        "countries_prev",
        (F.col("countries_last") - F.col("countries_prev")).cast("bigint").alias("delta_countries"),
    )
    return out if by else out.drop(_ALL)


def prize_by_country(fact: DataFrame, by=()) -> DataFrame:
    """Prize per known country; ZZ has no row."""
    out = country_prizes(fact, by)
    return out if by else out.drop(_ALL)


def pareto(fact: DataFrame, by=(), mode: str = "range") -> DataFrame:
    """Pareto curve of countries: dense rank, running prize total and its share.

    Ranked countries have prize above 0. ``mode="range"`` sums every country
    whose rank is at most this one, so ties all count (50, 20, 20, 10 give 50,
    90, 90, 100). ``mode="topn"`` reads the running total at the row position
    equal to the dense rank (50, 90, 90, 90). The share divides by the known
    prize of all countries of the group, non-positive ones included.
    """
    keys = _keys(by)
    per_country = country_prizes(fact, by)
    group = Window.partitionBy(*keys)
    with_total = per_country.withColumn("_known", F.sum("prize").over(group))
    ranked = with_total.filter(F.col("prize") > 0).withColumn(
        "rank", F.dense_rank().over(group.orderBy(F.col("prize").desc())).cast("int")
    )
    if mode == "range":
        upto = group.orderBy("rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = ranked.withColumn("cumulative", F.sum("prize").over(upto))
    elif mode == "topn":
        ranked = _topn_running(ranked, keys)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    out = ranked.select(
        *keys,
        "CountryCode",
        "prize",
        "rank",
        F.col("cumulative").cast(CENT_SUM).alias("cumulative"),
        safe_ratio(F.col("cumulative"), F.col("_known")).alias("cumulative_share"),
    )
    return out if by else out.drop(_ALL)


def _topn_running(ranked: DataFrame, keys) -> DataFrame:
    """Running total as a top-N of ``dense rank`` countries reads it, ties included.

    Taking the top ``d`` countries with ties gives every country whose
    competition rank (1 plus the number with a larger prize) is at most ``d``.
    Each row probes the range-cumulative total at the last competition rank not
    above its dense rank: probe rows are merged into the rank order after the
    real rows of equal rank, and carry forward the last real total.
    """
    group = Window.partitionBy(*keys)
    real = ranked.withColumn("_srank", F.rank().over(group.orderBy(F.col("prize").desc())))
    upto = group.orderBy("_srank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    real = real.withColumn("_cum", F.sum("prize").over(upto))
    marks = real.select(*keys, F.col("_srank").alias("_at"), F.lit(0).alias("_probe"), "_cum", F.lit(None).cast("string").alias("_cc"))
    probes = real.select(
        *keys, F.col("rank").alias("_at"), F.lit(1).alias("_probe"), F.lit(None).cast(real.schema["_cum"].dataType).alias("_cum"), F.col("CountryCode").alias("_cc")
    )
    carried = marks.unionByName(probes).withColumn(
        "_carried",
        F.last("_cum", ignorenulls=True).over(
            group.orderBy("_at", "_probe").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    found = carried.filter(F.col("_probe") == 1).select(*keys, F.col("_cc").alias("CountryCode"), F.col("_carried").alias("cumulative"))
    return real.drop("_srank", "_cum").join(found, [*keys, "CountryCode"])


def country_rank(fact: DataFrame, by=()) -> DataFrame:
    return pareto(fact, by).select(*by, "CountryCode", "prize", "rank")


def cumulative_prize(fact: DataFrame, by=(), mode: str = "range") -> DataFrame:
    return pareto(fact, by, mode).select(*by, "CountryCode", "rank", "cumulative")


def cumulative_share(fact: DataFrame, by=(), mode: str = "range") -> DataFrame:
    return pareto(fact, by, mode).select(*by, "CountryCode", "rank", "cumulative_share")


def report_dataset(fact: DataFrame, by=("GameId",), anchor="2025-09-07", days: int = 180) -> DataFrame:
    """Every core and window measure per group, as the dashboard shows them."""
    keys = list(by)
    core = core_measures(fact, by)
    win = window_momentum(fact, by, anchor, days)
    return _join_on(core, win, keys).select(*keys, *CORE_COLUMNS, *WINDOW_COLUMNS)


