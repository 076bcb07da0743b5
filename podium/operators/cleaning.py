"""Row ids, deduplication and cleaning of the staged tables.

Deduplication keeps one row per key with a grouped ``max``/``min`` over a
struct whose leading fields are the preference order. That is a plain
aggregation: copies collapse in the map-side partial aggregate before the
shuffle, so a key holding a large share of the rows never lands whole in one
task, unlike a ``row_number`` window over the key.

``gather`` moves the payouts of each tournament into one task beforehand. All
steps that group by the tournament and more then run there, without another
shuffle of the whole table; tournaments too large for a task are left out of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.money import CENTS
from podium.functions.text import (
    canonical_label,
    flag_preference,
    normalize_country,
    normalize_flag,
    trim_spaces,
)
from podium.schemas import GAME_COLUMNS, PAYOUT_COLUMNS, PAYOUT_KEY, TOURNAMENT_COLUMNS
from podium.session import materialize
from podium.sources.staged import LOAD_FILE, LOAD_POS

ROW_ID = "row_id"


def _unpack(df: DataFrame, packed: str, columns) -> DataFrame:
    return df.select(*[F.col(f"{packed}.{c}").alias(c) for c in columns])


def assign_row_id(df: DataFrame) -> DataFrame:
    """Add ``row_id``: 1 for the first row in load order, then consecutive integers.

    Each file's rows are numbered by their position in the file; a file's offset
    is the row count of the files before it in path order. The offsets (one row
    per input file) are stored first, so that the planner knows their size and
    broadcasts them while they are small.
    """
    counts = df.groupBy(LOAD_FILE).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(LOAD_FILE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(LOAD_FILE, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    offsets = materialize(offsets, "load_order")
    return (
        df.join(offsets, LOAD_FILE)
        .withColumn(ROW_ID, (F.col("_offset") + F.col(LOAD_POS) + 1).cast("bigint"))
        .drop("_offset")
    )


def first_in_load_order(df: DataFrame, keys, columns) -> DataFrame:
    """One row per key (NULL equal to NULL): the first in load order."""
    order = F.struct(F.col(LOAD_FILE), F.col(LOAD_POS))
    rest = [c for c in columns if c not in keys]
    return _unpack(
        df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in columns]), order).alias("_r")),
        "_r",
        columns,
    ).select(*keys, *rest).select(*columns)


LOAD_ORDER = "_load"
# Row positions within one file stay below 2**40; the file's rank fills the bits above.
_FILE_SHIFT = 2**40


def with_load_order(df: DataFrame) -> DataFrame:
    """Add ``_load``, a ``bigint`` that orders rows as loaded: file rank, then row position.

    Files are ranked by path in a stored table of one row per input file, whose
    size the planner knows when it chooses how to join it. A
    ``bigint`` key keeps the deduplications on hash aggregation.
    """
    files = df.select(LOAD_FILE).distinct()
    ranked = files.withColumn("_file_rank", F.row_number().over(Window.orderBy(LOAD_FILE)).cast("bigint"))
    joined = df.join(materialize(ranked, "load_order"), LOAD_FILE)
    load = F.col("_file_rank") * F.lit(_FILE_SHIFT) + F.col(LOAD_POS)
    return joined.withColumn(LOAD_ORDER, load).drop(LOAD_FILE, LOAD_POS, "_file_rank")


# Rows that one task sorts and groups in memory.
TASK_ROWS = 250_000


def gather(df: DataFrame, sizes: DataFrame, key: str = "TournamentId", rows: int = TASK_ROWS) -> tuple[DataFrame, DataFrame | None]:
    """``df`` with the rows of each ``key`` in one task, and apart from it those of keys with more than ``rows`` rows.

    ``sizes`` has the rows of ``df`` and at least its key. The second part is ``None``
    when no key is that large; it stays where it is, so that its groups are first
    reduced where they lie. The number of tasks follows from the number of rows
    alone: rows compress well, so tasks of equal bytes would hold far more of them
    than fit in memory. On average a task gets half of ``rows``, since keys differ in size.
    Spark divides a table that fits into one task.
    """
    is_usual = F.col("count") <= rows
    usual = F.coalesce(F.sum(F.when(is_usual, F.col("count"))), F.lit(0))
    total, large = sizes.groupBy(key).count().agg(usual, F.collect_list(F.when(~is_usual, F.struct(key)))).first()
    spread = [-(-2 * total // rows), key] if total > rows else [key]
    if not large:
        return df.repartition(*spread), None
    is_large = F.coalesce(F.col(key).isin([k[0] for k in large if k[0] is not None]), F.lit((None,) in large))
    return df.filter(~is_large).repartition(*spread), df.filter(is_large)


def dedup_exact(df: DataFrame, columns=PAYOUT_COLUMNS, order: str = LOAD_ORDER, also=()) -> DataFrame:
    """Keep one of each set of rows identical on ``columns`` (NULL equal to NULL).

    The earliest load position (or row id) of each set is kept, so later steps
    can still tell load order apart. Copies collapse in the map-side partial
    aggregate. ``also`` are further aggregates over each set.
    """
    return df.groupBy(*columns).agg(F.min(order).alias(order), *also)


def payout_preference(df: DataFrame, order: str = LOAD_ORDER) -> list[Column]:
    """The preference order of duplicate payouts, best first, as ``max`` sort keys.

    Higher prize (NULL as -1); a country other than ZZ (case ignored, spaces
    count), then ZZ, then NULL; later end date, NULL last; team play, then solo,
    then unknown; later row in load order.
    """
    country = F.col("CountryCode")
    return [
        F.coalesce(F.col("PrizeUSD"), F.lit(-1).cast(CENTS)).alias("_p_prize"),
        F.when(country.isNull(), 0).when(F.upper(country) == "ZZ", 1).otherwise(2).alias("_p_country"),
        F.col("EndDate").isNotNull().alias("_p_has_date"),
        F.col("EndDate").alias("_p_date"),
        flag_preference("Teamplay").alias("_p_team"),
        F.col(order).alias("_p_row"),
    ]


def dedup_by_preference(df: DataFrame, keys=PAYOUT_KEY, columns=PAYOUT_COLUMNS, order: str = LOAD_ORDER, also=()) -> DataFrame:
    """One payout per key (NULL equal to NULL), the best by ``payout_preference``.

    ``also`` are further aggregates over all payouts of the key.
    """
    rest = [c for c in [*columns, order] if c not in keys]
    best = F.max_by(F.struct(*rest), F.struct(*payout_preference(df, order)))
    chosen = df.groupBy(*keys).agg(best.alias("_r"), *also)
    carried = chosen.columns[len(keys) + 1 :]
    return chosen.select(*[c if c in keys else F.col(f"_r.{c}").alias(c) for c in [*columns, order]], *carried)


def clean_payouts(df: DataFrame) -> DataFrame:
    """Trim names, normalise countries and flags, and turn zero prizes into NULL."""
    return df.withColumns(
        {
            "GameName": trim_spaces("GameName"),
            "TournamentName": trim_spaces("TournamentName"),
            "CountryCode": normalize_country("CountryCode"),
            "Teamplay": normalize_flag("Teamplay"),
            "PrizeUSD": F.nullif(F.col("PrizeUSD"), F.lit(0).cast(CENTS)),
        }
    )


def clean_games(games_typed: DataFrame) -> DataFrame:
    """One game per id, the first in load order, name trimmed of edge spaces."""
    first = first_in_load_order(games_typed, ["GameId"], GAME_COLUMNS)
    return first.withColumn("GameName", trim_spaces("GameName"))


def clean_tournaments(tournaments_typed: DataFrame, games_clean: DataFrame) -> DataFrame:
    """One tournament per id, the first in load order, then cleaned.

    Text trimmed, flag mapped to 0/1/NULL, year repaired from the end date,
    ``Online`` spelled one way, and a NULL or empty game name back-filled from
    the game lookup (never overwritten). The lookup is the fixed-size game
    table, so it is broadcast.
    """
    first = first_in_load_order(tournaments_typed, ["TournamentId"], TOURNAMENT_COLUMNS)
    trimmed = first.withColumns(
        {
            "TournamentName": trim_spaces("TournamentName"),
            "Location": canonical_label(trim_spaces("Location"), "Online"),
            "GameName": trim_spaces("GameName"),
            "Teamplay": normalize_flag("Teamplay"),
            "Year": F.coalesce(F.year("EndDate"), F.col("Year")).cast("int"),
        }
    )
    lookup = games_clean.select(F.col("GameId").alias("_gid"), F.col("GameName").alias("_lookup_name"))
    joined = trimmed.join(F.broadcast(lookup), trimmed["GameId"] == lookup["_gid"], "left")
    blank = F.col("GameName").isNull() | (F.col("GameName") == "")
    return joined.withColumn(
        "GameName",
        F.when(blank & F.col("_lookup_name").isNotNull(), F.col("_lookup_name")).otherwise(F.col("GameName")),
    ).select(*TOURNAMENT_COLUMNS)
