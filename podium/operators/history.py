"""Every published version of each tournament, with the time it was valid.

Listings of a tournament in landed pages are kept in the order they were fetched. A
version lasts as long as the listings agree, so a listing that lands late can split a
version in two or join two into one; only the tournaments that new pages list are
worked out again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.operators.ingest import VERSION

#: What a tournament's page says about it; a change of any starts a new version.
PUBLISHED = ["GameId", "TournamentName", "StartDate", "EndDate", "Location", "Teamplay", "TotalUSDPrize"]
LISTINGS = (
    T.StructType()
    .add("TournamentId", "long")
    .add("GameId", "long")
    .add("TournamentName", "string")
    .add("StartDate", "string")
    .add("EndDate", "string")
    .add("Location", "string")
    .add("Teamplay", "integer")
    .add("TotalUSDPrize", "double")
    .add("fetched_at", "timestamp")
    .add("response_id", "long")
    .add("position", "integer")
    .add("version", "integer")
    .add("valid_to", "timestamp")
)


def version_listings(listings: DataFrame) -> DataFrame:
    """Number the versions of each tournament.

    ``version`` is set on the first listing of each version, with ``valid_to``, the
    fetch time of the next one; other listings only say that it still held.
    """
    listed = Window.partitionBy("TournamentId").orderBy(*VERSION)
    values = F.struct(*PUBLISHED)
    before = F.lag(F.struct(F.lit(True).alias("there"), values.alias("values"))).over(listed)
    starts = before.isNull() | ~before["values"].eqNullSafe(values)
    rows = listings.withColumn("_starts", starts)
    rows = rows.withColumn("version", F.when(F.col("_starts"), F.count_if("_starts").over(listed)).cast("int"))
    later = listed.rowsBetween(1, Window.unboundedFollowing)
    following = F.first(F.when(F.col("_starts"), F.col("fetched_at")), ignorenulls=True).over(later)
    return rows.withColumn("valid_to", F.when(F.col("_starts"), following)).select(*LISTINGS.names)


def merge_listings(stored: DataFrame, page_rows: DataFrame) -> DataFrame:
    """Add listings to the stored ones; only the versions of tournaments they name are numbered anew.

    Listings known already, from a response that landed twice, change nothing, and
    the order of merges does not matter.
    """
    new = page_rows.filter(F.col("TournamentId").isNotNull())
    named = new.select("TournamentId").distinct()
    columns = ["TournamentId", *PUBLISHED, *VERSION]
    touched = stored.join(named, "TournamentId", "left_semi").select(*columns).unionByName(new.select(*columns))
    numbered = version_listings(touched.dropDuplicates(["TournamentId", "response_id", "position"]))
    return stored.join(named, "TournamentId", "left_anti").select(*LISTINGS.names).unionByName(numbered)


def version_history(stored: DataFrame) -> DataFrame:
    """One row per version, with the period ``valid_from`` to ``valid_to`` (null: still valid)."""
    return stored.filter("version IS NOT NULL").select(
        "TournamentId", "version", *PUBLISHED, F.col("fetched_at").alias("valid_from"), "valid_to"
    )
