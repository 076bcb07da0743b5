"""Filter captured URLs by the block lists that were in force when they were fetched.

A list is a log of dated changes. Each entry's changes become intervals of
validity, and every capture meets the history of the entries that cover its
address, of which the interval at its fetch time decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``list, entry, intervals`` from ``list, entry, changed_at, listed``.

    ``entry`` is a host, which covers its subdomains, or a host with the
    beginning of a path, which covers whole path segments. ``intervals`` are
    sorted and disjoint; ``since`` belongs to an interval, ``until`` no more,
    and null means still in force. Repeated changes do no harm; of changes at
    the same time, a listing wins. Changes with a null field are ignored.
    """
    changes = changes.select("list", F.regexp_replace(F.lower("entry"), r"/+$", "").alias("entry"), "changed_at", "listed").dropna()
    log = changes.groupBy("list", "entry", "changed_at").agg(F.max("listed").alias("listed"))
    log = log.groupBy("list", "entry").agg(F.array_sort(F.collect_list(F.struct("changed_at", "listed"))).alias("log"))
    # Only changes of state count; an interval runs from each listing to the change after it.
    turns = F.filter("log", lambda c, i: c["listed"] != F.coalesce(F.get("log", i - 1)["listed"], F.lit(False)))
    log = log.withColumn("turns", turns)
    intervals = F.transform("turns", lambda c, i: F.struct(c["changed_at"].alias("since"), F.get("turns", i + 1)["changed_at"].alias("until"), c["listed"].alias("listed")))
    return log.select("list", "entry", F.filter(intervals, lambda t: t["listed"]).alias("intervals")).filter("size(intervals) > 0")


def covering_entries(url: Column) -> Column:
    """All entries that would cover a URL: its host and parent domains, and the host with each path prefix."""
    authority = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)
    host = F.lower(F.regexp_replace(authority, r"^.*@|:\d*$|\.+(?=:\d*$|$)", ""))
    path = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#]*)", 1)
    labels = F.split(host, r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels) - i), "."))
    segments = F.array_remove(F.split(F.lower(path), "/"), "")
    paths = F.transform(segments, lambda _, i: F.concat_ws("/", host, F.slice(segments, F.lit(1), i + 1)))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def filter_urls(captures: DataFrame, changes: DataFrame, id: str = "page_id", url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """``id, url, fetched_at, blocked, lists``: the lists that covered each capture at its time.

    A capture with a null or relative URL, or a null time, is covered by none.
    Repeated rows give repeated results. A host with many captures costs one
    joined row for each of them, whatever the length of its entries' history.
    """
    captures = captures.select(F.col(id), F.col(url), F.col(fetched_at))
    keyed = captures.dropna().distinct().select("*", F.explode(covering_entries(F.col(url))).alias("_entry"))
    history = validity_intervals(changes).groupBy("entry").agg(F.collect_list(F.struct("list", "intervals")).alias("histories"))
    in_force = lambda t: (t["since"] <= F.col(fetched_at)) & (t["until"].isNull() | (F.col(fetched_at) < t["until"]))
    met = keyed.join(history, keyed["_entry"] == history["entry"])
    met = met.withColumn("found", F.filter("histories", lambda h: F.exists(h["intervals"], in_force))).filter("size(found) > 0")
    met = met.groupBy(id, url, fetched_at).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found.list")))).alias("lists"))
    found = captures.join(met, [id, url, fetched_at], "left")
    return found.select(id, url, fetched_at, F.col("lists").isNotNull().alias("blocked"), F.coalesce("lists", F.array().cast("array<string>")).alias("lists"))
