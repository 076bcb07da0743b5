"""Mix sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 (all
sources equal) and 1 (as they are). The exponent is bisected until the mix
reaches a target entropy or repeats no source more than a limit. The weights
become token budgets, and each budget is filled by whole permutations of the
source's documents and, at last, the beginning of one more.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from podium.session import materialize

#: A source's last permutation is summed up in this many blocks to find where its budget ends.
_BLOCKS = 1 << 16
_ORDER_BITS = 62


def word_count(text: Column) -> Column:
    """Words between ASCII white space: the default measure of a document's size."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_weights(totals: DataFrame, most_repeats: float = 4.0, entropy: float | None = None) -> DataFrame:
    """``source, tokens, weight, epochs`` for a table of ``source, tokens``.

    Without ``entropy``: the flattest mix in which no source is repeated more
    than ``most_repeats`` times while the largest is used once. With it: the
    mix whose entropy (in nats, reached or exceeded) is as near to it as the
    same limit allows. Each step evaluates 64 exponents over the sources at
    once and keeps the interval between two of them. Sources without tokens
    have weight 0 and are used once.
    """
    sized = totals.filter("tokens > 0")
    largest, total = sized.agg(F.max("tokens"), F.sum("tokens")).first()
    if largest is None:
        return totals.select("source", "tokens", F.lit(0.0).alias("weight"), F.lit(1.0).alias("epochs"))
    share = F.col("tokens") / F.lit(float(total))
    epochs = lambda exponent: F.pow(F.col("tokens") / F.lit(float(largest)), exponent - 1)

    def bisect(meets) -> float:
        """The least exponent, to about 1e-7, from which ``meets`` holds up to 1."""
        low, high = 0.0, 1.0
        for _ in range(4):
            grid = [low + (high - low) * k / 64 for k in range(65)]
            power = F.pow(share, F.col("exponent"))
            rows = (
                sized.withColumn("exponent", F.explode(F.array(*map(F.lit, grid)))).groupBy("exponent")
                .agg(F.max(epochs(F.col("exponent"))).alias("repeats"), F.sum(power).alias("sum"), F.sum(power * F.log(power)).alias("log_sum"))
                .collect()
            )
            measured = {r["exponent"]: r for r in rows}
            first = next((k for k, e in enumerate(grid) if meets(measured[e])), 64)
            if first == 0:
                return grid[0]
            low, high = grid[first - 1], grid[first]
        return high

    exponent = bisect(lambda r: r["repeats"] <= most_repeats)
    if entropy is not None:
        # Entropy falls as the exponent grows: the last exponent that still reaches it is wanted.
        reached = lambda r: math.log(r["sum"]) - r["log_sum"] / r["sum"] <= entropy
        exponent = max(exponent, bisect(reached))
    power = F.pow(share, F.lit(exponent))
    weighted = sized.agg(F.sum(power)).first()[0]
    has = F.col("tokens") > 0
    return totals.select(
        "source",
        "tokens",
        F.when(has, power / F.lit(weighted)).otherwise(0.0).alias("weight"),
        F.when(has, epochs(F.lit(exponent))).otherwise(1.0).alias("epochs"),
    )


def mixed(
    docs: DataFrame, most_repeats: float = 4.0, entropy: float | None = None, seed: int = 0, tokens: Column | None = None,
    id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """The documents as often as the mix takes them, with ``copy`` and ``mix_order``.

    All columns of ``docs`` are kept (an own ``copy`` or ``mix_order`` is
    replaced). Every document occurs at least once. ``copy`` counts its uses
    from 0, and reading by ``copy, mix_order`` goes through one permutation
    after the other. ``tokens`` measures a document, by default its words. A
    null source is a source of its own; rows that repeat an id are taken
    equally often.
    """
    size = word_count(F.col(text).cast("string")) if tokens is None else tokens
    order = lambda turn: F.xxhash64(F.lit(seed), turn, F.col(id).cast("string")).bitwiseAND(F.lit((1 << _ORDER_BITS) - 1))
    last = order(F.lit(-1))  # the place in the permutation that the budget cuts
    sizes = materialize(docs.select(F.col(source).alias("source"), size.alias("tokens"), last.alias("place")), "mixing")
    totals = materialize(sizes.groupBy("source").agg(F.sum("tokens").alias("tokens")), "mixing")
    weights = materialize(source_weights(totals, most_repeats, entropy), "mixing")

    # What is left of each budget after whole permutations, and the block in which it ends.
    left = weights.select("source", (F.col("tokens") * (F.col("epochs") - F.floor("epochs"))).alias("left"))
    block = F.shiftright("place", _ORDER_BITS - 16)
    blocks = sizes.groupBy("source", block.alias("block")).agg(F.sum("tokens").alias("tokens"))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    ends = blocks.join(left, same(blocks, left)).filter("before < left AND before + tokens >= left").select(blocks["source"], "block", "before", "left")
    ends = materialize(ends, "mixing")
    inside = sizes.withColumn("block", block)
    inside = inside.join(ends, same(inside, ends) & (inside["block"] == ends["block"])).select(inside["source"], "place", "tokens", "before", "left")
    running = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("used", F.col("before") + F.sum("tokens").over(running))
    cuts = inside.filter("used <= left").groupBy("source").agg(F.max("place").alias("cut"))
    starts = ends.select("source", F.shiftleft("block", _ORDER_BITS - 16).alias("start"))
    plan = weights.select("source", F.floor("epochs").cast("int").alias("whole"))
    plan = plan.join(starts, same(plan, starts), "left").select(plan["source"], "whole", "start")
    plan = plan.join(cuts, same(plan, cuts), "left").select(
        plan["source"].alias("_source"), "whole", F.coalesce("cut", F.col("start") - 1, F.lit(-1)).alias("_cut")
    )
    plan = materialize(plan, "mixing")

    columns = [c for c in docs.columns if c not in ("copy", "mix_order")]
    taken = docs.select(F.struct(*columns).alias("_doc"), F.col(source).alias("_of"), last.alias("_place"), F.col(id).alias(id))
    taken = taken.join(plan, taken["_of"].eqNullSafe(plan["_source"]))
    copies = F.col("whole") + (F.col("_place") <= F.col("_cut")).cast("int")
    taken = taken.withColumn("copy", F.explode(F.sequence(F.lit(0), copies - 1)))
    return taken.withColumn("mix_order", order(F.col("copy"))).select("_doc.*", "copy", "mix_order")
