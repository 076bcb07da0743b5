"""A Merkle manifest of a dataset: one root, and a proof for every row.

Each row becomes a leaf, the SHA-256 of its fields. The leaves of a tree, such as all
rows of one language, lie in the order of their ids, and every two neighbours become
the hash of their digests, level by level, up to the tree's root; the roots of all
trees, in the order of their names, likewise become the root of the dataset.

A task holds an aligned part of a tree, so all it lacks for the proofs of its rows is
one node on each level above: the siblings on the way from its own top to the root.
These are worked out once for the part and fetched with it; the levels below are
derived in place and shared by all proofs of the part.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from podium.session import materialize

_NODES = "tree string, place long, size long, hash string"
_TOPS = "tree string, place long, size long, hash string, crown array<string>"


def row_digest(*fields: Column) -> Column:
    """Hex SHA-256 of a row's fields, each as its UTF-8 size, a colon and its text; ``-`` stands for null."""

    def part(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


def _digest(*hashes: str) -> str:
    return sha256("".join(hashes).encode()).hexdigest()


def _grown(rows: pa.Table, levels: int) -> list[list[str]]:
    """The nodes of each level of a part, from its lowest nodes up; a tree that is less high ends sooner."""
    found = [rows["hash"].to_pylist()]
    for _ in range(min(levels, (rows["size"][0].as_py() - 1).bit_length())):
        below = found[-1]
        found.append([_digest(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return found


def _sibling(nodes: list[str], i: int) -> str:
    """The other node of the pair, marked by its side; empty for the last one, which has none."""
    if i % 2:
        return "<" + nodes[i - 1]
    return ">" + nodes[i + 1] if i + 1 < len(nodes) else ""


def fold(leaf: str, proof: list[str]) -> str:
    """The root that a leaf and its proof lead to."""
    return reduce(lambda node, s: _digest(s[1:], node) if s[:1] == "<" else _digest(node, s[1:]), proof, leaf)


def _placed(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with each one's ``place`` in its tree and the tree's ``size``, counted in the given order.

    Rows are dealt out by ranges, so a tree of any size is spread over the tasks.
    What the parts hold of each tree, a row for each of the two, sets their offsets.
    """
    dealt = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    dealt = dealt.select("*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_row"))
    dealt = materialize(dealt, name)
    held = dealt.groupBy("tree", "_task").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    in_tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("_n").over(in_tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = held.select("tree", "_task", F.sum("_n").over(in_tree).alias("size"), (before - F.col("_first")).alias("_shift"))
    return dealt.join(offsets, ["tree", "_task"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_task", "_row", "_shift")


def _tops(nodes: DataFrame, levels: int, name: str) -> DataFrame:
    """The top node of each part, in turn the nodes of the next layer."""

    def top(table: pa.Table) -> pa.Table:
        rows = table.sort_by("place")
        size = rows["size"][0].as_py()
        found = {
            "tree": [rows["tree"][0].as_py()],
            "place": [rows["place"][0].as_py() >> levels],
            "size": [-(-size >> levels)],  # rounded up
            "hash": _grown(rows, levels)[-1],
        }
        return pa.table(found, _arrow(_NODES))

    parts = nodes.select("tree", "place", "size", "hash", F.shiftright("place", levels).alias("part")).groupBy("tree", "part")
    return materialize(parts.applyInArrow(top, _NODES), name)


def _arrow(schema: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "array<string>": pa.list_(pa.string())}
    return pa.schema([(field.split(" ")[0], kinds[field.split(" ")[1]]) for field in schema.split(", ")])


def _crowned(nodes: DataFrame, tops: DataFrame, levels: int, columns: str, extra) -> DataFrame:
    """For each node its siblings up to the root: those within its part, then the crown fetched for the part.

    ``columns`` is the result's layout, and ``extra(rows, proofs)`` gives its columns.
    """

    def expand(part: pa.Table, top: pa.Table) -> pa.Table:
        rows = part.sort_by("place")
        if not rows.num_rows:
            return pa.table({f.name: pa.array([], f.type) for f in _arrow(columns)})
        grown = _grown(rows, levels)
        crown = top["crown"][0].as_py()
        proofs = [[_sibling(grown[k], i >> k) for k in range(len(grown) - 1)] + crown for i in range(rows.num_rows)]
        return pa.table(extra(rows, proofs), _arrow(columns))

    own = nodes.withColumn("part", F.shiftright("place", levels)).groupBy("tree", "part")
    above = tops.select("tree", F.col("place").alias("part"), "crown").groupBy("tree", "part")
    return own.cogroup(above).applyInArrow(expand, columns)


def _layers(leaves: DataFrame, levels: int, name: str) -> list[DataFrame]:
    """The nodes that the parts of each layer consist of, up to the one root of each tree."""
    layers = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while True:
        layers.append(_tops(layers[-1], levels, name))
        if largest <= 1 << levels:
            return layers
        largest = -(-largest >> levels)


def _down(layers: list[DataFrame], crowned_roots: DataFrame, levels: int, name: str) -> DataFrame:
    """Crowns for the tops of the leaves' parts, from those of the roots."""
    crowned = crowned_roots
    with_proof = lambda rows, proofs: {**{c: rows[c] for c in ("tree", "place", "size", "hash")}, "crown": proofs}
    for nodes in reversed(layers[1:-1]):
        crowned = materialize(_crowned(nodes, crowned, levels, _TOPS, with_proof), name)
    return crowned


def manifest(rows: DataFrame, tree: str, leaf: str, id: str = "doc_id", claim: str | None = None, levels: int = 10) -> DataFrame:
    """``id, leaf, subroot, root, proof, folded_root, verified`` for every row.

    ``rows`` holds ids, the column ``tree`` that names each row's tree (null is a
    tree of its own, before all others), and the digest of each row in ``leaf``,
    such as ``row_digest`` makes. Rows lie in the order of their ids, null first,
    and of their digests where ids repeat. ``proof`` lists the siblings from the
    leaf up to the root, ``<`` or ``>`` before each digest telling its side, and an
    empty text where a last node has none. ``folded_root`` is what the proof makes
    of ``claim``, a column with the digest of the row as someone holds it now (the
    leaf itself by default); the claim is ``verified`` if that is the root. A task
    works on parts of ``2 ** levels`` rows.
    """
    # A letter before the name keeps null apart and first.
    named = F.coalesce(F.concat(F.lit("t"), F.col(tree).cast("string")), F.lit(""))
    own = rows.select(F.col(id).alias("id"), named.alias("tree"), F.col(leaf).alias("hash"), F.col(claim or leaf).alias("claim"))
    leaves = _placed(own, ["id", "hash", "claim"], "manifest_leaves")
    layers = _layers(leaves, levels, "manifest_nodes")
    roots = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash")
    forest = _placed(roots, ["name"], "manifest_roots")
    over = _layers(forest, levels, "manifest_nodes")
    root = over[-1].select("tree", "place", "size", "hash", F.array().cast("array<string>").alias("crown"))
    crowned = _crowned(
        forest, _down(over, root, levels, "manifest_crowns"), levels, _TOPS,
        lambda r, proofs: {"tree": r["name"], "place": [0] * r.num_rows, "size": [1] * r.num_rows, "hash": r["hash"], "crown": proofs},
    )
    crowned = materialize(crowned, "manifest_crowns")
    subroots = crowned.select("tree", F.col("hash").alias("subroot"))
    proven = _crowned(
        leaves.withColumn("id", F.col("id").cast("string")), _down(layers, crowned, levels, "manifest_crowns"), levels,
        "id string, tree string, leaf string, proof array<string>, folded_root string",
        lambda r, proofs: {
            "id": r["id"], "tree": r["tree"], "leaf": r["hash"], "proof": proofs,
            "folded_root": [fold(c, p) for c, p in zip(r["claim"].to_pylist(), proofs)],
        },
    )
    whole = over[-1].select("hash").first()  # one row, or none without any rows
    result = proven.join(subroots, "tree").withColumn("root", F.lit(whole["hash"] if whole else None).cast("string"))
    verified = (F.col("folded_root") == F.col("root")).alias("verified")
    back = F.col("id").cast(rows.schema[id].dataType).alias(id)
    return result.select(back, "leaf", "subroot", "root", "proof", "folded_root", verified)
