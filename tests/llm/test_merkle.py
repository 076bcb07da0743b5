"""Proofs of a dataset's rows against trees built in one piece."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from podium.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root, and for each node its siblings from the bottom up."""
    proofs, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(where):
            if i ^ 1 < len(nodes):
                proofs[k].append(nodes[i ^ 1])
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        where = [i // 2 for i in where]
    return nodes[0], proofs


def test_proofs_equal_whole_trees(spark):
    sizes = {None: 3, "": 1, "de": 1024, "en": 2500, "fr": 1025, "é": 2}
    docs = [(i * 7 % 5003, name, f"text {i} é") for i, name in enumerate(n for n, size in sizes.items() for _ in range(size))]
    rows = spark.createDataFrame(docs, "doc_id long, lang string, text string").repartition(5)
    leaf = merkle.row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    rows = rows.withColumn("leaf", leaf).withColumn("claim", F.when(F.col("doc_id") % 3 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf")))
    found = {r["doc_id"]: r for r in merkle.manifest(rows, "lang", "leaf", claim="claim").collect()}
    assert len(found) == len(docs)

    names = sorted(sizes, key=lambda n: (n is not None, (n or "").encode()))
    own = {n: sorted(d for d in docs if d[1] == n) for n in names}
    trees = {n: tree([row_digest(*d) for d in own[n]]) for n in names}
    root, over = tree([trees[n][0] for n in names])
    for n, above in zip(names, over):
        for d, below in zip(own[n], trees[n][1]):
            r = found[d[0]]
            assert (r["leaf"], r["subroot"], r["root"]) == (row_digest(*d), trees[n][0], root)
            assert [s[1:] for s in r["proof"] if s] == below + above
            assert r["verified"] == (d[0] % 3 != 0) and merkle.fold(r["leaf"], r["proof"]) == root


def test_trees_of_several_layers(spark):
    rows = spark.range(150).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 130, "a").alias("t"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    leaves = [digest(str(i)) for i in range(150)]
    root, _ = tree([tree(leaves[130:])[0], tree(leaves[:130])[0]])
    found = merkle.manifest(rows, "t", "leaf", levels=2).collect()
    assert len(found) == 150 and all(r["verified"] and r["root"] == root for r in found)


def test_repeated_null_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, None, "y"), (None, "a", "z")], "doc_id int, t string, leaf string")
    found = merkle.manifest(rows, "t", "leaf").collect()
    assert len(found) == 4 and all(r["verified"] for r in found)
    assert sorted(str(r["doc_id"]) for r in found) == ["1", "1", "None", "None"]
    assert merkle.manifest(rows.filter("false"), "t", "leaf").count() == 0
