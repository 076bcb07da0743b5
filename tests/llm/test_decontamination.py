"""Shared windows against a search through all words."""

from __future__ import annotations

import random
import re

from podium.llm.decontamination import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    found = {}
    for i, text in docs:
        w = words(text)
        hit, named = set(), set()
        for item, of_item in items:
            v = words(of_item)
            n = min(10, len(v))
            windows = {tuple(v[k : k + n]) for k in range(len(v) - n + 1)} if n else set()
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    named.add(item)
        found[i] = (len(w), len(hit), sorted(named - {None}))
    return found


def test_equals_brute_force(spark):
    random.seed(7)
    vocabulary = ["the", "of", "Ärger", "x9", "漢字", "it", "so", "É"]
    text = lambda n: "".join(random.choice(vocabulary) + random.choice([" ", ", ", "\n", " - "]) for _ in range(n))
    items = [(f"q{i}", text(random.choice([3, 9, 10, 11, 30, 60]))) for i in range(20)]
    items += [("q0", "one more text under the same id as another item has it"), (None, "an item that has no id at all but still has words"), ("empty", ""), ("none", None), ("q90", items[4][1])]
    docs = []
    for i in range(120):
        _, part = random.choice(items[:20])
        docs.append((i, text(random.choice([0, 5, 40])) + random.choice(["", part, part[: len(part) // 2], part.upper()]) + text(random.choice([0, 5, 300]))))
    docs += [(200, None), (201, ""), (202, "..."), (203, items[21][1]), (204, (items[5][1] + " ") * 900), (205, "word " * 40_000), (206, "z" * 300_000)]
    rows = spark.createDataFrame([(i, t, "clash", 1) for i, t in docs], "doc_id long, text string, items string, row int").repartition(3)
    tests = spark.createDataFrame(items, "item_id string, text string").repartition(2)
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in contamination(rows, tests).collect()}
    want = brute_force(docs, items)
    assert found == want
    assert any(hit for _, hit, _ in want.values()) and any(not hit for n, hit, _ in want.values() if n > 10)


def test_repeated_null_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "b a")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "A, b!")], "item_id int, text string")
    found = sorted(((r["doc_id"] or 0, r["n_hit"], r["items"]) for r in contamination(docs, items).collect()))
    assert found == [(0, 2, ["5"]), (1, 2, ["5"]), (1, 2, ["5"]), (2, 0, [])]
    assert contamination(docs.filter("false"), items).count() == 0
    assert {r["n_hit"] for r in contamination(docs, items.filter("false")).collect()} == {0}
