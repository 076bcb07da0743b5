"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, labels and credentials here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from podium.llm import fingerprints, language_id, mixing, ngram_join, packing, quality, secret_scan, tokens, toxicity, url_filter

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", None, " ", "  a  b ", "a\n\nb c\td ", "x <|endoftext|> y", "é ü 漢字 漢字漢字", "it's 12ab", "\x1c a", "😀 😀", "q" * 4000, "word " * 3000]
WORDS = [f"w{i}" for i in range(200)]


def table(spark, texts):
    """Texts with ids, a repeated row, a null id and columns whose names clash with results."""
    rows = [(i, t, "s", 5, "x") for i, t in enumerate(texts)]
    rows += [rows[0], (None, "a b c d e f", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, length int, spans string")


def test_token_counts_and_ids_equal_the_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in ODD]
    ids, lengths = tokens.PieceEncoder(open(TOKENIZER, encoding="utf-8").read()).ids(pa.array(ODD))
    assert lengths.tolist() == list(map(len, want)) and ids.tolist() == sum(want, [])
    found = tokens.token_counts(table(spark, ODD), TOKENIZER).filter("doc_id IS NOT NULL").collect()
    assert {r["doc_id"]: r["n_tokens"] for r in found} == dict(enumerate(map(len, want)))


def test_packing_is_gapless_and_near_its_bound(spark):
    pieces = packing.token_pieces(table(spark, ODD * 5), TOKENIZER, capacity=64)
    rows = sorted(packing.pack(pieces, capacity=64).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    assert len(rows) == pieces.count()
    ends = Counter()
    for r in rows:
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 64
    assert len(ends) <= packing.fewest_bins(np.array([r["length"] for r in rows]), 64) + 1
    assert packing.pack(pieces.filter("false"), capacity=64).count() == 0


def test_packing_tasks_grow_with_the_table():
    tasks = lambda bins, rows: packing.packing_tasks(bins, rows, usual=200, bins_per_task=4096, rows_per_task=500_000)
    assert [tasks(1, 1), tasks(41_000, 100_000), tasks(10_000_000, 40_000_000), tasks(10_000_000_000, 40_000_000_000)] == [1, 10, 200, 80_000]


def test_bin_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(0)
    for _ in range(200):
        lengths = rng.integers(1, 31, rng.integers(1, 40))
        assert packing.fewest_bins(lengths, 30) <= len(packing.best_fit_decreasing(lengths, 30)[2])


def groups(rows, words, percent):
    sets = []
    for _, text in rows:
        w = (text or "").split()
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= percent * len(a | sets[j]):
                label = [label[i] if x == label[j] else x for x in label]
    least = {k: min(rows[i][0] for i in range(len(rows)) if label[i] == k) for k in set(label)}
    return {rows[i][0]: (len(sets[i]), least[label[i]]) for i in range(len(rows))}


@pytest.mark.parametrize("words, percent, frequent", [(4, 85, 10), (5, 80, 3), (2, 60, 2)])
def test_ngram_join_equals_brute_force(spark, words, percent, frequent):
    random.seed(words)
    texts = ["", None, "\n"]
    for _ in range(25):
        base = [random.choice(WORDS) for _ in range(random.choice([1, 3, 5, 8, 20, 80, 150]))]
        for _ in range(random.choice([1, 2, 20])):
            copy = list(base)
            for _ in range(random.choice([0, 1, 2, 4])):
                copy[random.randrange(len(copy))] = random.choice(WORDS)
            texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    found = ngram_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), words, percent, frequent)
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == groups(rows, words, percent)


def test_join_handles_repeated_null_and_no_rows(spark):
    docs = table(spark, ODD)
    assert ngram_join.similar_texts(docs).count() == docs.count()
    assert ngram_join.similar_texts(docs.filter("false")).count() == 0


def test_secret_spans_equal_the_expressions():
    random.seed(1)
    bits = ["token", "=", ": ", "secret", "password", "api_key", '"', "  ", "abcdef01" * 4, "AKIA", "ABCD1234", "é", "ſecret", "\n", "x", "-", "0", "TOKEN"]
    texts = ["".join(random.choice(bits) for _ in range(random.choice([1, 30, 2000]))) for _ in range(150)] + ODD + ["token" + " " * 3000 + "=" + "b" * 9]
    found = secret_scan.scanner_of(secret_scan.RULES).spans(pa.array(texts))
    patterns = [re.compile(r.pattern.decode().replace("(?i:", "(?ai:")) for r in secret_scan.BASE_RULES]
    for text, spans in zip(texts, found):
        want = []
        for n, (rule, pattern) in enumerate(zip(secret_scan.BASE_RULES, patterns)):
            # Only A-Z have another case here; "ſ" must not pass for "s".
            want += [(m.start(), n, m.end()) for m in pattern.finditer((text or "").replace("ſ", "ß")) if len(m[m.lastindex or 0]) >= rule.at_least]
        assert [s for s in spans if s[1] < 3] == sorted(want)


def test_web_tokens_equal_their_expression_and_long_runs_are_read_once():
    """Made-up tokens; the last text would take minutes if every start in it were tried to its end."""
    random.seed(5)
    token = re.compile(r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
    texts = ["".join(random.choices(["eyJ", ".", "a", " ", "eyJb.eyJc.", "-"], k=random.randint(1, 25))) for _ in range(2000)]
    texts.append("eyJ" * 200_000 + " eyJa.eyJb.c")
    number = [r.kind for r in secret_scan.RULES].index("web_token")
    found = secret_scan.scanner_of(secret_scan.RULES).spans(pa.array(texts))
    for text, spans in zip(texts[:-1], found):
        assert [(s, e) for s, n, e in spans if n == number] == [m.span() for m in token.finditer(text)]
    assert [(s, e) for s, n, e in found[-1] if n == number] == [(600_001, 600_012)]


def test_masked_text_has_no_secret_left(spark):
    docs = spark.createDataFrame([("é token = abcdef0123 and password=" + "ab" * 20 + "!",), (None,), ("plain",)], "text string")
    masked = docs.select(secret_scan.masked(F.col("text"), secret_scan.secret_spans("text")).alias("text"))
    assert [r[0] for r in masked.collect()] == ["é [secret] and [secret]!", None, "plain"]


def test_masking_leaves_nothing_of_a_private_key(spark):
    # Made-up keys: random characters between the usual first and last lines.
    random.seed(5)
    lines = ["".join(random.choices("ABCXYZabcxyz0189+/", k=64)) for _ in range(400)] + ["Qx7/aZ0="]
    head, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    attributes = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF00FF", ""]
    keys = [
        "\n".join([head, *lines, end]),
        "\r\n".join([head, *attributes, *lines, end]),
        "\\n".join([head, *lines, end]),
        "\n> ".join([head, "Qx7/aZ", "bY1+", end]),
        "\n".join([head, *lines]),
        "\n".join([head, *attributes, *lines]),
        "\\r\\n".join([head, *lines]),
        head,
    ]
    docs = spark.createDataFrame([(f"é before {key}\nThe text goes on. {key}",) for key in keys], "text string")
    masked = docs.select(secret_scan.masked(F.col("text"), secret_scan.secret_spans("text")).alias("text"))
    assert [r[0] for r in masked.collect()] == ["é before [secret]\nThe text goes on. [secret]"] * len(keys)


def test_quality_measures_equal_brute_force(spark):
    texts = ODD + ["a a a a", "a b c a b c", "x y\n\nx y\n x y", "#*$%&|<> ###"]
    found = {r["doc_id"]: r for r in quality.quality_rules(table(spark, texts)).collect() if r["doc_id"] is not None}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        count = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)
        )


def test_cleaning_drops_lines_but_keeps_columns(spark):
    good = "\n".join(" ".join(f"word{i}{j}" for j in range(20)) + "." for i in range(5))
    docs = spark.createDataFrame([(1, good + "\nHome | News | Shop | Login"), (2, "too short"), (3, None)], "doc_id int, text string")
    assert [tuple(r) for r in quality.clean_documents(docs).collect()] == [(1, good)]


def test_long_line_may_mention_a_boilerplate_phrase(spark):
    article = " ".join(f"word{i}" for i in range(60)) + " changed its privacy policy " + " ".join(f"term{i}" for i in range(60)) + "."
    docs = spark.createDataFrame([(1, article), (2, article + "\nClick here to subscribe to our letter.")], "doc_id int, text string")
    assert sorted(tuple(r) for r in quality.clean_documents(docs).collect()) == [(1, article), (2, article)]


def test_menu_laid_out_line_by_line_is_removed(spark):
    part = lambda k: "\n".join(" ".join(f"word{k}{i}{j}" for j in range(20)) + "." for i in range(5))
    menu = "Home\nAbout us \n\nHelp | Shop | Login | Cart\nContact\n"
    article = f"{part(1)}\n\nA heading\nand its second line\n{part(2)}"
    long_menu = "\n".join(f"Entry number {i}" for i in range(5000))
    docs = spark.createDataFrame([(1, menu + article), (2, f"{article}\n{long_menu}"), (3, "A title\n" + article)], "doc_id int, text string")
    found = {r["doc_id"]: r for r in quality.quality_rules(docs).collect()}
    assert found[1]["clean_text"] == "\n" + article and found[1]["kept"]
    assert found[2]["clean_text"] == article and not found[2]["kept"]
    assert found[3]["clean_text"] == "A title\n" + article and found[3]["kept"]


def test_languages_are_told_apart(spark):
    random.seed(2)
    vocabulary = {"aa": ["bola", "koru", "mita", "sano"], "bb": ["strund", "pfelk", "grumm", "schont"]}
    text = lambda lang, n: " ".join(random.choice(vocabulary[lang]) for _ in range(n))
    labelled = spark.createDataFrame([(text(lang, 60), lang) for lang in vocabulary for _ in range(20)] + [("x", None)], "text string, lang string")
    new = [text("aa", 30), text("bb", 30), "", None, "123 !"]
    found = language_id.identify_languages(table(spark, new), language_id.labelled_samples(labelled)).filter("doc_id IS NOT NULL")
    assert {r["doc_id"]: r["lang_pred"] for r in found.collect()} == {0: "aa", 1: "bb", 2: "und", 3: "und", 4: "und"}


def test_toxicity_on_held_out_texts(spark):
    random.seed(3)
    text = lambda bad: " ".join(random.choice(["grobnik", "vexhound"]) if bad and i % 9 == 0 else "".join(random.choices("aeioulmnrst", k=6)) for i in range(60))
    model = toxicity.train([text(True) for _ in range(60)], [text(False) for _ in range(200)])
    found = toxicity.toxicity_scores(table(spark, [text(i % 2 == 0) for i in range(40)] + ["", None]), model).filter("doc_id IS NOT NULL").collect()
    assert all(0 <= r["score"] <= 1 for r in found)
    assert sum(r["predicted"] == (r["doc_id"] % 2 == 0 and r["doc_id"] < 40) for r in found) >= len(found) - 2


def test_toxic_passage_far_into_a_text_is_learnt(spark):
    random.seed(6)
    words = lambda n: " ".join("".join(random.choices("aeioulmnrst", k=6)) for _ in range(n))
    texts = [f"{words(1500)} you grobnik {words(20)}" if i % 3 == 0 else words(1500) for i in range(150)]
    docs = table(spark, [*texts, None])
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 150, (F.col("doc_id") % 3 == 0).cast("int")).alias("toxic"))
    model = toxicity.train_on_labels(docs, labels, "toxic")
    assert b"grobnik" in model.toxic and b"grobnik" not in model.ordinary
    found = model.scores([f"{words(1500)} a grobnik {words(9)}", words(1500), ""])
    assert found[0] > 0.5 > max(found[1:])
    assert toxicity.train_on_labels(docs, labels.filter("false"), "toxic").scores(["grobnik"])[0] < 0.01
    assert toxicity.train_on_labels(docs, labels, "toxic", most_chars=1000).scores(["grobnik"])[0] < 0.01
    assert toxicity.toxicity_scores(docs.filter("false"), model).count() == 0


def test_fingerprints_estimate_similarity(spark):
    random.seed(4)
    base = [random.choice(WORDS) for _ in range(600)]
    other = base[:400] + [random.choice(WORDS) for _ in range(200)]
    pairs = spark.createDataFrame([(" ".join(base), " ".join(other)), (" ".join(base), " ".join(base)), ("", None), ("a", "")], "a string, b string")
    marks = pairs.select(*(fingerprints.fingerprint(F.col(c)).alias(c) for c in "ab"))
    found = [r[0] for r in marks.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert abs(found[0] - 396 / 796) < 0.15 and found[1:] == [1.0, 1.0, 0.0]


def test_mixing_keeps_all_and_limits_repeats(spark):
    rows = [(i, "a b c d", "large") for i in range(600)] + [(1000 + i, "a b c d", "small") for i in range(50)] + [(5000, None, None)]
    found = mixing.mixed(spark.createDataFrame(rows, "doc_id long, text string, source string"), most_repeats=4.0).collect()
    uses = Counter(r["source"] for r in found)
    assert {r["doc_id"] for r in found} == {r[0] for r in rows}
    assert uses["large"] == 600 and abs(uses["small"] - 200) <= 2 and uses[None] == 1


def test_urls_meet_the_lists_of_their_day(spark):
    changes = [("ads", "bad.org", 10, True), ("ads", "bad.org", 20, False), ("ads", "bad.org", 30, True), ("spam", "ok.org/shop", 5, True), ("spam", None, 5, True)]
    captures = [(1, "http://x.bad.org/a", 15), (2, "http://bad.org", 20), (3, "https://u@Bad.org:80/", 31), (4, "http://ok.org/shop/1", 6), (5, "http://ok.org/shopping", 6), (6, None, 9)]
    found = url_filter.filter_urls(
        spark.createDataFrame(captures, "page_id int, url string, fetched_at int"),
        spark.createDataFrame(changes, "list string, entry string, changed_at int, listed boolean"),
    )
    assert {r["page_id"]: r["lists"] for r in found.collect()} == {1: ["ads"], 2: [], 3: ["ads"], 4: ["spam"], 5: [], 6: []}


def test_verses_lists_code_and_amounts_stay(spark):
    article = "\n".join(f"Unit {k} rose from $10 to $12 and $15 on Monday, while growth was 5% in 2020, 6% in 2021 and 7% in 2022." for k in "ABCDEFG")
    poem = "\n".join(f"the {a} comes down\nupon the {b} town," for a, b in zip(WORDS, WORDS[50:64]))
    listed = article + "\nWhat to bring\n" + "\n".join(f"- {w} and {w}s" for w in WORDS[:20])
    code = "\n".join(f"def f{i}(x):\n    y = x | {i}\n    return y" for i in range(20))
    texts = [article, poem, listed, code, f"{article}\n\n{code}"]
    found = quality.quality_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r["doc_id"]: r["clean_text"] for r in found} == dict(enumerate(texts))
    # A refrain may repeat too many words for the rules on whole documents; the method itself rejects none of these.
    assert all(r["kept"] or r["base_failed"] for r in found) and found[0]["kept"] != found[0]["base_failed"]


def test_short_texts_have_fingerprints_of_their_own(spark):
    texts = [f"term{i}" for i in range(2000)]
    docs = spark.createDataFrame(list(enumerate([*texts, "term7"])), "doc_id long, text string")
    marks = fingerprints.fingerprints(docs).collect()
    assert len({r["fingerprint"] for r in marks}) == 2000
    own = {r["doc_id"]: r["fingerprint"] for r in marks}
    assert own[7] == own[2000]
    pairs = spark.createDataFrame([(own[i], own[i + 1]) for i in range(0, 1998, 2)], "a string, b string")
    assert max(r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()) < 0.12
