"""Aligned tokens against the tokens of whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter
from unittest.mock import Mock

from podium.llm import alignment

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [
    "", None, " ", "  a  b ", "a\n\nb c\td ", "x <|endoftext|> y", "a <s> </s> b", "é ü 漢字 漢字漢字 ok", "it's 12ab", "\x1c a b", "😀 😀x",
    "▁x y", "a b   c", "q" * 3000, "word " * 3000, "ｆｕｌｌ ﬁ ½", "a\r\nb \x00 c", "<0x41> b", "don't we'll", "नमस्ते दुनिया",
]


def expected():
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(A)
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=B)
    bytes_a, bytes_b = alignment.byte_tokens(open(A, encoding="utf-8").read()), alignment.piece_bytes(b)
    for text in texts():
        x = a.encode(" " + (text or ""), add_special_tokens=False).ids
        y = b.encode(text or "")
        joined = (" " + (text or "")).encode()
        if not text or b"".join(bytes_a[i] for i in x) != joined or b"".join(bytes_b[i] for i in y) != joined:
            yield [], [], []
            continue
        ends = []
        for ids, part in ((x, bytes_a), (y, bytes_b)):
            total, own = 0, {}
            for k, i in enumerate(ids):
                total += len(part[i])
                own[total] = k
            ends.append(own)
        groups, i, j = [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            k, m = ends[0][end] + 1, ends[1][end] + 1
            groups.append((x[i:k], y[j:m]))
            i, j = k, m
        yield x, y, groups


def texts():
    random.seed(8)
    mixed = [" ".join("".join(random.choices("aeiouérñ漢-'7. ", k=random.randint(1, 9))) for _ in range(60)) for _ in range(40)]
    return TEXTS + mixed


def test_alignment_equals_whole_texts(spark):
    rows = [(i, t, "clash") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string").repartition(3)
    found = {r["doc_id"]: r for r in alignment.score_links(alignment.align(docs, A, B)).collect()}
    want = list(expected())
    counts = Counter((x[-1], y[-1]) for *_, groups in want for x, y in groups)
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    assert len(found) == len(want) and sum(not x for x, _, _ in want) >= 3
    for i, (x, y, groups) in enumerate(want):
        r = found[i]
        links = [(p[-1], q[-1]) for p, q in groups]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (len(x), len(y), len(groups), len(groups)), texts()[i]
        assert r["groups"] == ";".join(f"{','.join(map(str, p))}|{','.join(map(str, q))}" for p, q in groups)
        assert r["count_sum"] == sum(counts[k] for k in links)
        assert r["n_best"] == sum(counts[k] == most[k[1]] for k in links)


def test_repeated_null_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id int, text string")
    found = alignment.score_links(alignment.align(docs, A, B)).collect()
    assert [(r["n_groups"], r["count_sum"], r["n_best"]) for r in found] == [(2, 6, 2)] * 3
    assert alignment.score_links(alignment.align(docs.filter("false"), A, B)).count() == 0


def test_new_words_are_encoded_many_at_a_time():
    with open(A, encoding="utf-8") as a, open(B, "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())
    random.seed(3)
    # Made-up words; every hundredth has the sign that one tokenizer reads as a space.
    words = ["".join(random.choices("aeiourstné7-漢", k=6)) + ("▁" if i % 100 == 0 else "") + str(i) for i in range(10_000)]
    aligner._b = Mock(wraps=aligner._b)
    found = aligner.words(words)
    assert aligner._b.encode.call_count <= 10
    assert [i for i, f in enumerate(found) if f[2] is None] == list(range(0, 10_000, 100))
    assert found[:300] == [aligner._encode([w])[0] for w in words[:300]]
