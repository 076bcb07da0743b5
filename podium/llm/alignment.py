"""Alignment of the tokens of a byte-level and of a SentencePiece tokenizer.

Both tokenizers start a token at a single space between words, so each word is encoded
once, whatever text it stands in. The bytes that each token stands for tell where it ends.
Where tokens of both end together, a group ends and the two tokens are linked.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.llm.texts import byte_slices, text_batches, tidy
from podium.llm.tokens import _SAFE_CUT, _SPACE_BESIDE_WHITE, PieceEncoder
from podium.session import materialize

_WORDS_AT_ONCE = 5_000  # encoded together; more would only take more memory


def byte_tokens(tokenizer_json: str) -> dict[int, bytes]:
    """The bytes of every token of a byte-level vocabulary.

    It writes printable bytes as themselves and the others as the characters from
    U+0100 on.
    """
    spec = json.loads(tokenizer_json)
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}
    plain = {i: bytes(byte_of[c] for c in token) for token, i in spec["model"]["vocab"].items() if i not in special}
    return plain | special


def piece_bytes(processor) -> list[bytes]:
    """The bytes of every piece: U+2581 is a space, and ``<0x41>`` the byte 41."""
    found = []
    for i in range(processor.get_piece_size()):
        piece = processor.id_to_piece(i)
        found.append(bytes([int(piece[3:5], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode())
    return found


class Aligner:
    """Aligned tokens of words, of which it remembers the 50,000 to 100,000 used last."""

    def __init__(self, tokenizer_json: str, piece_model: bytes, memo_words: int = 50_000):
        from sentencepiece import SentencePieceProcessor

        self._a = PieceEncoder(tokenizer_json, special_as_text=True)
        self._b = SentencePieceProcessor(model_proto=piece_model)
        bytes_a, self._bytes_b = byte_tokens(tokenizer_json), piece_bytes(self._b)
        self._bytes_a = [bytes_a.get(i, b"") for i in range(max(bytes_a) + 1)]
        self._sizes_a, self._sizes_b = (np.array(list(map(len, x))) for x in (self._bytes_a, self._bytes_b))
        self.n_b = len(self._bytes_b)
        # Each number as it is written within a group, at the end of A's tokens and at the end of a group.
        self._written = [f"{i}{mark}" for i in range(max(len(self._bytes_a), self.n_b)) for mark in ",|;"]
        self._written_sizes = np.array(list(map(len, self._written)))
        self._memo: dict[str, tuple] = {}
        self._older: dict[str, tuple] = {}
        self._memo_words = memo_words

    def _encode(self, words: list[str]) -> list[tuple]:
        """``(tokens of A, tokens of B, groups as text, links)`` of each word, preceded by a space.

        The bytes of the tokens tell where those of both end together. A word whose
        bytes a tokenizer changes has no groups, not even an empty text.
        """
        # White space at an edge would join with the space beside it.
        alone = [not w or w[0].isspace() or w[-1].isspace() for w in words]
        together = iter(self._a.encode_after_space([w for w, x in zip(words, alone) if not x]))
        ids_a = [self._a.encode(" " + w) if x else next(together) for w, x in zip(words, alone)]
        ids_b = self._b.encode(words, num_threads=1)
        a, b = np.frombuffer(b"".join(ids_a), "<u4").astype(np.int64), np.fromiter(chain.from_iterable(ids_b), np.int64)
        n_a, n_b = np.array(list(map(len, ids_a))) // 4, np.array(list(map(len, ids_b)))
        ends_a, ends_b = np.cumsum(self._sizes_a[a]), np.cumsum(self._sizes_b[b])
        whole = [b" " + w.encode() for w in words]
        spelled = [b"".join(map(part.__getitem__, ids.tolist())) for part, ids in ((self._bytes_a, a), (self._bytes_b, b))]
        cut = [[0, *np.concatenate([[0], ends])[np.cumsum(n)].tolist()] for ends, n in ((ends_a, n_a), (ends_b, n_b))]
        if cut[0] != cut[1] or not spelled[0] == spelled[1] == b"".join(whole):
            kept = [all(x[c[i] : c[i + 1]] == w for x, c in zip(spelled, cut)) for i, w in enumerate(whole)]
            same = iter(self._encode([w for w, k in zip(words, kept) if k]) if any(kept) else [])
            return [next(same) if k else (0, 0, None, b"") for k in kept]
        is_last_a, is_last_b = np.isin(ends_a, ends_b), np.isin(ends_b, ends_a)
        links = (a[is_last_a] * self.n_b + b[is_last_b]).astype("<u8").tobytes()
        n_groups = np.cumsum(is_last_a)[np.cumsum(n_a) - 1].tolist()
        # In the text, the tokens of A in a group stand before those of B.
        group_a, group_b = np.cumsum(is_last_a) - is_last_a, np.cumsum(is_last_b) - is_last_b
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        written = np.concatenate([3 * a + is_last_a, 3 * b + 2 * is_last_b])[order]
        text = "".join(map(self._written.__getitem__, written.tolist()))
        stops = np.cumsum(self._written_sizes[written])[np.cumsum(n_a + n_b) - 1].tolist()
        found, g, start = [], 0, 0
        for x, y, h, stop in zip(n_a.tolist(), n_b.tolist(), n_groups, stops):
            found.append((x, y, text[start : stop - 1], links[8 * g : 8 * h]))
            g, start = h, stop
        return found

    def words(self, words: list[str]) -> list[tuple]:
        """The alignment of each word, preceded by a space."""
        if len(self._memo) > self._memo_words:
            self._memo, self._older = {}, self._memo
        found = [self._memo.get(w) or self._older.get(w) for w in words]
        new = [i for i, f in enumerate(found) if f is None]
        for k in range(0, len(new), _WORDS_AT_ONCE):
            run = new[k : k + _WORDS_AT_ONCE]
            for i, aligned in zip(run, self._encode([words[i] for i in run])):
                found[i] = aligned
        self._memo.update((w, f) for w, f in zip(words, found) if len(w) <= 40)
        return found

    def texts(self, texts: pa.Array) -> Iterator[tuple]:
        """``(tokens of A, tokens of B, groups, links)`` of each text; empty ones and changed ones have none."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        odd = pc.match_substring_regex(texts, _SPACE_BESIDE_WHITE).to_numpy(zero_copy_only=False)
        cut = [_SAFE_CUT.split(t) if o else t.split(" ") for t, o in zip(texts.to_pylist(), odd)]
        distinct = list(dict.fromkeys(chain.from_iterable(cut)))
        aligned = dict(zip(distinct, self.words(distinct)))
        for words in cut:
            n_a, n_b, groups, links = zip(*map(aligned.__getitem__, words))
            if words != [""] and None not in groups:
                yield sum(n_a), sum(n_b), ";".join(groups), b"".join(links)
            else:
                yield 0, 0, "", b""


def align(docs: DataFrame, byte_tokenizer: str | Path, piece_model: str | Path, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_a, n_b, n_groups, groups, links`` for the whole text of every row.

    A is the byte-level ``tokenizers`` file, given the text behind a space; B the
    SentencePiece model, which adds that space itself. ``n_a`` and ``n_b`` count
    their tokens. ``groups`` lists the tokens between common ends, such as
    ``a1,a2|b1;a3|b2``, and ``links`` holds, for each group, its last tokens as a
    64-bit number ``a * pieces + b``. Null and empty texts, and texts that a
    tokenizer changes, have no tokens. Repeated rows are aligned alike.
    """
    tokenizer_json, model = Path(byte_tokenizer).read_text(encoding="utf-8"), Path(piece_model).read_bytes()
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    fields = [T.StructField("id", rows.schema["id"].dataType), *T.StructType.fromDDL("n_a long, n_b long, n_groups long, groups string, links binary")]
    names = [f.name for f in fields]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(tokenizer_json, model)
        for batch in batches:
            for part in byte_slices(batch, "text", 1_000_000):
                n_a, n_b, groups, links = zip(*aligner.texts(part.column("text")))
                n_groups = pa.array([len(x) // 8 for x in links], pa.int64())
                columns = [pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), n_groups, pa.array(groups), pa.array(links, pa.binary())]
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], names)

    return rows.mapInArrow(tidy(encode), T.StructType(fields)).withColumnRenamed("id", id)


def _flat(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All links, one after another, and the number of each row's."""
    sizes = pc.binary_length(links).to_numpy(zero_copy_only=False) // 8
    return np.frombuffer(b"".join(links.to_pylist()), "<u8"), sizes


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link, n``: how often each pair of tokens is linked in the whole table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            link, n = np.unique(_flat(batch.column("links"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(link.astype(np.int64)), pa.array(n)], ["link", "n"])

    return aligned.select("links").mapInArrow(tidy(count), "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, pieces: int = 32_000) -> DataFrame:
    """``aligned`` with ``n_links, n_best, count_sum`` in place of its links.

    ``count_sum`` adds up, over a text's links, how often the pair is linked in
    the whole table; ``n_best`` counts the links to the token of A that the piece
    of B is linked with most often, ties included. ``pieces`` is the size of B's
    vocabulary.

    Linked tokens end with the same byte at the same place, so the bytes of one end
    with all those of the other. A token has no more such partners than bytes, twice
    for single bytes; with all pairs of both vocabularies of this size the counts
    stay below a million rows, however large the table, and every task holds them.
    """
    with text_batches(aligned.sparkSession):
        stored = materialize(aligned, "aligned_tokens")
        counts = link_counts(stored).toArrow()
    order = np.argsort(counts["link"].to_numpy())
    link, n = counts["link"].to_numpy()[order].astype("<u8"), counts["n"].to_numpy()[order]
    most = np.zeros(pieces, np.int64)
    np.maximum.at(most, (link % pieces).astype(np.int64), n)
    best = n == most[(link % pieces).astype(np.int64)]
    kept = [c for c in stored.columns if c != "links"]
    fields = [*stored.select(*kept).schema, *T.StructType.fromDDL("n_links long, n_best long, count_sum long")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, sizes = _flat(batch.column("links"))
            found = np.searchsorted(link, links)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            sums = [np.concatenate([[0], np.cumsum(values[found])])[ends] for values in (best.astype(np.int64), n)]
            columns = [pa.array(sizes.astype(np.int64)), *(pa.array(np.diff(s)) for s in sums)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], [f.name for f in fields])

    return stored.mapInArrow(tidy(score), T.StructType(fields))
