"""Token counts: batches of texts encoded inside Arrow functions, lengths returned.

Texts are cut where a single space stands between two characters that are not
white space. Byte-level tokenizers always start a token at such a space, so the
pieces can be encoded apart, a very long text never reaches the encoder whole,
and a piece that occurs again is looked up instead of encoded.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.llm.texts import byte_slices, tidy

_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
_WHITE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
_SPACE_BESIDE_WHITE = f" {_WHITE}|{_WHITE} |^ | $"


#: How byte-level tokenizers of this family split a text before merging.
_PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _ranked(tokenizer_json: str):
    """The same vocabulary for ``tiktoken``, several times faster on short pieces, or None.

    Only a plain byte-level tokenizer whose merges are ranked as their ids can
    be expressed so.
    """
    import tiktoken

    spec = json.loads(tokenizer_json)
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    plain = model.get("type") == "BPE" and before.get("type") == "ByteLevel" and before.get("use_regex", True)
    if not plain or before.get("add_prefix_space") or spec.get("normalizer") or model.get("dropout") or model.get("ignore_merges"):
        return None
    merged = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
    ids = [model["vocab"].get("".join(pair)) for pair in merged]
    if None in ids or ids != sorted(ids) or (ids and ids[0] < 256):
        return None
    # Printable bytes stand for themselves in the vocabulary, the others for characters from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printable}))}
    special = {t["content"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("pieces", pat_str=_PRETOKENS, mergeable_ranks=ranks, special_tokens={})


class PieceEncoder:
    """Exact token ids of texts under one byte-level tokenizer file.

    It remembers the ``memo_pieces`` to twice as many pieces it has used last. Each
    task makes its own, so that idle workers hold none. With ``special_as_text`` the
    string of a special token is ordinary text.
    """

    def __init__(self, tokenizer_json: str, memo_pieces: int = 100_000, special_as_text: bool = False):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ranked = _ranked(tokenizer_json)
        added = json.loads(tokenizer_json).get("added_tokens", [])
        self._special = [t["content"] for t in added if not (special_as_text and t.get("special"))]
        self._memo: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._memo_pieces = memo_pieces

    def encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_together(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece with the space before it, from one run over all of them."""
        encoding = self._tokenizer.encode(" " + " ".join(pieces), add_special_tokens=False)
        ids = np.array(encoding.ids, "<u4")
        starts = np.fromiter((start for start, _ in encoding.offsets), np.int64, len(ids))
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1)
        cuts = np.searchsorted(starts, ends)
        return [ids[a:b].tobytes() for a, b in zip(np.concatenate([[0], cuts[:-1]]), cuts)]

    def _is_plain(self, piece: str) -> bool:
        """Latin text, on whose letters all versions of Unicode agree, and no special token."""
        return (piece.isascii() or max(piece) < "\u0250") and not (self._special and any(t in piece for t in self._special))

    def encode_after_space(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece with the space before it; no white space stands at the edges of a piece."""
        ranked = self._ranked
        found = [array("I", ranked.encode_ordinary(" " + p)).tobytes() if ranked and self._is_plain(p) else None for p in pieces]
        left = [i for i, ids in enumerate(found) if ids is None]
        for a in range(0, len(left), 20_000):
            part = left[a : a + 20_000]
            for i, ids in zip(part, self._encode_together([pieces[i] for i in part])):
                found[i] = ids
        return found

    def _lookup(self, pieces: list[str]) -> list[bytes]:
        if len(self._memo) > self._memo_pieces:
            self._memo, self._older = {}, self._memo
        found = list(map(self._memo.get, pieces))
        left = [i for i, ids in enumerate(found) if ids is None]
        for i in left:
            found[i] = self._older.get(pieces[i])
        new = [i for i in left if found[i] is None]
        for i, ids in zip(new, self.encode_after_space([pieces[i] for i in new])):
            found[i] = ids
        self._memo.update((pieces[i], found[i]) for i in left if len(pieces[i]) <= 40)
        return found

    def _pieces(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Encoded distinct pieces, the piece at each place, and each text's first place."""
        texts = pc.fill_null(texts.cast(pa.string()), "")
        odd = pc.match_substring_regex(texts, _SPACE_BESIDE_WHITE).to_numpy(zero_copy_only=False)
        if odd.any():
            cut = [_SAFE_CUT.split(t) if o else t.split(" ") for t, o in zip(texts.to_pylist(), odd)]
            parts = pa.array(cut, pa.list_(pa.string()))
        else:
            parts = pc.split_pattern(texts, " ")
        places = parts.offsets.to_numpy().astype(np.int64)
        places -= places[0]
        values = parts.flatten()
        first = places[:-1]
        later = np.ones(len(values), bool)
        later[first] = False
        distinct = values.filter(pa.array(later)).dictionary_encode()
        ids = self._lookup(distinct.dictionary.to_pylist())
        codes = np.empty(len(values), np.int64)
        codes[later] = distinct.indices.to_numpy()
        codes[first] = len(ids) + np.arange(len(first))
        return ids + [self.encode(t) for t in values.take(pa.array(first)).to_pylist()], codes, first

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; a null text counts as empty."""
        if not len(texts):
            return np.zeros(0, np.int64)
        ids, codes, first = self._pieces(texts)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        return np.add.reduceat(sizes[codes], first)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after another, and the number of each text's."""
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        ids, codes, first = self._pieces(texts)
        flat = np.frombuffer(b"".join(ids), "<u4")
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        begins = np.cumsum(sizes) - sizes
        lengths = sizes[codes]
        shift = begins[codes] - (np.cumsum(lengths) - lengths)
        return flat[np.repeat(shift, lengths) + np.arange(lengths.sum())], np.add.reduceat(lengths, first)


def token_counts(docs: DataFrame, tokenizer: str | Path, id: str = "doc_id", text: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of every whole text: ``id, n_bytes, n_tokens``.

    ``tokenizer`` is the path of a byte-level ``tokenizers`` JSON file; the
    driver reads it and ships it with the job. Counts equal the library's on
    the whole text, without added begin or end tokens; a special token's string
    inside a text counts as that token. A null text counts as empty, repeated
    rows give repeated results, and an empty table gives none.
    """
    tokenizer_json = Path(tokenizer).read_text(encoding="utf-8")
    rows = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["id"].dataType
    schema = T.StructType([T.StructField("id", kind), T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(tokenizer_json)
        for batch in batches:
            for part in byte_slices(batch, "text"):
                texts = part.column("text")
                n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), n_bytes, pa.array(encoder.lengths(texts))], ["id", "n_bytes", "n_tokens"]
                )

    return rows.mapInArrow(tidy(count), schema).withColumnRenamed("id", id)
