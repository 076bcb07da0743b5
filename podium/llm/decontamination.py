"""Benchmark decontamination by winnowing.

Texts are read as words, and every ten consecutive words of a benchmark item are a
window that no training document should hold. Of the hashes of five consecutive
words, a text keeps the least in each stretch of six, its fingerprints. Two texts
that share ten words in a row share a stretch and so its fingerprint, which makes
fingerprints enough to find every shared window. Documents are scanned once; only
where a fingerprint is known are the windows around it compared with the items'.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.llm.texts import byte_slices, text_batches, tidy, utf8
from podium.session import materialize

WINDOW = 10  # words
GRAM = 5  # words of one hash
_STRETCH = WINDOW - GRAM + 1  # hashes, of which the least is a fingerprint
_MARK_BITS = 26  # the marks of all items fill a table of that many bits, 8 MB
_BLOCK = 1 << 14  # words of a document that one row accounts for
_BASE, _TURN, _MIX = (np.uint64(v) for v in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD))
#: Letters and digits in lower case, bytes of other scripts as they are, 0 for all that divides words.
_LETTER = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class _Words:
    """Hashes of all words of some texts, and the windows that start at each."""

    _up = _down = np.zeros(0, np.uint64)

    def __init__(self, texts: pa.Array):
        data, sizes = utf8(texts)
        self.letters = _LETTER[data]
        if len(data) > len(_Words._up):
            inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
            _Words._up, _Words._down = _powers(_BASE, len(data)), _powers(inverse, len(data))
        inside = self.letters != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        ends = np.cumsum(sizes)
        begins = (ends - sizes)[sizes > 0]
        first[begins] = inside[begins]
        self.starts = np.flatnonzero(first)
        self.counts = np.diff(np.searchsorted(self.starts, np.concatenate([[0], ends])))
        # A polynomial of each word's letters, whatever its place.
        total = np.add.reduceat(self.letters * _Words._up[: len(data)], self.starts) if len(self.starts) else np.zeros(0, np.uint64)
        hashes = total * _Words._down[self.starts]
        self.words = (hashes ^ (hashes >> np.uint64(31))) * _MIX
        #: For each word, how many its text has from there on.
        text_end = np.cumsum(self.counts)
        self.left = np.repeat(text_end, self.counts) - np.arange(len(self.words))
        self.before = text_end - self.counts

    def hashes(self, n: int) -> np.ndarray:
        """Hash of the ``n`` words from each place on; where a text has fewer left it means nothing."""
        found = np.zeros(len(self.words), np.uint64)
        for k in reversed(range(min(n, len(found)))):
            found = found * _TURN
            found[: len(found) - k] += self.words[k:]
        return (found ^ (found >> np.uint64(29))) * _MIX

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the grams that are the least of a stretch; ties all count."""
        n = len(self.words)
        grams = self.hashes(GRAM)
        whole = np.flatnonzero(self.left >= WINDOW)
        least = np.zeros(n + _STRETCH, np.uint64)
        least[whole] = np.minimum.reduce([grams[whole + k] for k in range(_STRETCH)])
        # A gram is kept if it is the least of any stretch that it lies in.
        most = np.zeros(n, np.uint64)
        for k in range(_STRETCH):
            most[k:] = np.maximum(most[k:], least[: n - k] if k <= n else 0)
        places = np.flatnonzero((most == grams) & (self.left >= GRAM) & (most > 0))
        return places, grams[places]

    def keys(self, places: np.ndarray, n: int) -> list[bytes]:
        """A 128-bit digest of the ``n`` words from each place on."""
        stops = np.append(self.starts, len(self.letters))[places + n]
        found = []
        for a, b in zip(self.starts[places].tolist(), stops.tolist()):
            found.append(xxhash.xxh3_128_digest(b" ".join(filter(None, self.letters[a:b].tobytes().split(b"\0")))))
        return found


def _marks(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _MARK_BITS)).astype(np.int64)


_ITEM_SCHEMA = "item string, words int, key binary, mark long"


def _item_windows(items: DataFrame, id: str, text: str) -> DataFrame:
    """``item, words, key, mark`` of every window, and rows with a fingerprint's ``mark`` alone."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text", 1_000_000):
                found = _Words(part.column("text"))
                of_item = np.repeat(np.arange(part.num_rows), found.counts)
                length = np.repeat(np.minimum(found.counts, WINDOW), found.counts)
                for n in np.unique(length).tolist():
                    places = np.flatnonzero((length == n) & (found.left >= n))
                    columns = [
                        part.column("item").take(pa.array(of_item[places])),
                        pa.array(np.full(len(places), n, np.int32)),
                        pa.array(found.keys(places, n), pa.binary()),
                        pa.array(_marks(found.hashes(n)[places])),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["item", "words", "key", "mark"])
                marks = _marks(found.fingerprints()[1])
                none = [pa.nulls(len(marks), t) for t in (pa.string(), pa.int32(), pa.binary())]
                yield pa.RecordBatch.from_arrays([*none, pa.array(marks)], ["item", "words", "key", "mark"])

    rows = items.select(F.col(id).cast("string").alias("item"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(tidy(windows), _ITEM_SCHEMA)


def _bit_table(windows: DataFrame) -> np.ndarray:
    """One bit for each possible mark, set for those of the items: 8 MB however many there are."""
    table = np.zeros(1 << (_MARK_BITS - 3), np.uint8)
    parts = windows.groupBy(F.shiftright("mark", 15).alias("part")).agg(
        F.expr("bitmap_construct_agg(mark & 32767)").alias("bits")
    )
    for r in parts.collect():
        table[r["part"] * 4096 : (r["part"] + 1) * 4096] = np.frombuffer(r["bits"], np.uint8)
    return table


def _candidates(docs: DataFrame, table: np.ndarray, short: list[int]) -> DataFrame:
    """One row for each document, and one for each of its windows that an item may have.

    ``short`` are the lengths of windows of items with less than ten words; such
    windows are too short for fingerprints and are looked for at every word.
    """

    def known(hashes: np.ndarray) -> np.ndarray:
        marks = _marks(hashes)
        return (table[marks >> 3] >> (marks & 7).astype(np.uint8)) & 1 > 0

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text", 1_000_000):
                found = _Words(part.column("text"))
                none = [pa.nulls(part.num_rows, t) for t in (pa.int64(), pa.int32(), pa.binary())]
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("id"), pa.array(found.counts.astype(np.int64)), *none], names)
                of_text = np.repeat(np.arange(part.num_rows), found.counts)
                places, hashes = found.fingerprints()
                around = (places[known(hashes)][:, None] - np.arange(_STRETCH)).ravel()
                around = np.unique(around[around >= 0])
                for n in [*short, WINDOW]:
                    tried = around if n == WINDOW else np.arange(len(found.words))
                    tried = tried[found.left[tried] >= n]
                    tried = tried[known(found.hashes(n)[tried])] if len(tried) else tried
                    if len(tried):
                        texts = of_text[tried]
                        columns = [
                            part.column("row").take(pa.array(texts)),
                            pa.nulls(len(tried), part.column("id").type),
                            pa.nulls(len(tried), pa.int64()),
                            pa.array(tried - found.before[texts]),
                            pa.array(np.full(len(tried), n, np.int32)),
                            pa.array(found.keys(tried, n), pa.binary()),
                        ]
                        yield pa.RecordBatch.from_arrays(columns, names)

    fields = [docs.schema["row"], docs.schema["id"], *T.StructType.fromDDL("n_words long, start long, words int, key binary")]
    names = [f.name for f in fields]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in fields])
    return docs.mapInArrow(tidy(scan), schema)


def _covered(hits: DataFrame) -> DataFrame:
    """``row, n_hit``: how many words of each document lie in at least one hit.

    A document's words are counted in blocks, so that no row gathers all hits of a
    very long one.
    """
    block = F.explode(F.sequence(F.floor(F.col("start") / _BLOCK), F.floor((F.col("start") + F.col("words") - 1) / _BLOCK)))
    parts = hits.select("row", "start", (F.col("start") + F.col("words")).alias("end"), block.alias("block"))
    low, high = F.col("block") * _BLOCK, (F.col("block") + 1) * _BLOCK
    span = F.struct(F.greatest("start", low).cast("long").alias("start"), F.least("end", high).cast("long").alias("end"))
    spans = F.array_sort(F.collect_set(span))
    zero = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("reached"))

    def add(state, s):
        new = F.greatest(s["end"] - F.greatest(s["start"], state["reached"]), F.lit(0))
        return F.struct((state["total"] + new).alias("total"), F.greatest(state["reached"], s["end"]).alias("reached"))

    covered = parts.groupBy("row", "block").agg(F.aggregate(spans, zero, add)["total"].alias("n"))
    return covered.groupBy("row").agg(F.sum("n").alias("n_hit"))


def contamination(
    docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """``id, n_words, n_hit, items`` for every row of ``docs``.

    Words are runs of ASCII letters, digits and all other characters from U+0080
    on; A-Z count as a-z. ``n_hit`` words lie in an occurrence of a window of ten
    consecutive words of an item; an item with fewer words is a window as a whole.
    ``items`` lists the ids of the items whose windows occur, as sorted strings.
    Null and empty texts have no words, repeated rows are judged alike, and
    windows of items without an id count as hits but name no item.
    """
    spark = docs.sparkSession
    with text_batches(spark):
        windows = materialize(_item_windows(items, item_id, item_text), "item_windows")
        short = [r["words"] for r in windows.select("words").distinct().filter(F.col("words") < WINDOW).collect()]
        rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id).alias("id"), F.col(text).cast("string").alias("text"))
        found = materialize(_candidates(rows, _bit_table(windows), sorted(short)), "window_candidates")
    whole = windows.filter("key IS NOT NULL").groupBy("key").agg(F.collect_set("item").alias("items"))
    hits = materialize(found.filter("key IS NOT NULL").join(whole, "key").select("row", "start", "words", "items"), "window_hits")
    named = hits.select("row", F.explode("items").alias("item")).distinct().groupBy("row").agg(F.array_sort(F.collect_list("item")).alias("items"))
    every = found.filter("key IS NULL").select("row", "id", "n_words")
    return (
        every.join(_covered(hits), "row", "left")
        .join(named, "row", "left")
        .select(
            F.col("id").alias(id),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )
